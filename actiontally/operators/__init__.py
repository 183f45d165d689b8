"""DataFrame-to-DataFrame building blocks. They do no I/O."""
