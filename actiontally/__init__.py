"""actiontally: per-user action counts from raw activity logs, on Spark.

Raw action lines land as dated CSV deliveries, one per collector and day.
The library resolves re-deliveries and loader copies into *effective lines*,
counts each user's CREATE, READ, UPDATE and DELETE lines per log day, keeps
those counts as a day-partitioned store, and rolls them up into trailing
windowed reports (seven days by default), with coverage of missing days.

Layout:

- ``functions``: column expressions (date parsing, address keys, seeded draws).
- ``sources``: typed readers and writers for the landing tables and the stores.
- ``operators``: DataFrame-to-DataFrame building blocks; no I/O.
- ``plans``: the named jobs and reports, each a function of
  ``(spark, tables_dir, ...)`` that reads tables and returns a DataFrame.
- ``streaming``: the same store kept current with Structured Streaming.
"""

__version__ = "0.1.0"
