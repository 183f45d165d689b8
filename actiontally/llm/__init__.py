"""Preparing text corpora for language-model training.

Each module holds one operator on a corpus and the job that runs it over a
folder of tables (``documents``, ``embeddings``, ``pages``, ``benchmark``,
``labels``). Operators take DataFrames and keep only rows' own columns; jobs
take ``(spark, tables_dir)``. Tables that are read more than once are written
below ``spark.checkpoint.dir``, so that a lost executor costs a re-read.
"""
