"""Named jobs and reports. Each takes ``(spark, tables_dir, ...)`` and returns a DataFrame.

``tables_dir`` holds the landing tables as ``<name>.parquet``. Jobs that
store tables write below ``spark.checkpoint.dir`` unless given a path.
"""
