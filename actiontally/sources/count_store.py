"""Daily counts stored by earlier runs: resolve rewrites of a stored file.

Each ``count_file`` (``shard/yyyy-MM-dd.csv``) may have been written more
than once; all rows of its latest ``written_at`` replace earlier writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally import schemas
from actiontally.functions.dates import file_day
from actiontally.sources.tables import read_table


def read_count_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored counts, checked against their declared names and types."""
    return read_table(spark, tables_dir, "count_store", schemas.COUNT_STORE)


def latest_writes(store: DataFrame) -> DataFrame:
    """Only the rows of each count_file's latest write, with a ``day`` column."""
    latest = store.groupBy("count_file").agg(F.max("written_at").alias("written_at"))
    kept = store.join(latest, ["count_file", "written_at"], "left_semi")
    return kept.withColumn("day", file_day(F.col("count_file")))


def stored_daily_counts(store: DataFrame) -> DataFrame:
    """One row per (day, email): counters summed across shards and repeats, null as 0."""
    rows = latest_writes(store)
    return rows.groupBy("day", "email").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in schemas.COUNTERS]
    )
