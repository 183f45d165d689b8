"""Daily per-user action counts from the raw log, and the scheduled day job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally import schemas
from actiontally.functions.dates import as_date, as_timestamp
from actiontally.operators.counts import (
    count_actions,
    count_by_user_action as long_counts,
    drop_null_keys as without_null_keys,
)
from actiontally.plans.inputs import lines
from actiontally.settings import run_dir
from actiontally.sources.action_log import effective_lines, has_lines, landed_by, read_action_log, typed_lines
from actiontally.sources.files import read_partitioned, write_partitions
from actiontally.sources.tables import read_table


def daily_action_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each user's CREATE, READ, UPDATE and DELETE lines per log day, stored by day.

    Reads ``action_log`` with a declared schema, takes the day from the file
    name, writes a table partitioned by ``day`` and returns its rows.
    """
    out = out_dir or run_dir(spark, "daily_action_counts")
    write_partitions(count_actions(lines(spark, tables_dir)), out, "day")
    return read_partitioned(spark, out, schemas.DAILY_COUNTS)


@dataclass
class DayRun:
    """Outcome of one scheduled day job."""

    day: object
    status: str  # "written" or "skipped"
    store_dir: str
    rows: DataFrame


def aggregate_day(spark: SparkSession, raw: DataFrame, day, store_dir: str) -> DayRun:
    """Count log day ``day`` and replace partition ``day`` of the store at ``store_dir``.

    Only files named for the day are read: file-name predicates reach the
    scan. When the day has no effective line nothing is written, an earlier
    result stays, and the run is skipped.
    """
    d = as_date(day)
    daily = count_actions(effective_lines(raw, columns=("email", "action"), days=[d]))
    if not has_lines(raw, [d]):
        return DayRun(d, "skipped", store_dir, spark.createDataFrame([], schemas.DAILY_COUNTS))
    write_partitions(daily, store_dir, "day")
    rows = read_partitioned(spark, store_dir, schemas.DAILY_COUNTS).where(F.col("day") == F.lit(d))
    return DayRun(d, "written", store_dir, rows)


def aggregate_day_job(
    spark: SparkSession, tables_dir: str, day="2025-02-10", store_dir: str | None = None
) -> DataFrame:
    """Scheduled daily entry point: count day D and store it, replacing only day D."""
    d = as_date(day)
    store = store_dir or run_dir(spark, "daily_store")
    return aggregate_day(spark, read_action_log(spark, tables_dir), d, store).rows


def count_by_user_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (day, email, action as written), unknown and null actions included."""
    return long_counts(lines(spark, tables_dir))


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-user counts leaving out lines with a null email or a null action."""
    return count_actions(without_null_keys(lines(spark, tables_dir)))


def action_vocabulary_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-user counts with the counted actions taken from ``action_types``.

    The vocabulary decides the output columns, so its rows are read on the
    driver when the plan is built, as ``pivot`` does with listed values.
    """
    vocab = read_table(spark, tables_dir, "action_types", schemas.ACTION_TYPES)
    entries = sorted(vocab.collect(), key=lambda r: r["ordinal"])
    return count_actions(
        lines(spark, tables_dir),
        actions=[r["action"] for r in entries],
        counters=[r["counter"] for r in entries],
    )


def daily_counts_as_of(spark: SparkSession, tables_dir: str, as_of="2025-03-01 00:00:00") -> DataFrame:
    """Daily per-user counts as they stood at ``as_of``: only deliveries landed by then."""
    raw = landed_by(read_action_log(spark, tables_dir), as_timestamp(as_of))
    return count_actions(effective_lines(raw, columns=("email", "action")))


def lifetime_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user totals over the whole log, with line totals and active days.

    Counted first per (email, day) so active days need no distinct aggregate.
    """
    per_day = lines(spark, tables_dir).groupBy("email", "day").agg(
        *[F.count_if(F.col("action") == a).alias(c) for a, c in zip(schemas.ACTIONS, schemas.COUNTERS)],
        F.count(F.lit(1)).alias("lines"),
    )
    return per_day.groupBy("email").agg(
        *[F.sum(c).cast("long").alias(c) for c in schemas.COUNTERS],
        F.sum("lines").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("active_days"),
    )


def daily_action_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log day: all lines, each counted action, other lines and distinct users."""
    per_user = lines(spark, tables_dir).groupBy("day", "email").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("action") == a).alias(c) for a, c in zip(schemas.ACTIONS, schemas.COUNTERS)],
    )
    totals = per_user.groupBy("day").agg(
        F.sum("lines").cast("long").alias("lines"),
        *[F.sum(c).cast("long").alias(c) for c in schemas.COUNTERS],
        F.count("email").alias("users"),
    )
    other = F.col("lines") - sum((F.col(c) for c in schemas.COUNTERS), F.lit(0))
    return totals.select("day", "lines", *schemas.COUNTERS, other.cast("long").alias("other_lines"), "users")


def ingest_action_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load effective lines into a typed table partitioned by day.

    Each file keeps only its latest delivery, every line of it; ``event_time``
    is ``dt`` parsed strictly, null when it does not fit. Loading again
    replaces the same day partitions with the same rows.
    """
    out = out_dir or run_dir(spark, "action_log_table")
    typed = typed_lines(effective_lines(read_action_log(spark, tables_dir)))
    write_partitions(typed, out, "day")
    return read_partitioned(spark, out, schemas.INGESTED_LOG)


def read_line_table(spark: SparkSession, log_table_dir: str) -> DataFrame:
    """The typed line table written by ``ingest_action_log`` (or kept by the stream)."""
    return spark.read.schema(schemas.INGESTED_LOG).parquet(log_table_dir).select(*schemas.INGESTED_LOG.names)


def counts_from_line_table(spark: SparkSession, log_table_dir: str, days=None) -> DataFrame:
    """Daily per-user counts from the line table, reading only ``days`` partitions when given.

    Lines there are already effective (latest deliveries, copies removed), so
    counting needs no line shuffle: one aggregation, combined map-side.
    """
    lines = read_line_table(spark, log_table_dir)
    if days is not None:
        lines = lines.where(F.col("day").isin([as_date(d) for d in days]))
    return count_actions(lines)


def aggregate_day_from_line_table(spark: SparkSession, log_table_dir: str, day, store_dir: str) -> DayRun:
    """The scheduled day job over the line table: count partition D, replace store partition D."""
    d = as_date(day)
    daily = counts_from_line_table(spark, log_table_dir, [d])
    if daily.isEmpty():
        return DayRun(d, "skipped", store_dir, spark.createDataFrame([], schemas.DAILY_COUNTS))
    write_partitions(daily, store_dir, "day")
    rows = read_partitioned(spark, store_dir, schemas.DAILY_COUNTS).where(F.col("day") == F.lit(d))
    return DayRun(d, "written", store_dir, rows)
