"""Weekly per-user reports: the seven log days before a report date T."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally.functions.dates import as_date, ntz_lit, window_dates
from actiontally.functions.text import email_domain, email_key
from actiontally.operators.counts import action_counters, count_actions
from actiontally.operators.rollup import report_change, rolling_reports, window_report
from actiontally.plans.inputs import lines, raw_daily, stored_daily
from actiontally.schemas import COUNTERS
from actiontally.sources.events import read_event_lines


def weekly_action_counts(spark: SparkSession, tables_dir: str, report_date="2025-03-03") -> DataFrame:
    """Flagship: per user, counted actions over log days T-7 .. T-1 of the raw log.

    Only the window's files reach the shuffles. Counting the window's lines
    per email in one aggregation equals summing the seven daily results, with
    one shuffle less; users idle on some days still get their row.
    """
    t = as_date(report_date)
    window_lines = lines(spark, tables_dir, days=window_dates(t))
    return count_actions(window_lines, keys=["email"]).select(F.lit(t).alias("report_date"), "email", *COUNTERS)


def weekly_counts_from_store(spark: SparkSession, tables_dir: str, report_date="2025-01-20") -> DataFrame:
    """Weekly per-user counts summed from stored daily results, tolerating missing days."""
    t = as_date(report_date)
    return window_report(stored_daily(spark, tables_dir, days=window_dates(t)), t)


def events_weekly_action_counts(spark: SparkSession, tables_dir: str, report_date="2024-01-15") -> DataFrame:
    """The weekly report on the shared ``events`` table read as an action log."""
    t = as_date(report_date)
    # A range on ts itself reaches the Parquet scan; it selects the same days as the date of ts.
    start = _dt.datetime.combine(t - _dt.timedelta(days=7), _dt.time())
    end = _dt.datetime.combine(t, _dt.time())
    events = read_event_lines(spark, tables_dir, (F.col("ts") >= ntz_lit(start)) & (F.col("ts") < ntz_lit(end)))
    daily = count_actions(events)
    return window_report(daily, t)


def events_rolling_weekly_counts(
    spark: SparkSession, tables_dir: str, first="2024-01-08", last="2024-01-31"
) -> DataFrame:
    """Weekly reports for every report date in [first, last] on ``events``, in one pass."""
    daily = count_actions(read_event_lines(spark, tables_dir).where(F.col("day").isNotNull()))
    return rolling_reports(daily, first=as_date(first), last=as_date(last))


def normalized_weekly_counts(spark: SparkSession, tables_dir: str, report_date="2025-03-03") -> DataFrame:
    """The weekly report with addresses matched regardless of case and surrounding spaces."""
    t = as_date(report_date)
    keyed = lines(spark, tables_dir, days=window_dates(t)).withColumn("email_key", email_key(F.col("email")))
    return keyed.groupBy("email_key").agg(*action_counters()).select(
        F.lit(t).alias("report_date"), "email_key", *COUNTERS
    )


def weekly_totals_by_domain(spark: SparkSession, tables_dir: str, report_date="2025-03-03") -> DataFrame:
    """Weekly action totals and distinct users per email domain."""
    t = as_date(report_date)
    per_user = count_actions(lines(spark, tables_dir, days=window_dates(t)), keys=["email"])
    per_domain = per_user.withColumn("domain", email_domain(F.col("email"))).groupBy("domain").agg(
        F.count("email").alias("users"),
        *[F.sum(c).cast("long").alias(c) for c in COUNTERS],
    )
    return per_domain.select(F.lit(t).alias("report_date"), "domain", "users", *COUNTERS)


def weekly_report_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date and user, each weekly counter minus its value one week earlier."""
    return report_change(raw_daily(spark, tables_dir))
