"""Shared inputs of the plans: effective lines, daily counts and the merged store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


from actiontally.functions.dates import in_window
from actiontally.operators.counts import count_actions
from actiontally.operators.store import merge_store
from actiontally.sources.action_log import effective_lines, latest_deliveries, narrow_to_days, read_action_log
from actiontally.sources.count_store import read_count_store, stored_daily_counts


def lines(
    spark: SparkSession,
    tables_dir: str,
    day_filter: Column | None = None,
    columns: Sequence[str] = ("email", "action"),
    days=None,
) -> DataFrame:
    """Effective lines of ``action_log`` (``file_id, line_no, day`` and ``columns``).

    ``day_filter`` keeps only the days it matches, before any shuffle;
    ``days`` (a list of dates) also narrows the scan to those days' files.
    """
    return effective_lines(read_action_log(spark, tables_dir), day_filter, columns, days=days)


def raw_daily(spark: SparkSession, tables_dir: str, day_filter: Column | None = None, days=None) -> DataFrame:
    """Daily per-user counts recomputed from the raw log."""
    return count_actions(lines(spark, tables_dir, day_filter, days=days))


def stored_daily(spark: SparkSession, tables_dir: str, day_filter: Column | None = None, days=None) -> DataFrame:
    """Daily per-user counts stored by earlier runs (latest write of each file)."""
    store = read_count_store(spark, tables_dir)
    if days is not None:
        store = narrow_to_days(store, "count_file", days)
        in_days = F.col("day").isin(list(days))
        day_filter = in_days if day_filter is None else (day_filter & in_days)
    daily = stored_daily_counts(store)
    return daily.where(day_filter) if day_filter is not None else daily


def merged_daily(spark: SparkSession, tables_dir: str, day_filter: Column | None = None, days=None) -> DataFrame:
    """The daily store after the merge: raw-log days replace stored days.

    The replaced days are those of the latest deliveries (each has lines),
    read from the small delivery table rather than from the counts.
    """
    raw = read_action_log(spark, tables_dir)
    if days is not None:
        raw = narrow_to_days(raw, "log_file", days)
        in_days = F.col("day").isin(list(days))
        day_filter = in_days if day_filter is None else (day_filter & in_days)
    replaced = latest_deliveries(raw, day_filter).select("day")
    return merge_store(
        raw_daily(spark, tables_dir, day_filter, days), stored_daily(spark, tables_dir, day_filter, days), replaced
    )


def window_filter(report_date, days: int = 7) -> Column:
    return in_window(F.col("day"), report_date, days)
