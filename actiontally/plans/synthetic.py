"""Synthetic logs for tests and load runs, driven by the ``log_profiles`` settings table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from actiontally import schemas
from actiontally.operators import synthetic
from actiontally.settings import run_dir
from actiontally.sources.files import write_dated_csv
from actiontally.sources.tables import read_table


def _profiles(spark: SparkSession, tables_dir: str):
    """The settings rows: a handful of profiles, read on the driver to size ``spark.range``."""
    return read_table(spark, tables_dir, "log_profiles", schemas.LOG_PROFILES).collect()


def generate_user_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile's reproducible pool of addresses, one row per user index."""
    pools = [
        synthetic.user_pool(spark, p["profile"], p["users_count"], p["draw_key"], p["domains"])
        for p in _profiles(spark, tables_dir)
    ]
    return reduce(DataFrame.unionByName, pools)


def generate_action_logs(
    spark: SparkSession, tables_dir: str, profile: str = "month_demo", out_dir: str | None = None
) -> DataFrame:
    """Generate a profile's logs and write one headerless ``yyyy-MM-dd.csv`` per day.

    A file already present for a day is replaced. Returns the generated rows.
    """
    found = [p for p in _profiles(spark, tables_dir) if p["profile"] == profile]
    if not found:
        raise ValueError(f"unknown profile {profile!r}")
    p = found[0]
    rows = synthetic.action_log(
        spark,
        p["profile"],
        p["start_day"],
        p["days_count"],
        p["users_count"],
        p["events_per_day"],
        p["draw_key"],
        p["domains"],
    )
    write_dated_csv(rows, out_dir or run_dir(spark, f"logs-{profile}"), "day", ["email", "action", "dt"], header=False)
    return rows
