"""Erase users from everything that is stored about them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally import schemas
from actiontally.functions.text import email_key
from actiontally.operators.rollup import rolling_reports
from actiontally.plans.inputs import merged_daily
from actiontally.settings import run_dir
from actiontally.sources.action_log import read_action_log
from actiontally.sources.count_store import read_count_store
from actiontally.sources.files import read_partitioned, write_partitions, written

SERVICE_ACCOUNT = "sync.agent@relay.example"


def belongs_to(addresses: Sequence[str]) -> Column:
    """Whether a row's ``email`` is one of ``addresses``, in any case and with any spaces around it.

    A key has as many letters as the trimmed address, so only addresses of a
    fitting length are put in lower case.
    """
    keys = [email_key(F.lit(a)) for a in addresses]
    fits = F.length(F.trim("email")).isin(*[F.length(k) for k in keys])
    return F.coalesce(fits & email_key(F.col("email")).isin(*keys), F.lit(False))


def erase_user_data(
    spark: SparkSession,
    tables_dir: str,
    addresses: Sequence[str] = (SERVICE_ACCOUNT,),
    out_dir: str | None = None,
    daily_dir: str | None = None,
    reports_dir: str | None = None,
) -> DataFrame:
    """Write copies of all stored tables without the given users; returns a receipt of what was removed.

    Below ``out_dir`` come ``action_log.parquet``, ``count_store.parquet``,
    and the daily counts and weekly reports as ``daily`` and ``reports``. The
    last two are copied from ``daily_dir`` and ``reports_dir``, or made from
    the tables as they were. Either way the rows of all other users stay as
    they are; counting anew from the erased log could bring back older stored
    days. Put the copies in place of the originals, then delete those.

    Every row counts, those of replaced deliveries and earlier writes
    included; rows without an address always stay. The receipt has the rows
    removed and kept for each file of the first two tables, and no address.
    It compares the originals with the copies, so read it while both are there.

    Addresses are looked at once per table: the receipt reads file names alone,
    and reports made here are summed from the daily counts that stay.
    """
    out = out_dir or run_dir(spark, "erased")
    goes = belongs_to(addresses)
    receipts = []
    for name, table, file in (
        ("action_log", read_action_log(spark, tables_dir), "log_file"),
        ("count_store", read_count_store(spark, tables_dir), "count_file"),
    ):
        copy = written(table.where(~goes), f"{out}/{name}.parquet")
        rows = table.select(file, F.lit(False).alias("kept")).union(copy.select(file, F.lit(True)))
        kept = F.count_if("kept")
        counts = rows.groupBy(F.lit(name).alias("table_name"), F.col(file).alias("file_name"))
        receipts.append(counts.agg((F.count_if(~F.col("kept")) - kept).alias("removed_rows"), kept.alias("kept_rows")))

    daily = read_partitioned(spark, daily_dir, schemas.DAILY_COUNTS) if daily_dir else merged_daily(spark, tables_dir)
    write_partitions(daily.where(~goes), f"{out}/daily", "day")
    if reports_dir:
        reports = read_partitioned(spark, reports_dir, schemas.WEEKLY_REPORT).where(~goes)
    else:
        reports = rolling_reports(read_partitioned(spark, f"{out}/daily", schemas.DAILY_COUNTS))
    write_partitions(reports, f"{out}/reports", "report_date")
    return receipts[0].union(receipts[1])
