"""Jobs that store tables: partitions replaced, skipped runs, re-runs and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from actiontally import schemas
from actiontally.compare import differences
from actiontally.plans import daily
from actiontally.sources.files import read_partitioned


def bag(df):
    return [tuple(r) for r in df.collect()]


def test_day_job_replaces_only_its_day_and_is_idempotent(spark, sf001, scratch):
    store_dir = os.path.join(scratch, "store")
    first = bag(daily.aggregate_day_job(spark, sf001, "2025-02-10", store_dir))
    other = bag(daily.aggregate_day_job(spark, sf001, "2025-02-11", store_dir))
    again = bag(daily.aggregate_day_job(spark, sf001, "2025-02-10", store_dir))
    assert first and other and differences(first, again) == ""
    table = read_partitioned(spark, store_dir, schemas.DAILY_COUNTS)
    assert differences(bag(table.where(F.col("day") == dt.date(2025, 2, 11))), other) == ""
    assert {r["day"] for r in table.select("day").distinct().collect()} == {dt.date(2025, 2, 10), dt.date(2025, 2, 11)}


def test_day_without_lines_is_skipped_and_keeps_stored_rows(spark, sf001, scratch):
    from actiontally.plans.daily import aggregate_day
    from actiontally.sources.action_log import read_action_log

    store_dir = os.path.join(scratch, "store")
    raw = read_action_log(spark, sf001)
    written = aggregate_day(spark, raw, "2025-02-10", store_dir)
    skipped = aggregate_day(spark, raw, "2025-01-01", store_dir)
    assert written.status == "written" and skipped.status == "skipped"
    assert skipped.rows.count() == 0
    table = read_partitioned(spark, store_dir, schemas.DAILY_COUNTS)
    assert table.select("day").distinct().count() == 1


def test_counts_from_the_line_table(spark, odd, scratch):
    from actiontally.functions.dates import window_dates
    from actiontally.operators.rollup import window_report
    from actiontally.plans.weekly import weekly_action_counts

    table = os.path.join(scratch, "lines")
    daily.ingest_action_log(spark, odd, table)
    from_table = bag(daily.counts_from_line_table(spark, table))
    assert differences(from_table, bag(daily.daily_action_counts(spark, odd))) == ""
    week = window_report(daily.counts_from_line_table(spark, table, window_dates("2025-03-03")), "2025-03-03")
    assert differences(bag(week), bag(weekly_action_counts(spark, odd))) == ""
    store_dir = os.path.join(scratch, "store")
    run = daily.aggregate_day_from_line_table(spark, table, "2025-02-10", store_dir)
    assert run.status == "written"
    assert differences(bag(run.rows), bag(daily.aggregate_day_job(spark, odd, "2025-02-10"))) == ""
    assert daily.aggregate_day_from_line_table(spark, table, "2025-01-01", store_dir).status == "skipped"


def test_line_table_scan_prunes_partitions(spark, odd, scratch):
    table = os.path.join(scratch, "lines")
    daily.ingest_action_log(spark, odd, table)
    plan = daily.counts_from_line_table(spark, table, ["2025-02-10"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "Exchange hashpartitioning(day" in plan
    assert plan.count("Exchange") == 1


def test_rows_written_in_place_replace_partitions_without_another_shuffle(spark, scratch):
    from actiontally.sources.files import write_partitions

    def jobs_of_write(path, **how):
        spark.sparkContext.setJobGroup(path, "write")
        counts = spark.range(400).groupBy((F.col("id") % 3).alias("day"), (F.col("id") % 50).alias("user")).count()
        write_partitions(counts, path, "day", **how)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(path))

    shuffled, placed = os.path.join(scratch, "shuffled"), os.path.join(scratch, "placed")
    for path in (shuffled, placed):
        write_partitions(spark.createDataFrame([(1, 7, 7), (9, 7, 7)], "day long, user long, count long"), path, "day")
    assert jobs_of_write(placed, in_place=True) < jobs_of_write(shuffled)
    found = bag(spark.read.parquet(placed))
    assert len(found) == 151 and differences(found, bag(spark.read.parquet(shuffled))) == ""
