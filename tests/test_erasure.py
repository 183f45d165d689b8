"""Erasing users, and grouping them. All addresses are made up."""

import datetime as dt
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from actiontally import schemas
from actiontally.compare import differences
from actiontally.operators.counts import sum_counters
from actiontally.plans.erasure import erase_user_data
from actiontally.plans.inputs import merged_daily
from actiontally.plans.segments import user_segments
from actiontally.sources.action_log import read_action_log
from actiontally.sources.files import read_partitioned

from .test_user_insights import DAY0, write_log


def rows_of(frame):
    return [tuple(r) for r in frame.collect()]


def test_every_spelling_goes_and_all_others_stay(spark, scratch):
    emails = ["gone@x.org", " GONE@x.org ", "gone@x.orgs", None, "", "stays@x.org"]
    log = [("c1", DAY0, e, "READ", None) for e in emails * 2] + [("c2", DAY0, "Gone@x.org", "READ", None), ("c3", DAY0, None, "READ", None)]
    at = dt.datetime(2025, 2, 1)
    store = [("s1/2025-01-30.csv", e, 1, 2, 3, 4, at) for e in emails] + [("s2/2025-02-03.csv", "stays@x.org", 9, 9, 9, 9, at)]
    write_log(spark, scratch, log, store)
    out = os.path.join(scratch, "out")
    receipt = {tuple(r) for r in erase_user_data(spark, scratch, ["gone@X.org", ""], out).collect()}
    assert receipt == {
        ("action_log", "c1/2025-02-03.csv", 4, 8),
        ("action_log", "c2/2025-02-03.csv", 1, 0),
        ("action_log", "c3/2025-02-03.csv", 0, 1),
        ("count_store", "s1/2025-01-30.csv", 2, 4),
        ("count_store", "s2/2025-02-03.csv", 0, 1),
    }
    kept = [None, "", "gone@x.orgs", "stays@x.org"]
    others = merged_daily(spark, scratch).where(F.col("email").isin(kept[1:]) | F.col("email").isNull())
    assert differences(rows_of(read_partitioned(spark, f"{out}/daily", schemas.DAILY_COUNTS)), rows_of(others.select(*schemas.DAILY_COUNTS.names))) == ""
    for table in ("daily", "reports", "count_store.parquet", "action_log.parquet"):
        assert {r.email for r in spark.read.parquet(f"{out}/{table}").collect()} == set(kept)
    assert Counter(r.email for r in read_action_log(spark, out).collect()) == {None: 3, "": 2, "gone@x.orgs": 2, "stays@x.org": 2}
    again = erase_user_data(spark, out, ["gone@x.org"], os.path.join(scratch, "again"), f"{out}/daily", f"{out}/reports")
    assert all(r.removed_rows == 0 for r in again.collect())


def test_the_receipt_reads_no_addresses(spark, scratch):
    write_log(spark, scratch, [("c1", DAY0, "gone@x.org", "READ", None)] * 2)
    receipt = erase_user_data(spark, scratch, ["gone@x.org"], os.path.join(scratch, "out"))
    assert "email" not in receipt._jdf.queryExecution().executedPlan().toString()
    assert ("action_log", "c1/2025-02-03.csv", 2, 0) in rows_of(receipt)
    for table in ("daily", "reports"):
        assert read_partitioned(spark, f"{scratch}/out/{table}", schemas.DAILY_COUNTS if table == "daily" else schemas.WEEKLY_REPORT).isEmpty()


def test_segments_are_close_groups(spark, sf001, scratch):
    segment = {r.email: r.segment for r in user_segments(spark, sf001).collect()}
    totals = {r.email: np.log1p(r[1:]) for r in sum_counters(merged_daily(spark, sf001).where("email is not null"), ["email"]).collect()}
    assert segment.keys() == totals.keys() and set(segment.values()) == {1, 2, 3, 4, 5}
    points, own = np.array(list(totals.values())), np.array([segment[e] for e in totals])
    centres = np.array([points[own == s].mean(axis=0) for s in range(1, 6)])
    distance = np.linalg.norm(points[:, None] - centres, axis=2)
    assert (distance[np.arange(len(own)), own - 1] <= distance.min(axis=1) + 1e-9).mean() >= 0.99
    activity = [np.expm1(points[own == s]).sum(axis=1).mean() for s in range(1, 6)]
    assert activity == sorted(activity)

    write_log(spark, scratch, [("c1", DAY0, e, "READ", None) for e in ["a", "b", "c", "c", None]])
    assert {(r.email, r.segment) for r in user_segments(spark, scratch).collect()} == {("a", 1), ("b", 1), ("c", 2)}
