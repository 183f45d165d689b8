"""Sessions kept by a stream. All log lines are made up."""

import datetime as dt

import pytest

from actiontally import schemas
from actiontally.plans import paths
from actiontally.plans.habits import user_sessions


def rows_of(frame):
    return [tuple(r) for r in frame.collect()]


def land(spark, folder, file_id, log_file, lines):
    landed = dt.datetime(2025, 4, 20) + dt.timedelta(hours=file_id)
    rows = [(file_id, log_file, n + 1, email, "READ", time, landed) for n, (email, time) in enumerate(lines)]
    # One row comes twice, as the loader sometimes stores it.
    spark.createDataFrame([*rows, rows[0]], schemas.ACTION_LOG).coalesce(1).write.mode("append").parquet(f"{folder}/action_log.parquet")


def test_steps_of_paths_are_lines_that_share_a_session(spark):
    # Made-up lines: two around midnight, one alone, and two of the same second, told apart by their number.
    at = [(5, 23, 50), (6, 0, 10), (6, 12, 0), (7, 9, 0), (7, 9, 0)]
    rows = [("a@x.org", action, dt.datetime(2025, 2, *when), "c1", n) for n, (when, action) in enumerate(zip(at, "abcde"))]
    timed = spark.createDataFrame(rows[::-1], "email string, action string, time timestamp_ntz, log_file string, line_no int")
    found = paths.session_steps(timed).orderBy("session", "at").collect()
    assert [(r.session, r.action) for r in found] == [(rows[0][2], "a"), (rows[0][2], "b"), (rows[3][2], "d"), (rows[3][2], "e")]
