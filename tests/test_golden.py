"""Hand-written raw log files: every semantic case of the daily and weekly jobs."""

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from actiontally.operators.counts import count_actions
from actiontally.operators.rollup import window_report
from actiontally.sources.files import export_counts_csv, read_dated_counts_csv, read_raw_log_csv
from actiontally.schemas import COUNTERS
from actiontally.sources.tables import SchemaMismatch

# Made-up log lines: nulls, a duplicate, letter case, unknown actions, a bad time, an empty file.
LOGS = {
    "2024-09-09.csv": "a@example.com,CREATE,2024-09-09 12:00:00",
    "2024-09-10.csv": "\n".join([
        "a@example.com,CREATE,2024-09-10 00:00:00",
        "a@example.com,READ,2024-09-10 08:00:00",
        "a@example.com,READ,2024-09-10 08:00:00",
        "a@example.com,UPDATE,2024-09-10 09:00:00",
        "a@example.com,UPDATE,2024-09-10 09:01:00",
        "a@example.com,UPDATE,2024-09-10 09:02:00",
        "b@example.com,DELETE,2024-09-10 23:59:59",
    ]),
    "2024-09-12.csv": "",
    "2024-09-13.csv": "\n".join([
        "A@example.com,READ,2024-09-13 10:00:00",
        "c@example.com,LOGIN,2024-09-13 10:00:01",
        "c@example.com,read,2024-09-13 10:00:02",
        ",CREATE,2024-09-13 10:00:03",
        "b@example.com,,2024-09-13 10:00:04",
        "b@example.com,READ,not-a-time",
        "b@example.com,UPDATE,2024-08-01 10:00:05",
    ]),
    "2024-09-16.csv": "a@example.com,DELETE,2024-09-16 23:59:59",
    "2024-09-17.csv": "a@example.com,READ,2024-09-17 00:00:00",
}

EXPECTED_DAILY = {
    ("2024-09-09", "a@example.com", 1, 0, 0, 0),
    ("2024-09-10", "a@example.com", 1, 2, 3, 0),
    ("2024-09-10", "b@example.com", 0, 0, 0, 1),
    ("2024-09-13", None, 1, 0, 0, 0),
    ("2024-09-13", "A@example.com", 0, 1, 0, 0),
    ("2024-09-13", "b@example.com", 0, 1, 1, 0),
    ("2024-09-13", "c@example.com", 0, 0, 0, 0),
    ("2024-09-16", "a@example.com", 0, 0, 0, 1),
    ("2024-09-17", "a@example.com", 0, 1, 0, 0),
}

EXPECTED_REPORT_CSV = [
    ["email", "create_count", "read_count", "update_count", "delete_count"],
    ["", "1", "0", "0", "0"],
    ["A@example.com", "0", "1", "0", "0"],
    ["a@example.com", "1", "2", "3", "1"],
    ["b@example.com", "0", "1", "1", "1"],
    ["c@example.com", "0", "0", "0", "0"],
]


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("input")
    for name, text in LOGS.items():
        (folder / name).write_text(text)
    return str(folder)


@pytest.fixture(scope="module")
def daily(spark, log_dir):
    return count_actions(read_raw_log_csv(spark, log_dir))


def rows(df):
    return {(r[0].isoformat(), r[1], *r[2:]) for r in df.collect()}


def test_daily_counts_follow_every_rule(daily):
    got = rows(daily.select("day", "email", *COUNTERS))
    assert got == EXPECTED_DAILY
    # Counts bound by column name, not position: the pandas mix-up would give 1,0,2,3.
    assert ("2024-09-10", "a@example.com", 1, 0, 2, 3) not in got


def test_bad_time_still_counts(spark, log_dir):
    raw = read_raw_log_csv(spark, log_dir)
    bad = raw.where(F.col("dt").isNull()).collect()
    assert [(r["email"], r["action"]) for r in bad] == [("b@example.com", "READ")]


def test_weekly_report_window_excludes_t_and_t_minus_8(daily):
    report = window_report(daily, "2024-09-17")
    got = {(r["email"], r["create_count"], r["read_count"], r["update_count"], r["delete_count"]) for r in report.collect()}
    assert got == {tuple(None if v == "" else (int(v) if v.isdigit() else v) for v in row) for row in EXPECTED_REPORT_CSV[1:]}


def test_weekly_export_file_is_sorted_with_header(spark, daily, tmp_path):
    out = str(tmp_path / "output")
    written = export_counts_csv(window_report(daily, "2024-09-17"), out, "report_date")
    assert written == ["2024-09-17"]
    # Hidden names (checksums of the local file system) are skipped by every reader.
    assert sorted(n for n in os.listdir(out) if not n.startswith((".", "_"))) == ["2024-09-17.csv"]
    with open(os.path.join(out, "2024-09-17.csv")) as fh:
        assert list(csv.reader(fh)) == EXPECTED_REPORT_CSV


def test_daily_files_are_read_by_their_own_headers(spark, daily, tmp_path):
    out = tmp_path / "intermediate"
    export_counts_csv(daily, str(out), "day")
    assert rows(read_dated_counts_csv(spark, str(out)).select("day", "email", *COUNTERS)) == EXPECTED_DAILY
    (out / "2024-09-18.csv").write_text("read_count,note,email,create_count,update_count,delete_count\n2,x,a,1,3,4\n")
    (out / "2024-9-14.csv").write_text('email,delete_count\n"",7\nb,\n')
    (out / "2024-09-15.csv").write_text("")
    added = {("2024-09-18", "a", 1, 2, 3, 4), ("2024-09-14", "", 0, 0, 0, 7), ("2024-09-14", "b", 0, 0, 0, 0)}
    assert rows(read_dated_counts_csv(spark, str(out)).select("day", "email", *COUNTERS)) == EXPECTED_DAILY | added
    some = read_dated_counts_csv(spark, str(out), days=["2024-09-14", "2024-09-20"])
    assert {r.email for r in some.collect()} == {"", "b"}
    (out / "2024-09-19.csv").write_text("address,read_count\na,1\n")
    with pytest.raises(SchemaMismatch, match="email"):
        read_dated_counts_csv(spark, str(out))


def test_empty_window_gives_no_rows(daily):
    assert window_report(daily, "2024-09-01").count() == 0


def test_reading_chosen_days_skips_absent_files(spark, log_dir):
    days = [dt.date(2024, 9, 10) + dt.timedelta(days=i) for i in range(7)]
    got = read_raw_log_csv(spark, log_dir, days)
    assert {r["day"] for r in got.select("day").distinct().collect()} == {
        dt.date(2024, 9, 10), dt.date(2024, 9, 13), dt.date(2024, 9, 16)
    }
    assert got.count() == 7 + 7 + 1


def test_union_by_name_fills_missing_counters(spark):
    from actiontally.operators.counts import complete_counters, union_by_name

    # Made-up daily rows: one frame lacks two counters and orders columns differently.
    a = spark.createDataFrame([("x", 1, 2, 3, 4)], "email string, create_count bigint, read_count bigint, update_count bigint, delete_count bigint")
    b = spark.createDataFrame([(5, "y")], "read_count bigint, email string")
    got = {tuple(r) for r in union_by_name([a, b]).select("email", *COUNTERS).collect()}
    assert got == {("x", 1, 2, 3, 4), ("y", 0, 5, 0, 0)}
    only = complete_counters(spark.createDataFrame([("z",)], "email string"))
    assert [tuple(r) for r in only.select("email", *COUNTERS).collect()] == [("z", 0, 0, 0, 0)]
