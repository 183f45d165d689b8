import datetime as dt

import pytest
from pyspark.sql import functions as F

from actiontally.functions.dates import as_date, file_day, parse_day, strict_time
from actiontally.functions.text import email_domain, email_key


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_parse_day_accepts_padded_and_unpadded(spark):
    got = one_column(spark, ["2024-02-29", "2024-9-1", "2025-02-03"], parse_day)
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 9, 1), dt.date(2025, 2, 3)]


def test_parse_day_rejects_impossible_and_decorated(spark):
    bad = ["2024-02-30", "10.09.2024", " 2024-09-01", "2024-09-01 ", "2024-09-01T07:00", "2024-009-01", None, ""]
    assert one_column(spark, bad, parse_day) == [None] * len(bad)


def test_file_day_reads_last_path_part(spark):
    got = one_column(spark, ["edge-000/2025-02-03.csv", "edge-002/2025-2-3.csv", "x/notadate.csv", "x/2025-02-03.txt"], file_day)
    assert got == [dt.date(2025, 2, 3), dt.date(2025, 2, 3), None, None]


def test_strict_time_only_exact_real_times(spark):
    values = ["2025-02-03 10:00:00", "2025-02-03T10:00:00.000", "2025-02-30 10:00:00", "2025-02-03 24:61:00",
              "1739000000", "n/a", None, "2025/02/11 08:15"]
    got = one_column(spark, values, strict_time)
    assert got[0] == dt.datetime(2025, 2, 3, 10, 0, 0)
    assert got[1:] == [None] * (len(values) - 1)


def test_email_key_trims_and_lowercases_simply(spark):
    # Made-up addresses for the test.
    values = ["  Ann@X.test ", "İLKER@x.test", "STRASSE@x.test", "   ", None, "ΣΟΦΟΣ@x.test"]
    got = one_column(spark, values, email_key)
    assert got == ["ann@x.test", "ilker@x.test", "strasse@x.test", None, None, "σοφοσ@x.test"]


def test_email_domain(spark):
    got = one_column(spark, [" a@B.Example ", "no-at-sign", None, "a@b@C.test"], email_domain)
    assert got == ["b.example", None, None, "c.test"]


def test_as_date_checks_arguments():
    assert as_date("2024-9-1") == dt.date(2024, 9, 1)
    for bad in ["2024-02-30", "10.09.2024", "2024-09-01 ", "24-9-1"]:
        with pytest.raises(ValueError):
            as_date(bad)
