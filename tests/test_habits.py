"""Sessions, lapse forecasts and shared logs. All addresses and keys are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from actiontally import schemas
from actiontally.operators.activity import activity_bits, silent_weeks
from actiontally.plans import habits
from actiontally.plans.inputs import lines

from .conftest import data_root


def deliver(spark, folder, file_id, day, rows):
    landed = dt.datetime(2025, 4, 20) + dt.timedelta(hours=file_id)
    found = [(file_id, f"c1/{day}.csv", i + 1, *row, landed) for i, row in enumerate(rows)]
    spark.createDataFrame(found, schemas.ACTION_LOG).write.mode("append").parquet(f"{folder}/action_log.parquet")


def test_sessions_cross_midnight_and_keep_pauses_of_the_exact_gap(spark, scratch):
    times = ["2025-02-10 23:00:00", "2025-02-10 23:30:00", "2025-02-11 00:00:00", "2025-02-11 00:00:00", "2025-02-11 00:30:01", "junk", None]
    deliver(spark, scratch, 1, "2025-02-10", [("a@x.org", "READ", t) for t in times] + [(None, "READ", times[0])])
    found = sorted(tuple(r) for r in habits.user_sessions(spark, scratch).collect())
    assert found == [
        ("a@x.org", dt.datetime(2025, 2, 10, 23), dt.datetime(2025, 2, 11), 4, 0, 4, 0, 0),
        ("a@x.org", dt.datetime(2025, 2, 11, 0, 30, 1), dt.datetime(2025, 2, 11, 0, 30, 1), 1, 0, 1, 0, 0),
    ]


def test_lapsed_users_had_the_greater_risk(spark):
    folder, t = f"{data_root()}/sf0.1", dt.date(2025, 3, 24)
    after = lines(spark, folder).where(F.col("day").between(t, t + dt.timedelta(days=6))).select("email").distinct()
    risks = habits.lapse_forecast(spark, folder, t).toPandas()
    lapsed = ~risks["email"].isin({r.email for r in after.collect()})
    ranks, n = risks["risk"].rank(), lapsed.sum()
    assert risks["risk"].between(0, 1).all() and n >= 50
    assert (ranks[lapsed].sum() - n * (n + 1) / 2) / (n * (len(risks) - n)) >= 0.75


def test_the_forecast_ignores_what_comes_later(spark, scratch):
    for i in range(40):
        day = dt.date(2025, 2, 10) + dt.timedelta(days=i)
        users = [f"u{n}@x.org" for n in range(12) if i % (n + 1) == 0]
        deliver(spark, scratch, i, day, [(u, "READ", None) for u in users])
    forecast = lambda: sorted(map(tuple, habits.lapse_forecast(spark, scratch, "2025-03-22").collect()))
    before = forecast()
    assert len(before) > 5
    deliver(spark, scratch, 90, "2025-03-22", [("u11@x.org", "READ", None), ("new@x.org", "READ", None)])
    assert forecast() == before


def test_days_given_twice_or_far_apart_set_their_bits_once(spark):
    # Made-up days on both sides of the end of a span, one of them twice.
    days = [dt.date(2025, 2, n) for n in (1, 1, 9, 28)]
    rows = activity_bits(spark.createDataFrame([(d, "a@x.org") for d in days], "day date, email string")).collect()
    dates = [dt.date(2025, 2, 2) + dt.timedelta(days=n) for n in range(55)]
    expected = {t: sum(1 << (t - d).days - 1 for d in set(days) if 1 <= (t - d).days <= 28) for t in dates}
    assert {r.report_date: r.active_bits for r in rows} == {t: bits for t, bits in expected.items() if bits}


def test_silent_weeks_follow_pauses(spark):
    # Made-up lines per day: a pause of eight days, then nothing more.
    days = [(dt.date(2025, 2, 1), 2), (dt.date(2025, 2, 3), 3), (dt.date(2025, 2, 11), 1)]
    rows = silent_weeks(spark.createDataFrame([("a@x.org", d, n) for d, n in days], "email string, day date, lines long")).collect()
    after = [(dt.date(2025, 2, 19) + dt.timedelta(days=n), 1) for n in range(7)]
    assert sorted((r.report_date, r.prev_lines) for r in rows) == [(dt.date(2025, 2, 11), 5), *after]
