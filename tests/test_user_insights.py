"""Histories, stays, unusual days, paths and early answers, on small logs. All addresses and lines are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from actiontally import schemas
from actiontally.compare import differences
from actiontally.plans.answers import requests_answered_early
from actiontally.plans.history import unusual_user_days, user_history, user_stay_curve
from actiontally.plans.inputs import merged_daily
from actiontally.plans.paths import frequent_action_paths

DAY0 = dt.date(2025, 2, 3)


def write_log(spark, folder, rows, store=()):
    """``rows`` of collector, day, email, action and time; one file per collector and day, landed the next morning."""
    files, out, manifest = {}, [], {}
    for collector, day, email, action, time in rows:
        name = f"{collector}/{day}.csv"
        number = files.setdefault(name, [len(files) + 1, 0])
        number[1] += 1
        landed = dt.datetime.combine(day, dt.time(6)) + dt.timedelta(days=1)
        out.append((number[0], name, number[1], email, action, time, landed))
        manifest[name] = (number[0], name, landed)
    spark.createDataFrame(out, schemas.ACTION_LOG).write.parquet(f"{folder}/action_log.parquet")
    spark.createDataFrame(list(manifest.values()), schemas.LOG_MANIFEST).write.parquet(f"{folder}/log_manifest.parquet")
    spark.createDataFrame(list(store), schemas.COUNT_STORE).write.parquet(f"{folder}/count_store.parquet")


def rows_of(frame):
    return [tuple(r) for r in frame.collect()]


def test_histories_join_without_a_shuffle(spark, sf001):
    history = user_history(spark, sf001, buckets=4)
    unfolded = history.select("email", F.explode("days").alias("d")).select("d.day", "email", *[f"d.{c}" for c in schemas.COUNTERS])
    assert differences(rows_of(unfolded), rows_of(merged_daily(spark, sf001).select("day", "email", *schemas.COUNTERS))) == ""
    assert all(r.days == sorted(r.days) for r in history.collect())
    other = user_history(spark, sf001, buckets=4)
    plan = lambda frame: frame._jdf.queryExecution().executedPlan().toString()
    joined = plan(history.hint("merge").join(other, "email"))
    assert "SortMergeJoin" in joined and "Exchange" not in joined
    # With one task per file, a lookup has one task, as it reads one bucket.
    spark.conf.set("spark.sql.files.openCostInBytes", "1g")
    tasks = lambda frame: frame._jdf.queryExecution().toRdd().getNumPartitions()
    try:
        assert (tasks(history), tasks(history.where("email = 'a@x.org'"))) == (4, 1)
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_stays_follow_the_worked_example(spark, scratch):
    # Days of activity of each user; the last day of all is day 20, so who was seen from day 14 on is still there.
    active = {"a": [0], "b": [0, 3], "c": [2, 5], "d": [1, 13], "e": [8, 20], "f": [17], None: [0, 30], "g": [11, 14]}
    write_log(spark, scratch, [("c1", DAY0 + dt.timedelta(days=d), u, "READ", None) for u, days in active.items() for d in days])
    found = [tuple(r) for r in user_stay_curve(spark, scratch).orderBy("stay_days").collect()]
    assert [r[:4] for r in found] == [(0, 7, 1, 1), (3, 5, 2, 1), (12, 2, 1, 1)]
    assert [r[4] for r in found] == pytest.approx([6 / 7, 6 / 7 * 3 / 5, 6 / 7 * 3 / 5 / 2])


def test_only_a_burst_is_unusual(spark, scratch):
    day = lambda d: DAY0 + dt.timedelta(days=d)
    rows = [("c1", day(d), "a", "DELETE", None) for d in range(0, 34) if d != 5 for _ in range(3)]
    rows += [("c1", day(30), "a", "DELETE", None)] * 17 + [("c1", day(20), "a", "DELETE", None)] * 30
    rows += [("c1", day(30), "new", "READ", None)] * 50
    write_log(spark, scratch, rows)
    found = unusual_user_days(spark, scratch).collect()
    assert [(r.day, r.email, r.action, r.lines) for r in found] == [(day(30), "a", "DELETE", 20)]
    assert found[0].usual == pytest.approx((27 * 3 + 30) / 27) and found[0].surprise == pytest.approx((20 - found[0].usual) / (found[0].usual + 1) ** 0.5)


def plain_paths(sessions, share):
    users = {u for u, _ in sessions}
    taken = {}
    for user, actions in sessions:
        known = {()}
        for a in actions:
            known |= {(*p, a) for p in known if a is not None and len(p) < 6}
        for p in known - {()}:
            taken.setdefault(p, set()).add(user)
    return {p: len(us) for p, us in taken.items() if len(us) / len(users) >= share}


def test_paths_equal_trying_all(spark, scratch):
    rng, rows, sessions = random.Random(8), [], []
    for n in range(25):
        for hour in rng.sample(range(0, 23, 2), 2):
            actions = [rng.choice(["READ", "READ", "UPDATE", "DELETE", "read", None]) for _ in range(rng.randrange(1, 7))]
            # Lines of one second are in the order of their files, then of their lines.
            times = sorted(rng.choice(range(0, 20, 4)) for _ in actions)
            rows += [("c1", DAY0, f"u{n}", a, f"{DAY0} {hour:02d}:{t:02d}:00") for a, t in zip(actions, times)]
            sessions.append((f"u{n}", actions))
    rows.append(("c1", DAY0, "u0", "DELETE", "junk"))
    write_log(spark, scratch, rows)
    found = frequent_action_paths(spark, scratch, share=0.2).collect()
    assert {tuple(r.path): r.users for r in found} == plain_paths(sessions, 0.2)
    assert max(len(r.path) for r in found) >= 3 and all(r.share == r.users / 25 for r in found)


def test_requests_see_only_what_landed_in_time(spark, scratch):
    write_log(spark, scratch, [(c, DAY0 + dt.timedelta(days=d), "a", "READ", None) for d in range(5) for c in ("c1", "c2")])
    # Two more deliveries of the first day land late: one with lines, one without.
    late, empty = dt.datetime(2025, 2, 20, 12), dt.datetime(2025, 3, 1)
    spark.createDataFrame([(90, f"c1/{DAY0.year}-2-3.csv", late), (91, f"c2/{DAY0}.csv", empty)], schemas.LOG_MANIFEST).write.mode("append").parquet(f"{scratch}/log_manifest.parquet")
    spark.createDataFrame([(90, "c1/2025-2-3.csv", 1, "a", "READ", None, late)], schemas.ACTION_LOG).write.mode("append").parquet(f"{scratch}/action_log.parquet")
    at = lambda day, hour, second=0: dt.datetime(2025, 2, day, hour, 0, second)
    requests = [
        (1, "2025-02-10", None, at(20, 12)),  # the late delivery lands at that very moment
        (2, "2025-02-10", None, at(20, 11)),
        (3, "2025-2-8", 4, at(7, 5)),  # two files of the 6th and two of the 7th are to come
        (4, "2025-02-08", 2_000_000_000, at(7, 5)),
        (5, "2025-02-30", None, at(1, 0)),
        (6, "2025-02-10", 0, at(1, 0)),
        (7, "2025-02-03", None, at(1, 0)),
    ]
    spark.createDataFrame(requests, schemas.REPORT_REQUESTS).write.parquet(f"{scratch}/report_requests.parquet")
    found = {r.request_id: tuple(r)[1:3] + tuple(r)[4:] for r in requests_answered_early(spark, scratch).collect()}
    assert found == {
        2: (dt.date(2025, 2, 10), 7, 1, 1, late),
        3: (dt.date(2025, 2, 8), 4, 4, 2, at(8, 6)),
        4: (dt.date(2025, 2, 8), 2_000_000_000, 5, 3, late),
    }
