"""Generated logs: shape, reproducibility and independence from partitioning."""

import os
import re

from pyspark.sql import functions as F

from actiontally.operators import synthetic
from actiontally.plans.synthetic import generate_action_logs, generate_user_pool


def test_pool_shape_and_reproducibility(spark, sf001):
    pool = generate_user_pool(spark, sf001)
    profiles = {r["profile"]: r for r in spark.read.parquet(f"{sf001}/log_profiles.parquet").collect()}
    counts = {r["profile"]: r["count"] for r in pool.groupBy("profile").count().collect()}
    assert counts == {p: r["users_count"] for p, r in profiles.items()}
    for r in pool.where(F.col("profile") != "quarter_load").collect():
        local, domain = r["email"].split("@")
        assert re.fullmatch(r"[A-Za-z]{5,14}", local)
        assert domain in profiles[r["profile"]]["domains"]


def test_same_key_same_pool_any_partitioning(spark):
    a = synthetic.user_pool(spark, "p", 500, 11, ["a.test", "b.test"], partitions=1).collect()
    b = synthetic.user_pool(spark, "p", 500, 11, ["a.test", "b.test"], partitions=7).collect()
    c = synthetic.user_pool(spark, "p", 500, 12, ["a.test", "b.test"], partitions=3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))


def test_logs_independent_of_partitioning(spark):
    args = (spark, "p", "2025-03-01", 3, 10, 200, 5, ["a.test"])
    one = synthetic.action_log(*args, partitions=1).collect()
    many = synthetic.action_log(*args, partitions=9).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_generated_files(spark, sf001, scratch):
    out = os.path.join(scratch, "input")
    rows = generate_action_logs(spark, sf001, "tiny_check", out)
    prof = spark.read.parquet(f"{sf001}/log_profiles.parquet").where("profile = 'tiny_check'").collect()[0]
    per_day = {r["day"]: r["count"] for r in rows.groupBy("day").count().collect()}
    assert len(per_day) == prof["days_count"] and set(per_day.values()) == {prof["events_per_day"]}
    pool = {r["email"] for r in generate_user_pool(spark, sf001).where("profile = 'tiny_check'").collect()}
    got = rows.collect()
    assert {r["email"] for r in got} <= pool
    assert all(r["dt"].date() == r["day"] for r in got)
    assert {r["action"] for r in got} <= {"CREATE", "READ", "UPDATE", "DELETE"}
    # Writing again replaces each day's file.
    generate_action_logs(spark, sf001, "tiny_check", out)
    files = sorted(n for n in os.listdir(out) if not n.startswith((".", "_")))
    assert files == sorted(f"{d.isoformat()}.csv" for d in per_day)
    line = re.compile(r"[A-Za-z]{5,14}@lantern\.test,(CREATE|READ|UPDATE|DELETE),\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
    total = 0
    for name in files:
        with open(os.path.join(out, name)) as fh:
            text = fh.read().splitlines()
        total += len(text)
        assert all(line.fullmatch(t) and t.split(",")[2].startswith(name[:10]) for t in text)
    assert total == len(got)
