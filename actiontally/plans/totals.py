"""Totals over all users: at every level of detail, and in a form that can be published."""

from __future__ import annotations

import hmac
import math
import secrets
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally.functions.text import email_domain, email_key
from actiontally.operators.counts import action_counters
from actiontally.plans.inputs import lines
from actiontally.schemas import COUNTERS
from actiontally.sources.action_log import latest_deliveries, read_action_log

LEVELS = ("week", "collector", "domain")


def monday(day: str = "day") -> Column:
    """The Monday on or before a day."""
    return F.date_sub(day, F.weekday(day))


def activity_totals_all_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action totals and distinct users by week, collector and email domain, with every subtotal.

    A left-out column is null and its ``all_`` flag true; a null domain
    without the flag stands for lines without one. Lines are counted per user
    first. These counts are brought together by user and only then repeated
    for every level, so that a level's users are counted exactly and its
    totals add up in every task before a shuffle.
    """
    found = lines(spark, tables_dir, columns=("log_file", "email", "action"))
    counts = (
        found.groupBy(monday().alias("week"), F.substring_index("log_file", "/", 1).alias("collector"), "email")
        .agg(F.count(F.lit(1)).alias("lines"), *action_counters())
        .withColumn("domain", email_domain(F.col("email")))
    )
    flags = [f"all_{name}s" for name in LEVELS]
    measures = ("lines", *COUNTERS)
    choices = [F.struct(*[F.lit(c).alias(f) for c, f in zip(chosen, flags)]) for chosen in product((False, True), repeat=len(LEVELS))]
    leveled = counts.repartition("email").withColumn("_level", F.explode(F.array(*choices))).select("*", "_level.*")
    shown = [F.when(~F.col(f), F.col(name)).alias(name) for name, f in zip(LEVELS, flags)]
    users = leveled.groupBy("email", *shown, *flags).agg(*[F.sum(m).alias(m) for m in measures])
    return users.groupBy(*LEVELS, *flags).agg(F.count("email").alias("users"), *[F.sum(m).alias(m) for m in measures])


def noised(totals: list[str], row: list[str], scale: float, key: str) -> Column:
    """An array of ``totals`` with noise of a double-exponential (Laplace) distribution of this ``scale``.

    The noise is drawn from a keyed digest of the ``row`` columns and all
    totals: equal data gets equal noise, so repeating a report reveals
    nothing, and changed data gets fresh noise, so two reports cannot be
    subtracted. The key travels inside the function and shows up in no plan.
    """
    secret = key.encode("utf-8")

    @F.pandas_udf("array<double>")
    def draw(rows: pd.DataFrame) -> pd.Series:
        found = []
        for values in rows.itertuples(index=False):
            exact = values[len(row) :]
            digests = [hmac.digest(secret, repr((i, *map(str, values))).encode(), "sha256") for i in range(len(exact))]
            sizes = [-scale * math.log((int.from_bytes(d[:7], "big") + 1) / 2**56) for d in digests]
            found.append([float(v) + (s if d[7] & 1 else -s) for v, s, d in zip(exact, sizes, digests)])
        return pd.Series(found, dtype=object)

    return draw(F.struct(*row, *totals))


def publishable_weekly_totals(
    spark: SparkSession, tables_dir: str, key: str | None = None, limit: int = 20, epsilon: float = 1.0
) -> DataFrame:
    """Weekly action totals that do not reveal what any single user did.

    Of each user, each action counts at most ``limit`` times a week. The four
    totals of a week then get noise of scale ``4 * limit / epsilon``, which
    hides any one user's part (differential privacy with budget ``epsilon``
    per user and week). Weeks without lines are listed, too. Spellings of an
    address that differ in case or surrounding spaces are one user, and all
    lines without an address are one more. Keep ``key`` secret, and use the
    same one to repeat a report. Without one, a random key is used and forgotten.
    """
    days = latest_deliveries(read_action_log(spark, tables_dir)).agg(F.min(monday()).alias("first"), F.max(monday()).alias("last"))
    weeks = days.where("first is not null").select(F.explode(F.sequence("first", "last", F.expr("interval 7 days"))).alias("week"))
    per_user = lines(spark, tables_dir).groupBy(monday().alias("week"), email_key(F.col("email")).alias("user")).agg(*action_counters())
    sums = per_user.groupBy("week").agg(*[F.sum(F.least(c, F.lit(limit))).alias(c) for c in COUNTERS])
    exact = weeks.join(F.broadcast(sums), "week", "left").na.fill(0, list(COUNTERS))
    noise = noised(list(COUNTERS), ["week"], 4 * limit / epsilon, secrets.token_hex(32) if key is None else key)
    names = [c.replace("_count", "_total") for c in COUNTERS]
    return exact.select("week", noise.alias("t")).select("week", *[F.col("t")[i].alias(n) for i, n in enumerate(names)])
