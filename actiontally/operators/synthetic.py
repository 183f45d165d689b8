"""Reproducible synthetic action logs.

Every value is a hash of (draw key, field, row indices), so a row is the
same whatever partition computes it. Rows come from ``spark.range``, which
spreads them over tasks; an address is a function of its user index, so
drawing a user needs no join with the pool.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally.functions.draws import random_letters, seconds_after, uniform_choice, uniform_int
from actiontally.schemas import ACTIONS

SECONDS_PER_DAY = 86_400


def pool_email(draw_key: Column, domains: Column, user_index: Column) -> Column:
    """The address of pool entry ``user_index``: 5 to 14 letters, '@', one of the domains."""
    length = F.lit(5) + uniform_int(draw_key, "length", 10, user_index)
    letters = random_letters(length, draw_key, "letter", user_index)
    domain = uniform_choice(domains, draw_key, "domain", user_index)
    return F.concat(letters, F.lit("@"), domain)


def user_pool(
    spark: SparkSession,
    profile: str,
    users: int,
    draw_key: int,
    domains: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """``(profile, user_index, email)`` for user indices 0 .. users-1."""
    key, doms = F.lit(draw_key).cast("long"), F.array(*[F.lit(d) for d in domains])
    return spark.range(0, users, 1, partitions).select(
        F.lit(profile).alias("profile"),
        F.col("id").alias("user_index"),
        pool_email(key, doms, F.col("id")).alias("email"),
    )


def action_log(
    spark: SparkSession,
    profile: str,
    start_day,
    days: int,
    users: int,
    per_day: int,
    draw_key: int,
    domains: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """``(profile, day, email, action, dt)``: exactly ``per_day`` rows on each of ``days`` days.

    User, action and second of day are drawn uniformly and independently.
    """
    key, doms = F.lit(draw_key).cast("long"), F.array(*[F.lit(d) for d in domains])
    day_index = (F.col("id") / per_day).cast("long")
    user = uniform_int(key, "user", users, F.col("id"))
    day = F.date_add(F.lit(start_day), day_index.cast("int"))
    second = uniform_int(key, "second", SECONDS_PER_DAY, F.col("id"))
    action = uniform_choice(F.array(*[F.lit(a) for a in ACTIONS]), key, "action", F.col("id"))
    return spark.range(0, days * per_day, 1, partitions).select(
        F.lit(profile).alias("profile"),
        day.alias("day"),
        pool_email(key, doms, user).alias("email"),
        action.alias("action"),
        seconds_after(day, second.cast("int")).alias("dt"),
    )
