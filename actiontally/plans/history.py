"""Users over all their days: stored histories, how long they stay, and days unlike the rest."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actiontally.plans.inputs import merged_daily
from actiontally.plans.store import merged_days
from actiontally.schemas import ACTIONS, COUNTERS
from actiontally.settings import run_dir

USUAL_DAYS = 28


def user_history(
    spark: SparkSession, tables_dir: str, table: str | None = None, path: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Each user's daily counts, oldest day first, as one row of a stored table.

    The table is dealt into ``buckets`` by address and sorted within them.
    Looking up one address reads one bucket, and two such tables with equally
    many buckets join by address without a shuffle. Choose as many as give
    files of some hundred megabytes; without a number, it is the session's
    number of shuffle partitions. ``table`` is the name in the catalog.
    """
    name = table or f"user_history_{uuid.uuid4().hex[:12]}"
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A user has at most one row per calendar day.
    days = F.array_sort(F.collect_list(F.struct("day", *COUNTERS))).alias("days")
    (
        merged_daily(spark, tables_dir)
        .groupBy("email")
        .agg(days)
        .repartition(count, "email")
        .write.bucketBy(count, "email")
        .sortBy("email")
        .option("path", path or run_dir(spark, "user_history"))
        .saveAsTable(name)
    )
    return spark.table(name)


def user_stay_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long users stay active after their first day (a Kaplan-Meier estimate).

    A user silent for the last seven days has left. All others are still
    there, and count as long as they have been seen so far. ``share_staying``
    estimates the share of users who stay longer than ``stay_days``.
    """
    users = merged_daily(spark, tables_dir).where("email is not null").groupBy("email").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    # From here on there is at most one row per two calendar days.
    stays = users.groupBy(F.datediff("last", "first").alias("stay_days"), "last").agg(F.count(F.lit(1)).alias("users"))
    left = F.col("last") < F.date_sub(F.max("last").over(Window.partitionBy()), 6)
    per_stay = stays.withColumn("left", left).groupBy("stay_days").agg(
        F.sum("users").alias("users"),
        F.sum(F.when(F.col("left"), F.col("users")).otherwise(0)).alias("left_users"),
    )
    longer = Window.partitionBy().orderBy(F.desc("stay_days"))
    shorter = Window.partitionBy().orderBy("stay_days")
    counted = per_stay.withColumn("at_risk", F.sum("users").over(longer))
    staying = F.product(1 - F.col("left_users") / F.col("at_risk")).over(shorter)
    return counted.select(
        "stay_days", "at_risk", "left_users", (F.col("users") - F.col("left_users")).alias("open_users"), staying.alias("share_staying")
    )


def unusual_user_days(spark: SparkSession, tables_dir: str, level: float = 4.0) -> DataFrame:
    """Days on which a user did far more of one action than is usual for them.

    What is usual is the mean over the 28 days before, of those that have any
    data; the user's own silent days count as 0. ``surprise`` is the excess in
    standard deviations of a count with that mean. Days with less than 28
    days of data before them, and users unseen in that time, are not judged.
    """
    number = F.unix_date("day")
    before = Window.orderBy("n").rangeBetween(-USUAL_DAYS, -1)
    # At most one row per calendar day.
    known = merged_days(spark, tables_dir).withColumn("n", number)
    known = known.select("day", F.count(F.lit(1)).over(before).alias("known_days"), (F.col("n") - F.min("n").over(Window.partitionBy())).alias("age"))
    own = Window.partitionBy("email").orderBy("n").rangeBetween(-USUAL_DAYS, -1)
    daily = merged_daily(spark, tables_dir).where("email is not null").withColumn("n", number)
    sums = daily.select("*", F.count(F.lit(1)).over(own).alias("seen"), *[F.sum(c).over(own).alias(f"{c}_before") for c in COUNTERS])
    judged = sums.where("seen > 0").join(F.broadcast(known.where(F.col("age") >= USUAL_DAYS)), "day")
    per_action = F.explode(
        F.array(*[F.struct(F.lit(a).alias("action"), F.col(c).alias("lines"), F.col(f"{c}_before").alias("total")) for a, c in zip(ACTIONS, COUNTERS)])
    )
    found = judged.select("day", "email", "known_days", per_action.alias("a")).select(
        "day", "email", "a.action", "a.lines", (F.col("a.total") / F.col("known_days")).alias("usual")
    )
    return found.withColumn("surprise", (F.col("lines") - F.col("usual")) / F.sqrt(F.col("usual") + 1)).where(F.col("surprise") >= level)
