"""How users come, stay and go: sessions, activity calendars, cohorts and the risk of lapsing."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actiontally import schemas
from actiontally.functions.dates import as_date, strict_time
from actiontally.operators.activity import activity_bits
from actiontally.operators.sessions import MEASURES, sessions
from actiontally.plans.inputs import lines, merged_daily
from actiontally.settings import run_dir
from actiontally.sources.files import read_partitioned, stored, write_partitions

# Earlier report dates, a week apart, whose outcome is known and learned from.
LEARN_WEEKS = 6


def user_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's actions grouped into sessions by event time.

    A pause longer than ``gap_minutes`` ends a session. Lines without a real
    event time or without an address belong to none.
    """
    timed = lines(spark, tables_dir, columns=("email", "action", "dt")).select(
        "email", "action", strict_time(F.col("dt")).alias("time")
    )
    timed = timed.where("email is not null and time is not null")
    return sessions(timed, "email", "time", gap_minutes).select("email", "session_start", "session_end", *MEASURES)


def user_activity_calendar(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per report date and user, a bitmap of active days over the last 28, stored by report date."""
    out = out_dir or run_dir(spark, "activity_calendar")
    write_partitions(activity_bits(lines(spark, tables_dir, columns=("email",)).where("email is not null")), out, "report_date")
    return read_partitioned(spark, out, schemas.ACTIVITY_CALENDAR)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For users grouped by the week they first appeared, how many are active in each later week."""
    monday = F.date_sub("day", F.weekday("day"))
    weeks = (
        merged_daily(spark, tables_dir)
        .where("email is not null and day is not null")
        .select("email", monday.alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("email")))
    )
    active = stored(weeks.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users")), "cohorts")
    # From here on there is at most one row per two calendar weeks.
    cohorts = active.where("week = cohort_week").select("cohort_week", F.col("active_users").alias("cohort_users"))
    last = F.lit(active.agg(F.max("week")).first()[0]).cast("date")
    grid = cohorts.withColumn("week", F.explode(F.sequence("cohort_week", last, F.expr("interval 7 days"))))
    return grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week",
        F.expr("cast(datediff(week, cohort_week) div 7 as int)").alias("weeks_since"),
        "cohort_users",
        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
    )


def _features(calendar: DataFrame) -> DataFrame:
    """Active days of the last seven one by one, and how many there were in each earlier week."""
    days = [F.expr(f"cast(shiftright(active_bits, {k}) & 1 as double)").alias(f"day_{k + 1}") for k in range(7)]
    weeks = [F.expr(f"cast(bit_count(shiftright(active_bits, {7 * w}) & 127) as double)").alias(f"week_{w + 1}") for w in range(1, 4)]
    wide = calendar.select("*", *days, *weeks)
    names = wide.columns[len(calendar.columns) :]
    return VectorAssembler(inputCols=names, outputCol="features").transform(wide).drop(*names)


def lapse_forecast(spark: SparkSession, tables_dir: str, report_date="2025-03-24", learn_weeks: int = LEARN_WEEKS) -> DataFrame:
    """The risk that each user active in the last seven days is silent in the next seven.

    A logistic model is fitted to the same question on earlier dates, whose
    next seven days are over; nothing of ``report_date`` or later is read.
    Where history shows no lapse, or nothing else, the risk is that share.
    """
    t = as_date(report_date)
    dates = [t - _dt.timedelta(days=7 * w) for w in range(learn_weeks + 1)]
    days = lines(spark, tables_dir, F.col("day") < F.lit(t), columns=("email",)).where("email is not null")
    bits = activity_bits(days, dates[-1], t).where(F.col("report_date").isin(dates))
    calendar = stored(bits, "lapse-calendar")
    listed = calendar.where("active_bits & 127 <> 0")
    later = calendar.where("active_bits & 127 <> 0").select(F.date_sub("report_date", 7).alias("report_date"), "email", F.lit(0.0).alias("lapsed"))
    past = listed.where(F.col("report_date") < F.lit(t)).join(later, ["report_date", "email"], "left").fillna(1.0, ["lapsed"])
    lapsed, known = past.agg(F.sum("lapsed"), F.count(F.lit(1))).first()
    now = listed.where(F.col("report_date") == F.lit(t))
    if not known or lapsed in (0, known):
        return now.select("report_date", "email", F.lit(lapsed / known if known else 0.5).alias("risk"))
    model = LogisticRegression(labelCol="lapsed", regParam=0.001).fit(_features(past))
    return model.transform(_features(now)).select("report_date", "email", vector_to_array("probability")[1].alias("risk"))
