"""The ways that many users take through a session."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally.functions.dates import strict_time
from actiontally.operators.sessions import day_steps, joined_parts
from actiontally.plans.inputs import lines
from actiontally.sources.files import stored


def session_steps(timed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``email, session, at, action`` of the lines of all sessions with several; ``at`` puts a session's lines in order."""
    steps = stored(day_steps(timed, "email", "time", ["log_file", "line_no"], gap_minutes).drop("log_file", "line_no"), "day-steps")
    whole = joined_parts(steps, "email", "time", gap_minutes)
    return steps.where("action is not null").join(whole, ["email", "part"]).select("email", "session", F.col("place").alias("at"), "action")


def frequent_action_paths(spark: SparkSession, tables_dir: str, share: float = 0.05, gap_minutes: int = 30) -> DataFrame:
    """Sequences of actions that at least ``share`` of all users go through within one session.

    Other actions may lie between those of a path. Paths grow by one action at
    a time, and only from paths that are frequent themselves. Of each path a
    session keeps the earliest place where it is complete, which is all that
    the next action needs to know. Sessions are never gathered into one row,
    so they may be of any length. Most have a single line, and so no path but
    that of its action, which needs no session to be counted.
    """
    timed = lines(spark, tables_dir, columns=("log_file", "email", "action", "dt")).withColumn("time", strict_time(F.col("dt")))
    timed = timed.where("email is not null and time is not null").select("email", "action", "time", "log_file", "line_no")
    taken = stored(timed.select("email", "action").distinct(), "user-actions")
    users = taken.agg(F.count_distinct("email")).first()[0]

    def often(paths: DataFrame) -> DataFrame:
        counts = paths.groupBy("path").agg(F.count(F.lit(1)).alias("users"))
        return stored(counts.withColumn("share", F.col("users") / F.lit(users)).where(F.col("share") >= share), "frequent-paths")

    found = [often(taken.where("action is not null").select(F.array("action").alias("path")))]
    # An action that is rare alone is rare in every path.
    common = F.broadcast(found[0].select(F.col("path")[0].alias("action")))
    steps = stored(session_steps(timed, gap_minutes).join(common, "action", "left_semi"), "session-steps")
    grown = steps.groupBy("email", "session", F.array("action").alias("path")).agg(F.min("at").alias("at"))
    later = steps.withColumnRenamed("at", "next")
    while not found[-1].isEmpty():
        longer = (
            grown.join(F.broadcast(found[-1].select("path")), "path", "left_semi")
            .join(later, ["email", "session"])
            .where(F.col("next") > F.col("at"))
            .groupBy("email", "session", "path", "action")
            .agg(F.min("next").alias("at"))
        )
        grown = stored(longer.select("email", "session", F.concat("path", F.array("action")).alias("path"), "at"), "paths")
        found.append(often(grown.select("email", "path").distinct()))
    return reduce(DataFrame.union, found)
