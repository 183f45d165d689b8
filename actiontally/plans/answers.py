"""Report requests set against what had landed when they were answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actiontally import schemas
from actiontally.functions.dates import file_day
from actiontally.operators.coverage import window_grid
from actiontally.operators.requests import validate_requests
from actiontally.sources.action_log import read_action_log
from actiontally.sources.tables import read_table


def requests_answered_early(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests answered before all deliveries of their window had landed.

    ``late_deliveries`` and ``late_days`` count what came after the answer,
    and ``complete_at`` is when it could first have been given in full.
    Deliveries without lines change no report and are left out.

    Requests are first set against one row per log day, its last landing,
    which leaves the days that were open when asked. Those are then ordered
    among the day's deliveries by time, and a running count gives the number
    still to come. No request is paired with single deliveries.
    """
    filled = read_action_log(spark, tables_dir).select("file_id").distinct()
    manifest = read_table(spark, tables_dir, "log_manifest", schemas.LOG_MANIFEST)
    landed = manifest.join(filled, "file_id", "left_semi").select(file_day(F.col("log_file")).alias("day"), "landed_at")
    landed = landed.where("day is not null")
    days = landed.groupBy("day").agg(F.max("landed_at").alias("last_landed"))
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))

    requests = read_table(spark, tables_dir, "report_requests", schemas.REPORT_REQUESTS)
    valid = validate_requests(requests, "requested_at").where("valid").drop("valid")
    within = (span.select("first").scalar(), span.select("last").scalar())
    # At most one row per calendar day, so this side is always small.
    open_days = window_grid(valid, days_col="window_days", within=within).join(F.broadcast(days), "day")
    open_days = open_days.where("last_landed > requested_at")

    # Of equal times a request comes first: what landed at that moment was in time.
    latest_first = Window.partitionBy("day").orderBy(F.desc("at"), "landing").rowsBetween(Window.unboundedPreceding, 0)
    asked = open_days.select("*", F.col("requested_at").alias("at"), F.lit(0).alias("landing"))
    marks = asked.unionByName(landed.select("day", F.col("landed_at").alias("at"), F.lit(1).alias("landing")), allowMissingColumns=True)
    counted = marks.withColumn("to_come", F.sum("landing").over(latest_first)).where("landing = 0")
    return counted.groupBy("request_id", "report_date", "window_days", "requested_at").agg(
        F.sum("to_come").cast("long").alias("late_deliveries"),
        F.count(F.lit(1)).alias("late_days"),
        F.max("last_landed").alias("complete_at"),
    )
