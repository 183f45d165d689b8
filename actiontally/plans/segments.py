"""Groups of users who use the service in a similar way."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actiontally.operators.counts import sum_counters
from actiontally.plans.inputs import merged_daily
from actiontally.schemas import COUNTERS
from actiontally.sources.files import stored

# Starts of the search, of which the closest grouping is taken.
STARTS = 8


def user_segments(spark: SparkSession, tables_dir: str, segments: int = 5) -> DataFrame:
    """Each user's segment by how much they create, read, update and delete, numbered from the least active on.

    Totals are compared as logarithms and grouped by k-means. Users with equal
    totals are one point, weighted by their number, so that they always share
    a segment. With fewer different totals than ``segments``, each is its own.
    """
    users = stored(sum_counters(merged_daily(spark, tables_dir).where("email is not null"), ["email"]), "user-totals")
    places = [F.log1p(c).alias(f"{c}_log") for c in COUNTERS]
    actions = sum(F.col(c) for c in COUNTERS)
    points = users.groupBy(*COUNTERS).agg(F.count(F.lit(1)).cast("double").alias("users")).select("*", *places)
    if len(points.take(segments + 1)) <= segments:
        found = points.withColumn("group", F.row_number().over(Window.orderBy(*COUNTERS)))
    else:
        vectors = VectorAssembler(inputCols=[f"{c}_log" for c in COUNTERS], outputCol="features").transform(points)
        vectors = stored(vectors, "user-points")
        search = lambda seed: KMeans(k=segments, weightCol="users", seed=seed, maxIter=100, predictionCol="group").fit(vectors)
        best = min(map(search, range(STARTS)), key=lambda model: model.summary.trainingCost)
        found = best.transform(vectors)
    # One row per segment.
    order = found.groupBy("group").agg((F.sum(actions * F.col("users")) / F.sum("users")).alias("mean"))
    numbered = order.select("group", F.row_number().over(Window.orderBy("mean", "group")).alias("segment"))
    named = found.join(F.broadcast(numbered), "group").select(*COUNTERS, "segment")
    return users.join(named, list(COUNTERS)).select("email", "segment")
