"""Who is active when: windows of distinct users, retention, streaks, rankings.

Most of these start from one row per (email, day) with its line count,
which is at most one row per user and calendar day. Grouping or windowing
by email is then bounded by the number of days, even for an address that
holds a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actiontally.functions.dates import as_date

CALENDAR_DAYS = 28

def user_days(lines: DataFrame) -> DataFrame:
    """``(email, day, lines)`` for non-null emails."""
    return lines.where(F.col("email").isNotNull()).groupBy("email", "day").agg(F.count(F.lit(1)).alias("lines"))


def windowed_users(days: DataFrame, window: int = 7) -> DataFrame:
    """``(report_date, email, lines)``: each user's lines in T-window .. T-1, for every T."""
    spread = days.repartition("email").withColumn(
        "report_date", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", window)))
    )
    return spread.groupBy("report_date", "email").agg(F.sum("lines").cast("long").alias("lines"))


def activity_bits(days: DataFrame, first=None, last=None) -> DataFrame:
    """``(report_date, email, active_bits)`` from rows of users and active days, repeated or not.

    Bit k-1 is set when the user was active k days before the report date.
    The calendar is cut into spans as long as a bitmap. Every user gets one
    row per span, with the days of the span and of the one before, the latest
    in the lowest bit. A report date's bitmap is a part of that row.
    """
    size = CALENDAR_DAYS
    span = F.expr(f"cast(floor(unix_date(day) / {size}) as int)")
    spread = days.where("day is not null").select("email", "day", F.explode(F.array(span, span + 1)).alias("span"))
    bit = F.expr(f"shiftleft(1L, {size} * span + {size - 1} - unix_date(day))")
    spans = spread.groupBy("email", "span").agg(F.bit_or(bit).alias("bits"))
    ahead = spans.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(size - 1))))
    found = ahead.select(
        F.expr(f"date_from_unix_date({size} * span + {size} - ahead)").alias("report_date"),
        "email",
        F.expr(f"shiftright(bits, ahead) & {2**size - 1}L").alias("active_bits"),
    ).where("active_bits <> 0")
    if first is not None:
        found = found.where(F.col("report_date") >= F.lit(as_date(first)))
    if last is not None:
        found = found.where(F.col("report_date") <= F.lit(as_date(last)))
    return found


def silent_weeks(days: DataFrame) -> DataFrame:
    """``(report_date, email, prev_lines)`` of users silent in T-7 .. T-1 whose last lines fall in T-14 .. T-8.

    Only pauses of a week or more between a user's days lead to report dates,
    so days are not copied for every date that they count for.
    """
    number = F.unix_date("day")
    in_order = Window.partitionBy("email").orderBy(number)
    placed = days.where("day is not null").withColumns(
        {
            "_next": F.lead("day").over(in_order),
            "_recent": F.collect_list(F.struct("day", "lines")).over(in_order.rangeBetween(-6, 0)),
        }
    )
    paused = placed.where("_next is null or datediff(_next, day) > 7")
    dated = paused.withColumn("report_date", F.expr("explode(sequence(date_add(day, 8), least(_next, date_add(day, 14))))"))
    lines = F.expr("aggregate(filter(_recent, r -> r.day >= date_sub(report_date, 14)), 0L, (n, r) -> n + r.lines)")
    return dated.select("report_date", "email", lines.alias("prev_lines"))


def longest_streaks(days: DataFrame) -> DataFrame:
    """Per email, the longest run of consecutive active days and the day it began.

    Gaps and islands: within one user, ``day - row_number`` is constant along
    a run of consecutive days.
    """
    by_user = Window.partitionBy("email").orderBy("day")
    islands = days.select("email", "day").withColumn(
        "island", F.date_sub("day", F.row_number().over(by_user))
    )
    runs = islands.groupBy("email", "island").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.min("day").alias("start")
    )
    best = runs.groupBy("email").agg(
        F.max_by(F.struct("length", "start"), F.struct(F.col("length"), F.negative(F.unix_date("start")))).alias("b")
    )
    return best.select("email", F.col("b.length").alias("longest_streak"), F.col("b.start").alias("streak_start"))


def top_per_group(frame: DataFrame, group: str, score: str, tie: str, k: int) -> DataFrame:
    """Up to ``k`` rows per group, ranked by score descending then ``tie`` ascending.

    ``row_number() <= k`` lets Spark apply a partial per-task limit before
    the shuffle, so each group sends at most ``k`` rows per task.
    """
    order = Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(tie).asc())
    ranked = frame.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k)


def nearest_rank_percentiles(totals: DataFrame, group: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles per group: the k-th smallest value, k = ceil(q * n).

    Values are non-negative counts. Ranking every distinct value of a group
    in one task would not scale, so values are first reduced to a histogram,
    the histogram to about 64 buckets of doubling width per group
    (``floor(log2(value + 1))``), and exact running counts over those
    buckets find the bucket holding each percentile and the count below it.
    Only the distinct values inside that bucket are then ranked; a bucket
    spans at most about as many values as the percentile itself.
    """
    names = list(quantiles)
    hist = totals.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    hist = hist.withColumn("bucket", F.floor(F.log2(F.col(value) + 1)).cast("int"))
    coarse = hist.groupBy(group, "bucket").agg(
        F.sum("n").alias("in_bucket"), F.max(value).alias("bucket_max")
    )
    running = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    coarse = (
        coarse.withColumn("upto", F.sum("in_bucket").over(running))
        .withColumn("users", F.sum("in_bucket").over(Window.partitionBy(group)))
        .withColumn("max_" + value, F.max("bucket_max").over(Window.partitionBy(group)))
    )
    # k = ceil(q * users) in integers: q is given in hundredths.
    wanted = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("q"),
                    F.expr(f"cast((users * {int(round(quantiles[name] * 100))} + 99) div 100 as bigint)").alias("k"),
                )
                for name in names
            ]
        )
    )
    targets = (
        coarse.select(group, "bucket", "in_bucket", "upto", wanted.alias("t"))
        .select(group, "bucket", "t.q", "t.k", (F.col("upto") - F.col("in_bucket")).alias("below"), "upto")
        .where((F.col("below") < F.col("k")) & (F.col("upto") >= F.col("k")))
        .drop("upto")
    )
    # One row per group and percentile: broadcast onto the histogram.
    inside = hist.join(F.broadcast(targets), [group, "bucket"])
    order = Window.partitionBy(group, "q").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("cum", F.col("below") + F.sum("n").over(order))
    picked = ranked.groupBy(group).agg(
        *[F.min(F.when((F.col("q") == name) & (F.col("cum") >= F.col("k")), F.col(value))).alias(name) for name in names]
    )
    summary = coarse.select(group, "users", "max_" + value).distinct()
    return summary.join(picked, group).select(group, "users", *names, "max_" + value)
