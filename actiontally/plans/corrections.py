"""What late and repeated deliveries changed in the weekly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actiontally.operators.counts import action_counters, sum_counters
from actiontally.operators.rollup import fan_out
from actiontally.operators.store import merge_store
from actiontally.plans.inputs import stored_daily
from actiontally.schemas import COUNTERS
from actiontally.sources.action_log import deliveries, effective_lines, latest_deliveries, lines_of, read_action_log

# Counted along with the actions: a user has a row in a report while any line or stored row is left.
ROWS = "rows"
MEASURES = (*COUNTERS, ROWS)


def _counted(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys).agg(*action_counters(), F.count(F.lit(1)).alias(ROWS))


def _merged(stored: DataFrame, raw: DataFrame, delivery_filter=None) -> DataFrame:
    """The merged daily store with its ``rows``, from the deliveries that pass the filter."""
    daily = _counted(effective_lines(raw, columns=("email", "action"), delivery_filter=delivery_filter), "day", "email")
    days = latest_deliveries(raw, delivery_filter=delivery_filter)
    return merge_store(daily, stored.withColumn(ROWS, F.lit(1).cast("long")), days)


def _sides(rows: DataFrame, keys: list[str], old: str, new: str) -> DataFrame:
    """Rows whose counters differ between two sides, each side null where it has no rows."""
    differs = F.col(f"{old}_{ROWS}").cast("boolean") != F.col(f"{new}_{ROWS}").cast("boolean")
    for c in COUNTERS:
        differs = differs | (F.col(f"{old}_{c}") != F.col(f"{new}_{c}"))
    return rows.where(differs).select(
        *keys,
        *[
            F.when(F.col(f"{side}_{ROWS}") > 0, F.col(f"{side}_{c}")).alias(f"{side}_{c.removesuffix('_count')}")
            for side in (old, new)
            for c in COUNTERS
        ],
    )


def report_corrections(spark: SparkSession, tables_dir: str, lag_minutes: int = 6 * 60 + 55) -> DataFrame:
    """Weekly report rows that the morning schedule published wrongly, with published and final counters.

    The schedule counts day D once, at D+1 plus ``lag_minutes``, from what had
    landed by then; a day without lines keeps its stored rows. Both histories
    are put side by side per day and user, and only then spread over report
    dates. The spread rows stay where their user is, so they are not shuffled.
    """
    raw, stored = read_action_log(spark, tables_dir), stored_daily(spark, tables_dir)
    cutoff = F.timestamp_add("MINUTE", F.lit(lag_minutes), F.date_add(F.col("day"), 1).cast("timestamp_ntz"))
    zero = F.lit(0).cast("long")

    def side(daily: DataFrame, name: str, other: str) -> DataFrame:
        return daily.select(
            "day", "email", *[F.col(c).alias(f"{name}_{c}") for c in MEASURES], *[zero.alias(f"{other}_{c}") for c in MEASURES]
        )

    published = side(_merged(stored, raw, F.col("landed_at") <= cutoff), "published", "final")
    both = published.unionByName(side(_merged(stored, raw), "final", "published"))
    names = [f"{s}_{c}" for s in ("published", "final") for c in MEASURES]
    per_day = sum_counters(both, ["day", "email"], names).repartition("email")
    reports = sum_counters(fan_out(per_day), ["report_date", "email"], names)
    return _sides(reports, ["report_date", "email"], "published", "final")


def report_diff_after_redelivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each re-delivered file, the weekly report rows that its latest delivery changed.

    Only the last two deliveries of such files are counted. What they differ
    by, per user, is taken off the final reports of the seven dates after the
    file's day, which gives the reports as they were before. Final reports
    are summed only for these dates and for users whose lines changed.
    """
    raw, stored = read_action_log(spark, tables_dir), stored_daily(spark, tables_dir)
    newest = Window.partitionBy("log_file").orderBy(F.desc("landed_at"), F.desc("file_id"))
    ranked = deliveries(raw).withColumn("_place", F.row_number().over(newest)).where("_place <= 2 and day is not null")
    sign = F.when(F.col("_place") == 1, 1).otherwise(-1)
    replaced = ranked.withColumn("_first", F.max("_place").over(Window.partitionBy("log_file"))).where("_first = 2")
    chosen = replaced.select("file_id", "day", sign.alias("sign"))
    lines = lines_of(raw, chosen, ["file_id", "line_no", "log_file", "day", "sign", "email", "action"])
    signed = _counted(lines, "log_file", "day", "email", "sign").select(
        "log_file", "day", "email", *[(F.col(c) * F.col("sign")).alias(c) for c in MEASURES]
    )
    change = sum_counters(signed, ["log_file", "day", "email"], MEASURES).where(
        " or ".join(f"{c} <> 0" for c in MEASURES)
    )
    # Lines without an address belong to a user, too, who is found like any other by this name.
    who = F.coalesce(F.concat(F.lit("="), "email"), F.lit("")).alias("who")
    changed = fan_out(change).select("log_file", "report_date", who, "email", *[F.col(c).alias(f"_{c}") for c in MEASURES])
    daily = _merged(stored, raw).select("day", who, *MEASURES).repartition("who")
    of_changed = daily.join(change.select(who).distinct(), "who", "left_semi")
    dates = fan_out(chosen.select("day").distinct()).select("report_date").distinct()
    spread = fan_out(of_changed).join(F.broadcast(dates), "report_date", "left_semi")
    reports = sum_counters(spread, ["report_date", "who"], MEASURES)
    # A user whose lines all went with the latest delivery has no final row.
    beside = changed.join(reports, ["report_date", "who"], "left")
    new = {c: F.coalesce(F.col(c), F.lit(0)) for c in MEASURES}
    sides = beside.select(
        "log_file",
        "report_date",
        "email",
        *[(new[c] - F.col(f"_{c}")).alias(f"old_{c}") for c in MEASURES],
        *[new[c].alias(f"new_{c}") for c in MEASURES],
    )
    return _sides(sides, ["log_file", "report_date", "email"], "old", "new")
