"""Raw action lines: resolve deliveries into effective lines.

A file (``log_file``) may be delivered more than once; only its latest
delivery counts (greatest ``landed_at``, then greatest ``file_id``). The
loader sometimes stores a row twice; rows equal in ``(file_id, line_no)`` are
copies and count once. Lines repeated in content on different line numbers
are real repeats and all count. A line's day comes from its file name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally import schemas
from actiontally.functions.dates import file_day, named_for, ntz_lit, strict_time
from actiontally.sources.tables import read_table

# Copies are looked for among 64 neighbouring lines, a bit each. A block of up to 64 times 64 lines
# has a row, with a bit for each such neighbourhood, if it holds copies at all.
BLOCK_LINES = 4096


def read_action_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "action_log", schemas.ACTION_LOG)


def narrow_to_days(frame: DataFrame, path_column: str, days) -> DataFrame:
    """Keep rows whose file is named for one of ``days``, as a filter the scan can use."""
    return frame.where(named_for(F.col(path_column), list(days)))


def deliveries(raw: DataFrame) -> DataFrame:
    """One row per delivery: ``(log_file, file_id, landed_at, day)``.

    A hash aggregate on ``(log_file, file_id)`` combines map-side, so even a
    file holding a third of all rows sends one row per task through the
    shuffle. The day is parsed here, once per delivery, not once per line.
    """
    return (
        raw.groupBy("log_file", "file_id")
        .agg(F.max("landed_at").alias("landed_at"))
        .withColumn("day", file_day(F.col("log_file")))
    )


def latest_deliveries(
    raw: DataFrame,
    day_filter: Column | None = None,
    delivery_filter: Column | None = None,
) -> DataFrame:
    """``(file_id, day)`` of each file's latest delivery, greatest ``(landed_at, file_id)``.

    ``delivery_filter`` (on ``log_file, file_id, landed_at, day``) narrows
    the deliveries before the latest is chosen, such as those landed by a
    cut-off. ``day_filter`` (on ``day``) keeps or drops whole files after the
    choice; there the optimizer cannot move it back onto every line.
    """
    found = deliveries(raw)
    if delivery_filter is not None:
        found = found.where(delivery_filter)
    best = found.groupBy("log_file").agg(
        F.max_by(F.struct("file_id", "day"), F.struct("landed_at", "file_id")).alias("best")
    )
    chosen = best.select("best.*")
    return chosen.where(day_filter) if day_filter is not None else chosen


def has_lines(raw: DataFrame, days) -> bool:
    """Whether any of ``days`` has an effective line.

    Every latest delivery has lines (deliveries are found among the lines),
    so this asks the small delivery table.
    """
    days = list(days)
    return not latest_deliveries(narrow_to_days(raw, "log_file", days), F.col("day").isin(days)).isEmpty()


LINE_COLUMNS = ("log_file", "email", "action", "dt", "landed_at")


def effective_lines(
    raw: DataFrame,
    day_filter: Column | None = None,
    columns: Sequence[str] = LINE_COLUMNS,
    delivery_filter: Column | None = None,
    days=None,
) -> DataFrame:
    """Effective lines of a raw action log: ``file_id, line_no, day`` and ``columns``.

    The latest deliveries are joined to the lines; this keeps only effective
    deliveries, brings each line its day, and applies ``day_filter``. ``days``
    (a list of dates) also narrows the scan to files named for those days.
    Lines stay where they are read, but for the few that may have copies.
    """
    if days is not None:
        raw = narrow_to_days(raw, "log_file", days)
        in_days = F.col("day").isin(list(days))
        day_filter = in_days if day_filter is None else (day_filter & in_days)
    wanted = ["file_id", "line_no", "day"] + [c for c in columns if c not in ("file_id", "line_no", "day")]
    return lines_of(raw, latest_deliveries(raw, day_filter, delivery_filter), wanted)


def lines_of(raw: DataFrame, chosen: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct lines of the ``chosen`` deliveries, with ``columns`` of either side.

    ``chosen`` has one row per delivery: ``file_id`` and any columns to bring
    along, none of which may be a column of the lines. ``columns`` include
    ``file_id`` and ``line_no``.

    Loader copies of a line are equal in every column, and few. A neighbourhood
    of lines holds some if it has more rows than line numbers. Only lines of
    such neighbourhoods are shuffled, to be made distinct; all others are
    single already. There is a row per delivery and one per block with copies
    to broadcast, thousands of times fewer than lines.
    """
    placed = raw.where("line_no is not null").withColumns(
        {"_block": F.expr(f"line_no div {BLOCK_LINES}"), "_near": F.expr("shiftleft(1L, cast(pmod(line_no div 64, 64) as int))")}
    )
    near = placed.groupBy("file_id", "_block", "_near").agg(
        F.count(F.lit(1)).alias("rows"), F.expr("bit_count(bit_or(shiftleft(1L, pmod(line_no, 64))))").alias("numbers")
    )
    copied = near.where("rows > numbers").groupBy("file_id", "_block").agg(F.bit_or("_near").alias("_copied"))
    kept = placed.join(F.broadcast(chosen.distinct()), "file_id").join(F.broadcast(copied), ["file_id", "_block"], "left")
    may_repeat = F.expr("coalesce(_copied & _near, 0L) <> 0")
    return kept.where(~may_repeat).select(*columns).union(kept.where(may_repeat).select(*columns).distinct())


def typed_lines(effective: DataFrame, *more: str) -> DataFrame:
    """Effective lines in the ingested table's shape and ``more`` columns, with ``event_time`` parsed strictly."""
    return effective.select(
        "day",
        "log_file",
        "line_no",
        "email",
        "action",
        strict_time(F.col("dt")).alias("event_time"),
        "landed_at",
        *more,
    )


def landed_by(raw: DataFrame, moment) -> DataFrame:
    """Only the rows of deliveries landed at or before ``moment``."""
    return raw.where(F.col("landed_at") <= ntz_lit(moment))
