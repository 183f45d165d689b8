"""Per-user action counts.

Counters are ``count_if(action = 'X')`` inside one aggregation: an exact
match (case and spaces matter), null and unknown actions count nowhere but
still give the user a row. One aggregation gives the same rows as
``pivot`` plus a zero fill, with one shuffle less and no job to discover
pivot values. Partial aggregation before the shuffle absorbs very active
users (one service address holds a tenth of all lines).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiontally.schemas import ACTIONS, COUNTERS


def action_counters(actions: Sequence[str] = ACTIONS, counters: Sequence[str] = COUNTERS):
    """One ``count_if`` aggregate per action, named by its counter."""
    return [F.count_if(F.col("action") == F.lit(a)).alias(c) for a, c in zip(actions, counters)]


def count_actions(
    lines: DataFrame,
    keys: Sequence[str] = ("day", "email"),
    actions: Sequence[str] = ACTIONS,
    counters: Sequence[str] = COUNTERS,
) -> DataFrame:
    """One row per key with any line; one counter per action."""
    return lines.groupBy(*keys).agg(*action_counters(actions, counters))


def count_by_user_action(lines: DataFrame) -> DataFrame:
    """Long form: lines per (day, email, action as written), null actions included."""
    return lines.groupBy("day", "email", "action").agg(F.count(F.lit(1)).alias("lines"))


def drop_null_keys(lines: DataFrame, keys: Sequence[str] = ("email", "action")) -> DataFrame:
    """Leave out lines whose email or action is null before grouping."""
    return lines.na.drop(subset=list(keys))


def complete_counters(frame: DataFrame, counters: Sequence[str] = COUNTERS) -> DataFrame:
    """Add a zero column for each counter the frame lacks."""
    missing = {c: F.lit(0).cast("long") for c in counters if c not in frame.columns}
    return frame.withColumns(missing) if missing else frame


def sum_counters(frame: DataFrame, keys: Sequence[str], counters: Sequence[str] = COUNTERS) -> DataFrame:
    """Sum each counter per key, keeping its name; null cells add nothing."""
    return frame.groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counters]
    )


def union_by_name(frames: Sequence[DataFrame], counters: Sequence[str] = COUNTERS) -> DataFrame:
    """Append daily frames by column name; a counter a frame lacks counts as zero."""
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return complete_counters(combined, counters).na.fill(0, subset=list(counters))
