"""The daily store: recomputed days replace stored days whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_store(recomputed: DataFrame, stored: DataFrame, replaced_days: DataFrame | None = None) -> DataFrame:
    """Days present in ``recomputed`` replace those days of ``stored``; others stay.

    ``replaced_days`` may name those days more cheaply than ``recomputed``
    itself. The set has one row per calendar day, a size bounded by the
    calendar span of the data, so it is broadcast to drop replaced stored
    days without shuffling the store.
    """
    days = (replaced_days if replaced_days is not None else recomputed).select("day").distinct()
    kept = stored.join(F.broadcast(days), "day", "left_anti")
    return recomputed.unionByName(kept.select(*recomputed.columns))
