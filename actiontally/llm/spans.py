"""Found spans as text: ``kind:start:end``, joined by commas, and their digest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"


def spelled(spans: Column) -> Column:
    """The spans in their given order; an empty string for none."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def in_order(spans: Column, by) -> Column:
    """The spans sorted by the two columns that ``by`` makes of one, then by end."""

    def keyed(s: Column) -> Column:
        first, second = by(s)
        return F.struct(first.alias("_1"), second.alias("_2"), s["end"].alias("_3"), s.alias("span"))

    return F.transform(F.array_sort(F.transform(spans, keyed)), lambda k: k["span"])
