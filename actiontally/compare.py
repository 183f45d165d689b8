"""Compare a Spark result with rows from another engine, as multisets of normalized rows."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, int):
        return value
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, _dt.date):
        return value.isoformat()
    if hasattr(value, "__int__") and not isinstance(value, str):
        return int(value)
    return value


def row_bag(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def differences(left_rows, right_rows, limit: int = 5) -> str:
    """Empty when both are the same multiset; otherwise a short description."""
    a, b = row_bag(left_rows), row_bag(right_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"left {sum(a.values())} rows, right {sum(b.values())} rows; "
        f"only left: {only_a}; only right: {only_b}"
    )
