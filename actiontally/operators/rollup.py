"""Windowed reports over daily counts.

A report for date T sums the daily rows of days T-W to T-1 (T excluded).
Many report dates are produced in one pass by sending each daily row to
the W report dates whose window contains its day and grouping by
``(report_date, email)``. A row-frame or range-frame window would count rows
rather than days, or emit rows only on active days and lose users who were
idle on the report's last day.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiontally.functions.dates import as_date, in_window
from actiontally.operators.counts import sum_counters
from actiontally.schemas import COUNTERS

_EPOCH = _dt.date(1970, 1, 1)


def window_report(
    daily: DataFrame,
    report_date,
    days: int = 7,
    key: str = "email",
    counters: Sequence[str] = COUNTERS,
) -> DataFrame:
    """Counters summed per key over days T-days .. T-1; no rows for an empty window."""
    t = as_date(report_date)
    rows = daily.where(in_window(F.col("day"), t, days))
    return sum_counters(rows, [key], counters).select(
        F.lit(t).alias("report_date"), key, *counters
    )


def fan_out(
    daily: DataFrame,
    days: int = 7,
    first=None,
    last=None,
    offset: int = 1,
) -> DataFrame:
    """Attach to each daily row the report dates day+offset .. day+offset+days-1.

    ``first``/``last`` bound the report dates; daily rows that cannot reach
    the range are dropped before the explode. Bring users together before:
    the copies then stay where they are, and only the days are shuffled.
    """
    start = F.date_add("day", offset)
    stop = F.date_add("day", offset + days - 1)
    rows = daily
    if first is not None:
        lo = as_date(first)
        rows = rows.where(F.col("day") >= F.lit(lo - _dt.timedelta(days=offset + days - 1)))
        start = F.greatest(start, F.lit(lo))
    if last is not None:
        hi = as_date(last)
        rows = rows.where(F.col("day") <= F.lit(hi - _dt.timedelta(days=offset)))
        stop = F.least(stop, F.lit(hi))
    return rows.withColumn("report_date", F.explode(F.sequence(start, stop)))


def rolling_reports(
    daily: DataFrame,
    days: int = 7,
    first=None,
    last=None,
    key: str = "email",
    counters: Sequence[str] = COUNTERS,
) -> DataFrame:
    """Reports for every report date (optionally within [first, last]) in one pass.

    A user has one row per day, so bringing users together leaves no large group.
    """
    spread = fan_out(daily.select("day", key, *counters).repartition(key), days, first, last)
    return sum_counters(spread, ["report_date", key], counters)


def requested_reports(daily: DataFrame, requests: DataFrame, counters: Sequence[str] = COUNTERS) -> DataFrame:
    """One report per row of ``requests(report_date, window_days)``, which has no row twice.

    A user's daily rows, one per day at most, are gathered in order with
    running totals. A report is then the difference of two of them, however
    long its window is, so no daily row is copied for the requests that cover
    it, and only finished report rows leave a task.
    """
    asked = [(r.report_date, r.window_days) for r in requests.select("report_date", "window_days").collect()]
    cells = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counters]
    one_day = F.struct(F.unix_date("day").alias("day"), *cells)
    users = daily.repartition("email").groupBy("email").agg(F.sort_array(F.collect_list(one_day)).alias("days"))

    def reports(batches):
        for batch in batches:
            emails, listed = batch.column("email"), batch.column("days")
            ends = np.cumsum(pc.list_value_length(listed).to_numpy(zero_copy_only=False))
            rows = listed.flatten()
            if not len(rows):
                continue
            # Days of one user after the other, each user's moved past all days of the users before.
            owner = np.repeat(np.arange(len(emails)), np.diff(ends, prepend=0))
            day = rows.field("day").to_numpy().astype(np.int64)
            first, span = day.min(), int(day.max() - day.min()) + 2
            place = owner * span + (day - first)
            totals = [np.concatenate([[0], np.cumsum(rows.field(c).to_numpy())]) for c in counters]
            starts = np.arange(len(emails)) * span
            for report_date, window_days in asked:
                until = (report_date - _EPOCH).days - int(first)
                low = np.searchsorted(place, starts + min(max(until - window_days, 0), span - 1))
                high = np.searchsorted(place, starts + min(max(until, 0), span - 1))
                active = np.flatnonzero(high > low)
                if len(active):
                    sums = [pa.array(t[high[active]] - t[low[active]]) for t in totals]
                    same = [pa.repeat(pa.scalar(report_date, pa.date32()), len(active)), pa.repeat(pa.scalar(window_days, pa.int32()), len(active))]
                    yield pa.RecordBatch.from_arrays([*same, emails.take(pa.array(active)), *sums], names)

    names = ["report_date", "window_days", "email", *counters]
    schema = "report_date date, window_days int, email string, " + ", ".join(f"{c} long" for c in counters)
    return users.mapInArrow(reports, schema)


def report_change(daily: DataFrame, days: int = 7, counters: Sequence[str] = COUNTERS) -> DataFrame:
    """Per (report_date, email): counters at T minus counters at T-days.

    A daily row adds to the reports T = day+1 .. day+days and, as the earlier
    report, subtracts from T = day+days+1 .. day+2*days; one aggregation then
    gives every user present in either report, a missing row counting as zero.
    """
    spread = fan_out(daily.repartition("email"), 2 * days)
    sign = F.when(F.datediff("report_date", "day") <= days, 1).otherwise(-1)
    both = spread.select("report_date", "email", *[(sign * F.col(c)).alias(c) for c in counters])
    return both.groupBy("report_date", "email").agg(
        *[F.sum(c).cast("long").alias(c.replace("_count", "_delta")) for c in counters]
    )


def window_days(report_date, days: int = 7) -> list[_dt.date]:
    """The window's days, newest first."""
    t = as_date(report_date)
    return [t - _dt.timedelta(days=i) for i in range(1, days + 1)]
