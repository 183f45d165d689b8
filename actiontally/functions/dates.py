"""Dates and times as column expressions.

Everything stays TIMESTAMP_NTZ / DATE: log times carry no zone, so results do
not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date as typed: four-digit year, month and day of one or two digits.
DAY_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# An event time in the exact form the collectors write.
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_day(text: Column) -> Column:
    """Text as ``yyyy-M-d`` (padded or not) to DATE; null when not a real date.

    The whole text must fit: no trimming, no time suffix.
    """
    return F.when(text.rlike(DAY_TEXT), F.try_to_date(text, "yyyy-M-d"))


def file_day(path: Column) -> Column:
    """The date in a ``.../DAY.csv`` file name (last path part, ``.csv`` removed).

    Plain string functions, no regex extraction: this runs once per file in
    the plans, but stays cheap where the optimizer moves it to every line.
    """
    name = F.substring_index(path, "/", -1)
    return parse_day(F.when(name.endswith(".csv"), F.left(name, F.length(name) - 4)))


def strict_time(text: Column) -> Column:
    """Text as ``yyyy-MM-dd HH:mm:ss`` to TIMESTAMP_NTZ; null unless it fits and is a real time."""
    return F.when(text.rlike(TIME_TEXT), text.try_cast("timestamp_ntz"))


def format_day(day: Column) -> Column:
    """DATE to padded ``yyyy-MM-dd`` text."""
    return F.date_format(day, "yyyy-MM-dd")


def as_date(value) -> _dt.date:
    """A date argument (``date`` or ``yyyy-M-d`` text) checked on the driver.

    Raises ``ValueError`` for anything that is not a real calendar date.
    """
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value)
    parts = text.split("-")
    if len(parts) != 3 or len(parts[0]) != 4 or not all(p.isdigit() and 1 <= len(p) <= 4 for p in parts):
        raise ValueError(f"not a date in yyyy-M-d form: {value!r}")
    if len(parts[1]) > 2 or len(parts[2]) > 2:
        raise ValueError(f"not a date in yyyy-M-d form: {value!r}")
    return _dt.date(int(parts[0]), int(parts[1]), int(parts[2]))


def as_timestamp(value) -> _dt.datetime:
    """A timestamp argument (``datetime`` or ``yyyy-MM-dd HH:mm:ss`` text)."""
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.strptime(str(value), "%Y-%m-%d %H:%M:%S")


def ntz_lit(value: _dt.datetime) -> Column:
    """A time without a zone; a plain literal would be read in the session's zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def in_window(day: Column, report_date, days: int = 7) -> Column:
    """True for days from ``report_date - days`` to ``report_date - 1``."""
    end = as_date(report_date)
    return day.between(F.lit(end - _dt.timedelta(days=days)), F.lit(end - _dt.timedelta(days=1)))


def day_spellings(day) -> list[str]:
    """Every way a file name may write ``day``: month and day padded or not."""
    d = as_date(day)
    months = {f"{d.month:02d}", str(d.month)}
    days = {f"{d.day:02d}", str(d.day)}
    return sorted(f"{d.year:04d}-{m}-{dd}" for m in months for dd in days)


def named_for(path: Column, days) -> Column:
    """True for paths whose file name is one of ``days`` (``.../DAY.csv``).

    Built from ``endswith`` predicates, which Parquet scans can push down:
    where a row group holds lines of few files, its dictionary lets the scan
    skip it whole.
    """
    cond = F.lit(False)
    for day in days:
        for text in day_spellings(day):
            cond = cond | path.endswith(f"/{text}.csv") | (path == F.lit(f"{text}.csv"))
    return cond


def window_dates(report_date, days: int = 7) -> list[_dt.date]:
    """The days T-days .. T-1 of a report window, oldest first."""
    end = as_date(report_date)
    return [end - _dt.timedelta(days=i) for i in range(days, 0, -1)]
