"""Date arithmetic and date windows as Column expressions.

Bounds are Python dates resolved once from the run's ``as_of``; they enter plans as
literals. Filters on a timestamp column are written on the raw timestamp as well as on
its date, so the bound reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F


def business_date(tz: str, instant: dt.datetime | None = None) -> dt.date:
    """Calendar date in the business time zone at ``instant`` (default: now).

    Read once per run, so every window of the run agrees on "today".
    """
    instant = instant or dt.datetime.now(dt.timezone.utc)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(ZoneInfo(tz)).date()


def business_date_col(tz: str) -> Column:
    """The same business date, evaluated by Spark at query start."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), F.current_timestamp().cast("timestamp_ntz")))


def date_key(day: dt.date) -> int:
    """A date as a ``yyyyMMdd`` integer key."""
    return day.year * 10000 + day.month * 100 + day.day


def date_key_col(d: Column) -> Column:
    """A date column as a ``yyyyMMdd`` integer key."""
    return F.date_format(d, "yyyyMMdd").cast("int")


def key_to_date(key: Column) -> Column:
    """The day named by a ``yyyyMMdd`` integer key; NULL for a key that names no day."""
    return F.when(
        key.between(10000101, 99991231), F.try_to_date(key.cast("string"), "yyyyMMdd")
    )


def year_start(day: dt.date, years_back: int) -> dt.date:
    """1 January, ``years_back`` years before the year of ``day``."""
    return dt.date(day.year - years_back, 1, 1)


def add_years(d: Column, years: int, leap_day: str = "feb28") -> Column:
    """Move a date by whole years. 29 February lands on 28 February, or on 1 March
    with ``leap_day="mar1"``."""
    moved = F.add_months(d, 12 * years)
    if leap_day == "mar1":
        moved = F.when(
            (F.month(d) == 2) & (F.dayofmonth(d) == 29) & (F.dayofmonth(moved) == 28),
            F.date_add(moved, 1),
        ).otherwise(moved)
    return moved


def _ts(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day)).cast("timestamp_ntz")


def in_window(ts: Column, lo: dt.date | None, hi: dt.date | None, hi_inclusive: bool = False) -> Column:
    """``lo <= date(ts) < hi`` (or ``<= hi``) for a timestamp or date column.

    The same bounds are stated on the raw value too, which is equivalent and lets the
    scan skip row groups.
    """
    cond = F.lit(True)
    day = F.to_date(ts)
    if lo is not None:
        cond = cond & (day >= F.lit(lo))
    if hi is not None:
        cond = cond & ((day <= F.lit(hi)) if hi_inclusive else (day < F.lit(hi)))
    return cond


def in_ts_window(ts: Column, lo: dt.date | None, hi: dt.date | None, hi_inclusive: bool = False) -> Column:
    """As :func:`in_window`, for a ``timestamp_ntz`` column, written on the timestamp."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (ts >= _ts(lo))
    if hi is not None:
        end = hi + dt.timedelta(days=1) if hi_inclusive else hi
        cond = cond & (ts < _ts(end))
    return cond
