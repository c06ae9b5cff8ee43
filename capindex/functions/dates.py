"""Date column functions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def as_date(day: str | dt.date | Column) -> Column:
    """A date literal from ``yyyy-MM-dd`` text, a ``date`` or a column."""
    if isinstance(day, Column):
        return day
    if isinstance(day, dt.date):
        return F.lit(day)
    return F.lit(dt.date.fromisoformat(day))


def to_day(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def month_of(c: Column | str) -> Column:
    """``yyyy-MM`` month key used to partition history tables."""
    return F.date_format(_col(c), "yyyy-MM")


def in_trailing_window(c: Column | str, as_of: str | dt.date, lookback_days: int) -> Column:
    """Date from ``as_of - lookback_days`` to ``as_of``, both inclusive."""
    end = to_day(as_of)
    start = end - dt.timedelta(days=lookback_days)
    return _col(c).between(F.lit(start), F.lit(end))
