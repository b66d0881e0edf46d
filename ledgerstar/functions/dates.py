"""Calendar keys and UTC dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_START = "2019-01-01"
CALENDAR_END = "2030-12-31"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(col: Column | str) -> Column:
    """A date or timestamp as the integer yyyyMMdd (2024-01-31 -> 20240131); NULL stays NULL."""
    c = _col(col)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def key_of(day: str) -> int:
    """The date key of an ISO date string, for literal bounds."""
    d = dt.date.fromisoformat(day)
    return d.year * 10000 + d.month * 100 + d.day


def in_calendar(key: Column | str, start: str = CALENDAR_START, end: str = CALENDAR_END) -> Column:
    """True when a date key lies within the calendar, false otherwise, NULL included."""
    k = _col(key)
    return F.coalesce(k.between(key_of(start), key_of(end)), F.lit(False))


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(col)) / 86400).cast("int"))
