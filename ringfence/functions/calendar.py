"""Calendar flags and UTC dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def night_flag(hour: Column | str) -> Column:
    """1 when the local hour is 0 to 5 inclusive, else 0 (long, never boolean)."""
    h = _c(hour)
    return F.when(h.between(0, 5), F.lit(1)).otherwise(F.lit(0)).cast("long")


def weekend_flag(weekday: Column | str) -> Column:
    """1 when the weekday (Monday is 0) is 5 or 6, else 0."""
    d = _c(weekday)
    return F.when(d.isin(5, 6), F.lit(1)).otherwise(F.lit(0)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / F.lit(86400)).cast("int"))
