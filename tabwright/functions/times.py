"""Helpers for event timestamps stored as integer microseconds since the epoch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(micros: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")
    )


def calendar_parts(micros: Column) -> list[Column]:
    """Extract ``month``, ``julianday`` (day of year) and ``dayofweek`` (Sunday is 1) in UTC."""
    date = utc_date(micros)
    return [
        F.month(date).alias("month"),
        F.dayofyear(date).alias("julianday"),
        F.dayofweek(date).alias("dayofweek"),
    ]
