"""UTC date and time functions that are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.datasets import DELIVERED_AT, ESTIMATED_DELIVERY
from tillhouse.functions.numbers import floor_div

# Durations in microseconds, the resolution of Spark's timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(time: Column | str, bucket_micros: int) -> Column:
    """Return the index, counted from the epoch, of the ``bucket_micros``-wide bucket containing ``time``."""
    return floor_div(F.unix_micros(time), bucket_micros)


def utc_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_micros(time_bucket(time, HOUR) * HOUR)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(time, DAY).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(time), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def days_late() -> Column:
    """Return the calendar days from an order's estimated to actual delivery; negative if delivered early."""
    return F.datediff(utc_date(DELIVERED_AT), utc_date(ESTIMATED_DELIVERY))
