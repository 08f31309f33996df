"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` first convert a ``timestamp_ntz`` to the
session time zone, which shifts values that fall in a DST gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridemill.functions import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(day_of(timestamp), "month")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), day_of(timestamp).cast("timestamp_ntz")
    )


def month_index(timestamp: ColumnOrName) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def exact_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def seconds_interval(seconds: int) -> Column:
    """Return a constant interval for timestamp arithmetic or duration comparisons."""
    return F.make_dt_interval(secs=F.lit(seconds))


def period_index(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the timestamp's ``seconds``-wide bucket, from a Monday midnight."""
    origin = F.expr("timestamp_ntz '0001-01-01 00:00:00'")
    return F.floor(seconds_between(origin, timestamp) / seconds)
