"""Shared dimensions and measures that keep names and definitions consistent across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.functions.clock import (
    HOUR,
    MINUTE,
    day_of,
    truncate_to_hour,
    truncate_to_month,
    seconds_between,
)

# Minimum and maximum plausible trip duration.
VALID_DURATION_RANGE_SECONDS = (MINUTE, 3 * HOUR)


def drop_null_pickups(trips: DataFrame) -> DataFrame:
    """Drop trips with a null pickup timestamp."""
    return trips.filter("pickup_datetime IS NOT NULL")


def pickup_month() -> Column:
    """Return the first day of the pickup month."""
    return truncate_to_month("pickup_datetime").alias("pickup_month")


def pickup_date() -> Column:
    """Return the pickup date."""
    return day_of("pickup_datetime").alias("pickup_date")


def pickup_hour() -> Column:
    """Return the pickup timestamp truncated to the hour, aliased as ``hour_start``."""
    return truncate_to_hour("pickup_datetime").alias("hour_start")


def trip_seconds() -> Column:
    """Return the trip duration in whole wall-clock seconds, aliased as ``seconds``."""
    return seconds_between("pickup_datetime", "dropoff_datetime").alias("seconds")


def trip_count() -> Column:
    """Return a row count aggregate, aliased as ``trips``."""
    return F.count("*").alias("trips")
