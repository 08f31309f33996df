"""Interval overlap counts and sessionization, using a sweep line instead of a self-join.

Intervals are half-open, ``[start, end)``, and must have a positive length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.clock import HOUR, seconds_interval, period_index
from ridemill.operators.running import add_running_totals


def count_active_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    bucket_seconds: int = HOUR,
) -> DataFrame:
    """Count starting (``starts``) and active (``open``) intervals per key and start ``instant``."""
    is_start = F.col("is_start")
    endpoint_counts = (
        _explode_endpoints(intervals, start, end)
        .groupBy(*keys, "instant")
        .agg(F.count_if(is_start).alias("starts"), F.count_if(~is_start).alias("ends"))
    )
    bucket = period_index("instant", bucket_seconds)
    net_change = F.col("starts") - F.col("ends")
    totals = add_running_totals(
        endpoint_counts, keys, ["instant"], bucket, {"open": net_change}
    )
    return totals.filter("starts > 0").drop("ends")


def count_overlaps(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    bucket_seconds: int = HOUR,
) -> DataFrame:
    """Count each distinct interval's ``overlaps`` with other intervals that have the same key.

    This is the number of intervals that start before it ends, minus those that have ended by the
    time it starts, minus one for the interval itself.
    """
    is_start = F.col("is_start")
    totals = add_running_totals(
        _explode_endpoints(intervals.select(*keys, start, end).distinct(), start, end),
        keys,
        ["instant", "is_start"],
        period_index("instant", bucket_seconds),
        {"started": is_start.cast("bigint"), "ended": (~is_start).cast("bigint")},
    )
    overlap_count = F.sum(F.when(is_start, -F.col("ended")).otherwise(F.col("started")))
    return totals.groupBy(*keys, start, end).agg((overlap_count - 1).alias("overlaps"))


def sessionize(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Group each key's events into sessions, splitting on gaps longer than ``gap_seconds``.

    Returns ``session_start``, ``session_end`` and the ``events`` count. Events in the same time
    bucket of ``gap_seconds`` always share a session, so they are pre-aggregated before the shuffle.
    This limits even a hot key to one row per bucket.
    """
    buckets = events.groupBy(*keys, period_index(time_col, gap_seconds)).agg(
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("session_end"),
        F.count("*").alias("events"),
    )
    return merge_sessions(buckets, keys, gap_seconds)


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge sessions that overlap or are at most ``gap_seconds`` apart; events must be disjoint."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "_opens", F.col("session_start") - prev_end > seconds_interval(gap_seconds)
        )
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("_session")
    )


def _explode_endpoints(intervals: DataFrame, start: str, end: str) -> DataFrame:
    endpoints = intervals.withColumn("is_start", F.explode(F.lit([True, False])))
    return endpoints.withColumn(
        "instant", F.when(F.col("is_start"), F.col(start)).otherwise(F.col(end))
    )
