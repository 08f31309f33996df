"""Demand reports on raw trips for all services, from ``plans.services.union_service_trips``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.amounts import safe_divide
from ridemill.functions.clock import (
    DAY,
    HOUR,
    day_of,
    seconds_interval,
    truncate_to_hour,
    month_index,
    period_index,
)
from ridemill.operators.intervals import count_active_intervals
from ridemill.operators.joins import broadcast_if_small
from ridemill.plans.zones import filter_known_zones
from ridemill.reports.terms import (
    drop_null_pickups,
    pickup_date,
    pickup_hour,
    pickup_month,
    trip_count,
)

_HOURS_PER_WEEK = 7 * 24


def compute_daily_longest_trips(raw_trips: DataFrame) -> DataFrame:
    """Return the trip count and the longest trip by duration per service and day.

    Ties are broken by earliest pickup, then by lowest zone IDs with nulls last.
    """
    sort_key = F.expr("""
        struct(
            pickup_datetime - dropoff_datetime AS shortness,
            pickup_datetime,
            pulocationid IS NULL, pulocationid,
            dolocationid IS NULL, dolocationid
        )
        """)
    return (
        raw_trips.dropna(subset=["pickup_datetime", "dropoff_datetime"])
        .groupBy(pickup_date(), "service_type")
        .agg(trip_count(), F.min(sort_key).alias("longest"))
        .selectExpr(
            "service_type",
            "pickup_date",
            "trips",
            "-bigint(longest.shortness) AS longest_seconds",
            "longest.pickup_datetime",
            "longest.pulocationid",
            "longest.dolocationid",
        )
    )


def compute_market_shares(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each service's share of pickups per borough and month, with its prior-month share."""
    boroughs = filter_known_zones(zones).select(
        F.col("locationid").alias("pulocationid"), "borough"
    )
    prior_service_trips, prior_borough_trips = (
        F.sum("trips").over(
            Window.partitionBy(partition_keys)
            .orderBy(month_index("pickup_month"))
            .rangeBetween(-1, -1)
        )
        for partition_keys in (["borough", "service_type"], ["borough"])
    )
    borough_trips = F.sum("trips").over(Window.partitionBy("borough", "pickup_month"))
    return (
        drop_null_pickups(raw_trips)
        .join(broadcast_if_small(boroughs), "pulocationid")
        .groupBy(pickup_month(), "borough", "service_type")
        .agg(trip_count())
        .withColumn("all_before", prior_borough_trips)
        .withColumn("share", safe_divide("trips", borough_trips))
        .withColumn(
            "prior_share",
            safe_divide(F.coalesce(prior_service_trips, F.lit(0)), "all_before"),
        )
        .drop("all_before")
    )


def compute_weekly_profiles(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups per zone for all 168 hours of the week, filling empty hours with zero."""
    counts = (
        drop_null_pickups(raw_trips)
        .groupBy(
            F.col("pulocationid").alias("locationid"),
            (F.weekday("pickup_datetime") + 1).alias("iso_weekday"),
            F.hour("pickup_datetime").alias("hour_of_day"),
        )
        .agg(trip_count())
    )
    zone_hour_grid = (
        zones.select("locationid")
        .withColumn("iso_weekday", F.expr("explode(sequence(1, 7))"))
        .withColumn("hour_of_day", F.expr("explode(sequence(0, 23))"))
    )
    zone_trips = F.sum("trips").over(Window.partitionBy("locationid"))
    filled_counts = zone_hour_grid.join(counts, zone_hour_grid.columns, "left").fillna(
        0, "trips"
    )
    return filled_counts.withColumn("zone_share", safe_divide("trips", zone_trips))


def compute_net_flows(raw_trips: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per zone and hour, with a running total since midnight."""
    events = raw_trips.selectExpr(
        "stack(2, pulocationid, pickup_datetime, false, dolocationid, dropoff_datetime, true)"
        " AS (locationid, moment, arrives)"
    )
    is_arrival = F.col("arrives")
    daily_window = Window.partitionBy("locationid", day_of("hour_start")).orderBy(
        "hour_start"
    )
    return (
        events.dropna()
        .groupBy("locationid", truncate_to_hour("moment").alias("hour_start"))
        .agg(
            F.count_if(~is_arrival).alias("departures"),
            F.count_if(is_arrival).alias("arrivals"),
        )
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
        .withColumn("day_balance", F.sum("net_flow").over(daily_window))
    )


def compute_daily_peak_concurrency(
    raw_trips: DataFrame, max_trip_seconds: int = DAY
) -> DataFrame:
    """Return peak concurrent trips per service and day, and when the peak was first reached.

    Concurrency is measured at pickup times.
    """
    start = F.col("pickup_datetime")
    end = F.col("dropoff_datetime")
    valid_trips = raw_trips.filter(
        (end > start) & (end - start <= seconds_interval(max_trip_seconds))
    )
    active_counts = count_active_intervals(
        valid_trips, ["service_type"], "pickup_datetime", "dropoff_datetime"
    )
    return (
        active_counts.groupBy(
            "service_type", day_of("instant").alias("pickup_date"), "open"
        )
        .agg(F.sum("starts").alias("trips"), F.min("instant").alias("first_reached"))
        .groupBy("service_type", "pickup_date")
        .agg(
            F.sum("trips").alias("trips"),
            F.max("open").alias("peak_trips"),
            F.max_by("first_reached", "open").alias("peak_at"),
        )
    )


def detect_demand_spikes(
    raw_trips: DataFrame, weeks: int = 4, min_trips: int = 10, factor: float = 3
) -> DataFrame:
    """Return zone-hours whose pickups reach both ``min_trips`` and ``factor`` times the baseline.

    The baseline is the zone's mean for the same hour of the week over the previous ``weeks`` weeks.
    """
    hour_index = period_index("hour_start", HOUR)
    baseline_window = (
        Window.partitionBy("pulocationid", hour_index % _HOURS_PER_WEEK)
        .orderBy(hour_index)
        .rangeBetween(-weeks * _HOURS_PER_WEEK, -1)
    )
    trips = F.col("trips")
    return (
        raw_trips.dropna(subset=["pickup_datetime", "pulocationid"])
        .groupBy("pulocationid", pickup_hour())
        .agg(trip_count())
        .withColumn(
            "baseline", F.coalesce(F.sum(trips).over(baseline_window), F.lit(0)) / weeks
        )
        .filter((trips >= min_trips) & (trips >= factor * F.col("baseline")))
    )
