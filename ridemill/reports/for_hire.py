"""Reports on for-hire facts and on raw app rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.amounts import safe_divide, to_amount, total
from ridemill.functions.clock import DAY, HOUR, month_index, seconds_between
from ridemill.functions.codes import normalize_base
from ridemill.operators.intervals import count_overlaps
from ridemill.operators.joins import broadcast_if_small
from ridemill.operators.percentiles import (
    exact_percentiles,
    build_histogram,
    percentile_from_histogram,
)
from ridemill.plans.facts import ROUTE_KEY
from ridemill.reports.terms import (
    drop_null_pickups,
    pickup_month,
    trip_count,
    trip_seconds,
)


def compute_travel_times(fhv_facts: DataFrame) -> DataFrame:
    """Compute p50 and p90 travel times per month and route, ranked by p90 within a pickup zone."""
    durations = fhv_facts.select(pickup_month(), *ROUTE_KEY, trip_seconds()).filter(
        "seconds > 0"
    )
    percentiles = {"p50_seconds": 50, "p90_seconds": 90}
    route_stats = exact_percentiles(
        durations, ["pickup_month", *ROUTE_KEY], "seconds", percentiles, "trips"
    )
    origin_window = Window.partitionBy("pickup_month", "pickup_locationid")
    return route_stats.withColumn(
        "slowness_rank", F.rank().over(origin_window.orderBy(F.desc("p90_seconds")))
    )


def compute_base_activity(fhv_facts: DataFrame) -> DataFrame:
    """Count trips, active days, pickup zones and preceding inactive months per base and month.

    Active days use a bitmask because a second distinct count would triple the rows to aggregate.
    """
    active_days_mask = F.bit_or(F.expr("shiftleft(1L, day(pickup_datetime))"))
    month = month_index("pickup_month")
    previous_month = F.lag(month).over(
        Window.partitionBy("base").orderBy("pickup_month")
    )
    return (
        drop_null_pickups(fhv_facts)
        .groupBy(normalize_base("dispatching_base_num").alias("base"), pickup_month())
        .agg(
            trip_count(),
            F.count_if(F.col("sr_flag_description") == "Shared").alias("shared_trips"),
            F.bit_count(active_days_mask).cast("bigint").alias("active_days"),
            F.count_distinct("pickup_locationid").alias("pickup_zones"),
        )
        .withColumn("silent_months", month - previous_month - 1)
    )


def filter_operator_trips(app_rides: DataFrame, license_num: str) -> DataFrame:
    """Return the pickup and dropoff times and zones of one operator's rides."""
    return app_rides.filter(F.col("hvfhs_license_num") == license_num).select(
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "hvfhs_license_num",
    )


def compute_wait_times(app_rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize request-to-pickup seconds by operator, borough, month and wheelchair request."""
    keys = ["hvfhs_license_num", "borough", "pickup_month", "wheelchair_request"]
    boroughs = zones.select(F.col("locationid").alias("pulocationid"), "borough")
    waits = (
        app_rides.filter("request_datetime <= pickup_datetime")
        .join(broadcast_if_small(boroughs), "pulocationid", "left")
        .select(
            "*",
            pickup_month(),
            F.col("wav_request_flag").eqNullSafe("Y").alias("wheelchair_request"),
            seconds_between("request_datetime", "pickup_datetime").alias("wait"),
        )
    )
    wav_match_count = F.count_if(F.col("wav_match_flag") == "Y").alias("vehicles")
    ride_count = F.sum("occurrences")
    total_wait = F.sum(F.col("wait").cast("double") * F.col("occurrences"))
    return (
        build_histogram(waits, keys, "wait", wav_match_count)
        .groupBy(keys)
        .agg(
            ride_count.alias("trips"),
            safe_divide(total_wait, ride_count).alias("mean_wait"),
            percentile_from_histogram("wait", 50).alias("p50_wait"),
            percentile_from_histogram("wait", 90).alias("p90_wait"),
            F.sum("vehicles").alias("wheelchair_vehicles"),
        )
    )


def compute_pay_and_margins(app_rides: DataFrame) -> DataFrame:
    """Compute fares, driver pay, margin and pay rates for paid rides per operator and month."""
    rides = drop_null_pickups(app_rides).select(
        "hvfhs_license_num",
        pickup_month(),
        to_amount("base_passenger_fare").alias("fare"),
        to_amount("driver_pay").alias("pay"),
        F.coalesce(to_amount("tips"), F.lit(0)).alias("tip"),
        to_amount("trip_miles").alias("miles"),
        F.col("trip_time").cast("double").alias("seconds"),
    )
    fare_sum, pay_sum = total("fare"), total("pay")
    return (
        rides.filter("pay IS NOT NULL AND fare > 0 AND miles > 0 AND seconds > 0")
        .groupBy("hvfhs_license_num", "pickup_month")
        .agg(
            trip_count(),
            fare_sum.alias("fare_sum"),
            pay_sum.alias("pay_sum"),
            total("tip").alias("tip_sum"),
            safe_divide(fare_sum - pay_sum, fare_sum).alias("operator_share"),
            safe_divide(pay_sum, F.sum("miles")).alias("pay_per_mile"),
            safe_divide(pay_sum, F.sum("seconds") / HOUR).alias("pay_per_hour"),
            F.count_if(F.col("pay") > F.col("fare")).alias("subsidised_trips"),
        )
    )


def count_overlapping_shared_rides(app_rides: DataFrame) -> DataFrame:
    """For each shared ride, count overlapping shared rides with the same base and pickup zone."""
    keys = ["dispatching_base_num", "pulocationid"]
    shared_rides = app_rides.filter(
        "shared_match_flag = 'Y' AND dropoff_datetime > pickup_datetime"
    )
    rides_with_keys = shared_rides.dropna(subset=keys)
    rides = count_overlaps(
        rides_with_keys, keys, "pickup_datetime", "dropoff_datetime", DAY
    )
    return rides.withColumnRenamed("overlaps", "partners")
