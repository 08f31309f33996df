"""Report entry points for the tables in ``data_dir``.

Fact-based reports read the materialized fact tables if they exist. Otherwise they derive the
facts from the source tables, selecting only the required columns.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from ridemill.functions.rules import apply_scalar_udf
from ridemill.operators.unions import union_by_name
from ridemill.plans.facts import get_fhv_facts, get_taxi_facts
from ridemill.plans.services import union_service_trips, standardize_trips
from ridemill.plans.zones import zone_dimension
from ridemill.reports import demand, estimates, fares, for_hire, publication, revenue
from ridemill.schemas import FHV, HVFHV, KEYED_SERVICES, TAXIS, TEXT
from ridemill.sources.warehouse import Warehouse


def quarterly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly revenue and year-over-year growth per service."""
    return revenue.compute_quarterly_growth(
        _load_facts(spark, data_dir, "total_amount")
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month revenue change into volume, price and route mix effects."""
    return revenue.compute_monthly_bridge(_load_facts(spark, data_dir, "total_amount"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue grand total and subtotals by service, month, borough and zone."""
    return revenue.compute_revenue_rollup(
        _load_facts(spark, data_dir, "total_amount", "tip_amount")
    )


def top_revenue_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup zones by revenue for each month and service."""
    return revenue.get_top_zones(_load_facts(spark, data_dir, "total_amount"))


def hourly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue per pickup zone and hour, pivoted into green and yellow columns."""
    return revenue.compute_hourly_zone_revenue(
        _load_facts(spark, data_dir, "total_amount")
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per borough and service, with a 7-day moving average and YTD total."""
    return revenue.compute_daily_trend(_load_facts(spark, data_dir, "total_amount"))


def payment_mix_and_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment type shares and tip rates per month, service and pickup borough."""
    facts = _load_facts(
        spark, data_dir, "payment_type_description", "fare_amount", "tip_amount"
    )
    return revenue.compute_payment_mix(facts)


def service_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's monthly trips and revenue by pickup and drop-off service zone."""
    facts = _load_facts(
        spark, data_dir, "total_amount", "tolls_amount", "fare_amount", "trip_distance"
    )
    return revenue.compute_service_zone_revenue(
        facts, zone_dimension(Warehouse(spark, data_dir).zones())
    )


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly taxi origin-destination matrix, with revenue, distance and speed."""
    facts = _load_facts(
        spark, data_dir, "dropoff_datetime", "total_amount", "trip_distance"
    )
    return revenue.build_monthly_route_matrix(facts)


def publishable_route_counts(
    spark: SparkSession, data_dir: str, min_trips: int = publication.MIN_TRIPS
) -> DataFrame:
    """Count daily taxi trips per route for publication, rolling small cells up to coarser ones."""
    return publication.roll_up_small_cells(_load_facts(spark, data_dir), min_trips)


def monthly_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact fare percentiles of paid trips per service and month."""
    facts = _load_facts(spark, data_dir, "fare_amount", "trip_distance", "payment_type")
    return fares.compute_monthly_percentiles(facts)


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return possible overcharges: fares that are high outliers for their route."""
    return fares.overcharges(_load_facts(spark, data_dir, "tripid", "fare_amount"))


def taxi_vs_hvfhv_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each taxi fare with the most recent HVFHV fare on the same route."""
    facts = _load_facts(spark, data_dir, "tripid", "fare_amount")
    return fares.compare_with_app_fares(facts, Warehouse(spark, data_dir).trips(HVFHV))


def daily_trips_and_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's daily trip count and longest trip, to detect meters left running."""
    return demand.compute_daily_longest_trips(
        union_service_trips(Warehouse(spark, data_dir))
    )


def service_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's share of pickups per borough and month."""
    warehouse = Warehouse(spark, data_dir)
    return demand.compute_market_shares(
        union_service_trips(warehouse), warehouse.zones()
    )


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup counts for every combination of zone, weekday and hour."""
    warehouse = Warehouse(spark, data_dir)
    return demand.compute_weekly_profiles(
        union_service_trips(warehouse), warehouse.zones()
    )


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly net flow (arrivals minus departures) per zone, with a daily running total."""
    return demand.compute_net_flows(union_service_trips(Warehouse(spark, data_dir)))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's daily peak of concurrent trips, a proxy for required fleet size."""
    return demand.compute_daily_peak_concurrency(
        union_service_trips(Warehouse(spark, data_dir))
    )


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours in which a zone's pickups far exceed its same-hour baseline of recent weeks."""
    return demand.detect_demand_spikes(union_service_trips(Warehouse(spark, data_dir)))


def fhv_travel_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 90th percentile FHV travel time per route and month."""
    return for_hire.compute_travel_times(get_fhv_facts(Warehouse(spark, data_dir)))


def fhv_base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each FHV base's monthly trips, shared rides, active days, zones and activity gaps."""
    return for_hire.compute_base_activity(get_fhv_facts(Warehouse(spark, data_dir)))


def hvfhv_license_trips(
    spark: SparkSession, data_dir: str, licence: str = "HV0003"
) -> DataFrame:
    """Return the timestamps and zones of one HVFHV operator's trips."""
    return for_hire.filter_operator_trips(
        Warehouse(spark, data_dir).trips(HVFHV), licence
    )


def hvfhv_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return HVFHV wait times by operator, borough, month and wheelchair request flag."""
    warehouse = Warehouse(spark, data_dir)
    return for_hire.compute_wait_times(warehouse.trips(HVFHV), warehouse.zones())


def hvfhv_driver_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each HVFHV operator's monthly fares, driver pay, margin, and pay per mile and hour."""
    return for_hire.compute_pay_and_margins(Warehouse(spark, data_dir).trips(HVFHV))


def pooled_ride_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other shared rides that overlap each shared ride, to validate reported pooling."""
    return for_hire.count_overlapping_shared_rides(
        Warehouse(spark, data_dir).trips(HVFHV)
    )


def base_id_udf(
    spark: SparkSession,
    data_dir: str,
    rule: Callable[[str | None], object] | None = None,
    result_type: DataType | str = TEXT,
) -> DataFrame:
    """Derive ``base_id`` by applying ``rule`` as a UDF to each for-hire trip's dispatching base.

    The default rule computes the short base ID; ``functions.codes.short_base_id`` is the native
    Spark equivalent. It is a nested function so that it is pickled by value for the executors.
    """

    def to_short_base_id(base_num: str | None) -> str | None:
        match = re.fullmatch(r"(?s). *([0-9]{1,18}) *", base_num or "")
        if match is None:
            return None
        number = int(match[1])
        return ("e/" if number % 7 else "s/") + format(number, "03x")

    return union_service_trips(Warehouse(spark, data_dir), [FHV, HVFHV]).select(
        "service_type",
        "dispatching_base_num",
        "pickup_datetime",
        apply_scalar_udf(
            "dispatching_base_num", rule or to_short_base_id, result_type
        ).alias("base_id"),
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quantiles per service and pickup zone over the full history."""
    return estimates.estimate_fare_quantiles(
        union_service_trips(Warehouse(spark, data_dir), [*TAXIS, HVFHV])
    )


def approx_distinct_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable sketches and estimate distinct trips per monthly file and overall."""
    sketches = estimates.build_key_sketches(
        union_service_trips(Warehouse(spark, data_dir), KEYED_SERVICES)
    )
    stored_sketches = Warehouse.for_output(spark, output_dir).replace(
        "trip_key_sketches", sketches
    )
    return estimates.estimate_distinct_keys(stored_sketches)


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's most frequent routes with bounded memory and bounded error."""
    return estimates.estimate_frequent_routes(
        union_service_trips(Warehouse(spark, data_dir))
    )


def sampled_revenue_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a reproducible sample of each file's taxi trips and use it to estimate revenue."""
    warehouse = Warehouse(spark, data_dir)
    trips = union_by_name(
        standardize_trips(warehouse.trips(service), service) for service in TAXIS
    )
    sample = estimates.sample_by_file(trips, seed=seed)
    stored_sample = Warehouse.for_output(spark, output_dir).replace(
        "trip_sample", sample
    )
    return estimates.estimate_revenue_from_sample(stored_sample)


def _load_facts(spark: SparkSession, data_dir: str, *details: str) -> DataFrame:
    return get_taxi_facts(Warehouse(spark, data_dir), details)
