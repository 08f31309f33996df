"""Revenue reports on the trip facts.

Each report aggregates trips first, so window functions only run on aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.amounts import mean, safe_divide, total
from ridemill.functions.clock import HOUR, exact_seconds_between, month_index
from ridemill.operators.joins import join_dimension_by_role
from ridemill.plans.facts import ZONE_ROLES, ROUTE_KEY
from ridemill.reports.terms import (
    drop_null_pickups,
    pickup_date,
    pickup_hour,
    pickup_month,
    trip_count,
)

# Longer trips indicate a meter left running and are excluded from speed calculations.
MAX_TRIP_DURATION_SECONDS = 3 * HOUR


def compute_quarterly_growth(facts: DataFrame) -> DataFrame:
    """Compute quarterly revenue and year-over-year growth per service."""
    quarter_window = Window.partitionBy("service_type", "pickup_quarter").orderBy(
        "pickup_year"
    )
    return (
        drop_null_pickups(facts)
        .groupBy(
            "service_type",
            F.year("pickup_datetime").alias("pickup_year"),
            F.quarter("pickup_datetime").alias("pickup_quarter"),
        )
        .agg(trip_count(), _sum_revenue())
        .withColumn(
            "prior_revenue", F.max("revenue").over(quarter_window.rangeBetween(-1, -1))
        )
        .withColumn(
            "growth",
            safe_divide(F.col("revenue") - F.col("prior_revenue"), "prior_revenue"),
        )
    )


def compute_monthly_bridge(facts: DataFrame) -> DataFrame:
    """Decompose each service's month-over-month revenue change into price, volume and mix.

    ``volume_effect`` is the change in trip count times the prior month's mean revenue per trip.
    ``price_effect`` is the revenue in excess of each route's prior-month mean. ``mix_effect`` is
    the residual from trips shifting between routes, including new routes. The three sum to
    ``change``, and all are null if the prior calendar month has no trips. Trips with a null pickup
    time or total amount are excluded.
    """

    def prior_month_value(measure: str, *partition_cols: str) -> Column:
        window = Window.partitionBy("service_type", *partition_cols).orderBy(
            month_index("pickup_month")
        )
        return (
            F.max(measure).over(window.rangeBetween(-1, -1)).alias(f"prior_{measure}")
        )

    measures = ("trips", "revenue")
    # Use decimal arithmetic: with doubles, one extreme total would lose cent precision in the sum.
    revenue_at_prior_mean = F.expr("trips * prior_revenue / prior_trips")
    return (
        facts.dropna(subset=["pickup_datetime", "total_amount"])
        .groupBy("service_type", pickup_month(), *ROUTE_KEY)
        .agg(trip_count(), _sum_revenue())
        .select("*", *(prior_month_value(measure, *ROUTE_KEY) for measure in measures))
        .groupBy("service_type", "pickup_month")
        .agg(
            F.sum("trips").alias("trips"),
            total("revenue").alias("revenue"),
            total(F.coalesce(F.col("revenue") - revenue_at_prior_mean, F.lit(0))).alias(
                "repriced"
            ),
        )
        .select("*", *map(prior_month_value, measures))
        .withColumn("change", F.col("revenue") - F.col("prior_revenue"))
        .withColumn(
            "volume_effect",
            (revenue_at_prior_mean - F.col("prior_revenue")).cast("decimal(38,2)"),
        )
        .withColumn("price_effect", F.when(F.isnotnull("change"), F.col("repriced")))
        .withColumn("mix_effect", F.expr("change - volume_effect - price_effect"))
        .drop("repriced")
    )


def compute_revenue_rollup(facts: DataFrame) -> DataFrame:
    """Roll up totals by service, month, borough and zone; ``depth`` 0 is the grand total.

    Pre-aggregating to the finest grain keeps the rollup from expanding every trip into five rows.
    """
    levels = ["service_type", "pickup_month", "pickup_borough", "pickup_zone"]
    zone_totals = (
        facts.select("*", pickup_month())
        .groupBy(levels)
        .agg(trip_count(), _sum_revenue(), total("tip_amount").alias("tips"))
    )
    depth = len(levels) - F.bit_count(F.grouping_id())
    measures = ["trips", "revenue", "tips"]
    return (
        zone_totals.rollup(levels)
        .agg(depth.alias("depth"), *(F.sum(name).alias(name) for name in measures))
        .select("depth", *levels, *measures)
    )


def get_top_zones(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top pickup zone names by revenue per service and month, with revenue share."""
    month_window = Window.partitionBy("service_type", "pickup_month")
    rank = F.row_number().over(
        month_window.orderBy(F.desc("revenue"), F.asc_nulls_last("pickup_zone"))
    )
    return (
        facts.dropna(subset=["pickup_datetime", "total_amount"])
        .groupBy("service_type", pickup_month(), "pickup_zone")
        .agg(_sum_revenue())
        .select(
            "service_type",
            "pickup_month",
            rank.alias("zone_rank"),
            "pickup_zone",
            "revenue",
            safe_divide("revenue", F.sum("revenue").over(month_window)).alias(
                "revenue_share"
            ),
        )
        .filter(F.col("zone_rank") <= top_n)
    )


def compute_hourly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Compute trips and revenue per pickup zone and hour, pivoted into green and yellow columns."""
    agg_exprs = []
    for service in ("Green", "Yellow"):
        is_service = F.col("service_type") == service
        prefix = service.lower()
        agg_exprs.append(F.count_if(is_service).alias(f"{prefix}_trips"))
        agg_exprs.append(
            total(F.when(is_service, F.col("total_amount"))).alias(f"{prefix}_revenue")
        )
    return (
        drop_null_pickups(facts)
        .groupBy("pickup_locationid", pickup_hour(), "pickup_zone")
        .agg(*agg_exprs)
    )


def compute_daily_trend(facts: DataFrame) -> DataFrame:
    """Compute daily revenue per service and borough, with a 7-day moving average and YTD total."""
    group_cols = ["service_type", "pickup_borough"]
    rolling_window = (
        Window.partitionBy(group_cols)
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-6, 0)
    )
    ytd_window = Window.partitionBy(*group_cols, F.year("pickup_date")).orderBy(
        "pickup_date"
    )
    return (
        drop_null_pickups(facts)
        .groupBy(*group_cols, pickup_date())
        .agg(trip_count(), F.coalesce(total("total_amount"), F.lit(0)).alias("revenue"))
        .withColumn(
            "week_mean", safe_divide(F.sum("revenue").over(rolling_window), F.lit(7))
        )
        .withColumn("year_to_date", F.sum("revenue").over(ytd_window))
    )


def compute_payment_mix(facts: DataFrame) -> DataFrame:
    """Compute each payment type's trip share and tip rate per service, month and borough."""
    market_window = Window.partitionBy("service_type", "pickup_month", "pickup_borough")
    has_tip_data = F.expr("fare_amount > 0 AND tip_amount IS NOT NULL")
    tip_sum, fare_sum = (
        F.sum(F.when(has_tip_data, F.col(name)))
        for name in ("tip_amount", "fare_amount")
    )
    payment_stats = facts.groupBy(
        "service_type", pickup_month(), "pickup_borough", "payment_type_description"
    ).agg(trip_count(), safe_divide(tip_sum, fare_sum).alias("tip_rate"))
    trip_share = safe_divide("trips", F.sum("trips").over(market_window)).alias(
        "trip_share"
    )
    return payment_stats.select(
        *payment_stats.drop("tip_rate").columns, trip_share, "tip_rate"
    )


def compute_service_zone_revenue(
    facts: DataFrame, zone_dimension: DataFrame
) -> DataFrame:
    """Compute each service's monthly trips and revenue by pickup and drop-off service zone."""
    service_zones = zone_dimension.select("locationid", "service_zone")
    return (
        join_dimension_by_role(facts, service_zones, "locationid", ZONE_ROLES)
        .groupBy(
            "service_type",
            pickup_month(),
            "pickup_service_zone",
            "dropoff_service_zone",
        )
        .agg(
            trip_count(),
            _sum_revenue(),
            total("tolls_amount").alias("tolls"),
            mean("fare_amount").alias("avg_fare"),
            mean("trip_distance").alias("avg_distance"),
        )
    )


def build_monthly_route_matrix(facts: DataFrame) -> DataFrame:
    """Build the monthly origin-destination matrix, with revenue, distance and speed."""
    seconds = F.col("seconds")
    miles = F.col("trip_distance")
    is_valid = (miles > 0) & (seconds > 0) & (seconds <= MAX_TRIP_DURATION_SECONDS)
    speed = (
        safe_divide(F.sum(F.when(is_valid, miles)), F.sum(F.when(is_valid, seconds)))
        * HOUR
    )
    return (
        facts.withColumn(
            "seconds", exact_seconds_between("pickup_datetime", "dropoff_datetime")
        )
        .groupBy(pickup_month(), *ROUTE_KEY)
        .agg(
            trip_count(),
            _sum_revenue(),
            mean(miles).alias("avg_distance"),
            speed.alias("mph"),
        )
    )


def _sum_revenue() -> Column:
    return total("total_amount").alias("revenue")
