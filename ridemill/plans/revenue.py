"""Build the revenue mart and measure the effects of rounding and late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ridemill.functions.amounts import (
    CENTS,
    WHOLE_UNITS,
    mean,
    safe_divide,
    to_amount,
    total,
)
from ridemill.functions.clock import month_index, truncate_to_month
from ridemill.operators.unions import union_by_name
from ridemill.plans.layouts import REVENUE_SUMS
from ridemill.plans.services import standardize_trips
from ridemill.plans.staging import distinct_trips
from ridemill.plans.zones import RAW_ZONE_ROLES, filter_known_zones, with_boroughs
from ridemill.schemas import GREEN, YELLOW

MART_KEY = ("revenue_zone", "revenue_month", "service_type")
# Fact columns the mart requires in addition to the service, pickup time and zones.
MART_DETAILS = (*REVENUE_SUMS, "passenger_count", "trip_distance")


def revenue_mart(facts: DataFrame) -> DataFrame:
    """Aggregate charges, trip counts and averages by pickup zone name, pickup month and service.

    Zones with the same name are grouped together. A null name or month forms its own group.
    """
    scale = facts.schema["total_amount"].dataType.scale
    return facts.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        truncate_to_month("pickup_datetime")
        .cast("timestamp_ntz")
        .alias("revenue_month"),
        "service_type",
    ).agg(
        *(total(charge, scale).alias(name) for charge, name in REVENUE_SUMS.items()),
        F.count("*").alias("total_monthly_trips"),
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        mean("trip_distance").alias("avg_monthly_trip_distance"),
    )


def compute_rounding_effect(
    green: DataFrame,
    yellow: DataFrame,
    zones: DataFrame,
    fine_type: DecimalType = CENTS,
    coarse_type: DecimalType = WHOLE_UNITS,
) -> DataFrame:
    """Compare the monthly revenue of fact trips with amounts rounded to two decimal scales.

    Both are rounded from the raw value to avoid double rounding: rounding to cents first would
    turn 2.499 into 3.
    """

    def sum_fine(charge: str) -> Column:
        return total(to_amount(charge, fine_type), fine_type.scale)

    def sum_coarse(charge: str) -> Column:
        is_valid = to_amount(charge, fine_type).isNotNull()
        return total(
            F.when(is_valid, to_amount(charge, coarse_type)), coarse_type.scale
        )

    # Reserve one digit of precision so Spark does not reduce the scale of the subtraction result.
    operand_type = DecimalType(37, fine_type.scale)
    difference = F.col("total_whole").cast(operand_type) - F.col("total_cents").cast(
        operand_type
    )
    return (
        _get_fact_source_rows(green, yellow, zones, "fare_amount", "total_amount")
        .groupBy(
            "service_type", truncate_to_month("pickup_datetime").alias("pickup_month")
        )
        .agg(
            F.count("*").alias("trips"),
            sum_fine("fare_amount").alias("fare_cents"),
            sum_coarse("fare_amount").alias("fare_whole"),
            sum_fine("total_amount").alias("total_cents"),
            sum_coarse("total_amount").alias("total_whole"),
        )
        .withColumn("total_difference", difference)
    )


def compute_revenue_maturity(
    green: DataFrame, yellow: DataFrame, zones: DataFrame
) -> DataFrame:
    """Aggregate each pickup month's fact trips and revenue by the source file's ``lag_months``.

    ``share_so_far`` is the cumulative share of the month's trips received by that lag, which shows
    how long to wait before closing a month. A restated trip is attributed to the file containing
    the row retained by deduplication.
    """
    lag = month_index("file_month") - month_index("pickup_datetime")
    month_window = Window.partitionBy("service_type", "pickup_month")
    cumulative_trips, total_trips = (
        F.sum("trips").over(w)
        for w in (month_window.orderBy("lag_months"), month_window)
    )
    return (
        _get_fact_source_rows(green, yellow, zones, "total_amount", "file_month")
        .filter("pickup_datetime IS NOT NULL")
        .withColumns(
            {"pickup_month": truncate_to_month("pickup_datetime"), "lag_months": lag}
        )
        .groupBy("service_type", "pickup_month", "lag_months")
        .agg(
            F.count("*").alias("trips"),
            total(to_amount("total_amount")).alias("revenue"),
        )
        .withColumn("share_so_far", safe_divide(cumulative_trips, total_trips))
    )


def _get_fact_source_rows(
    green: DataFrame, yellow: DataFrame, zones: DataFrame, *columns: str
) -> DataFrame:
    """Return the source row for each fact trip, with the requested columns unrounded."""
    deduped = union_by_name(
        standardize_trips(
            distinct_trips(raw, service, [*RAW_ZONE_ROLES.values(), *columns]),
            service,
            service.label,
        )
        for service, raw in ((GREEN, green), (YELLOW, yellow))
    )
    return with_boroughs(deduped, filter_known_zones(zones), "inner")
