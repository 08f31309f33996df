"""Union raw trips from multiple services into a single DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.amounts import to_amount
from ridemill.operators.unions import (
    common_columns,
    union_by_name,
    union_by_position,
    union_common,
)
from ridemill.plans.staging import STREET_HAIL
from ridemill.plans.zones import with_boroughs
from ridemill.schemas import ALL_SERVICES, GREEN, YELLOW, Service
from ridemill.sources.warehouse import Warehouse

# Maps high-volume for-hire (HVFHV) columns to their taxi equivalents.
_TAXI_COLUMN_MAPPING = {
    "trip_miles": "trip_distance",
    "base_passenger_fare": "fare_amount",
    "tips": "tip_amount",
}


def standardize_trips(
    trips: DataFrame, service: Service, service_type: str | None = None
) -> DataFrame:
    """Standardize timestamp column names and add ``service_type`` (default: the service name)."""
    timestamp_renames = {
        service.pickup: "pickup_datetime",
        service.dropoff: "dropoff_datetime",
    }
    return trips.withColumnsRenamed(timestamp_renames).withColumn(
        "service_type", F.lit(service_type or service.name)
    )


def union_service_trips(
    source: Warehouse, services: Sequence[Service] = ALL_SERVICES
) -> DataFrame:
    """Union the services' raw trips under common column names, adding ``provider`` as a string.

    Missing columns are filled with nulls. Column pruning still applies to each scan.
    """
    return union_by_name(
        standardize_trips(source.trips(service), service)
        .withColumnsRenamed(_TAXI_COLUMN_MAPPING)
        .withColumn("provider", F.col(service.provider).cast("string"))
        for service in services
    )


def union_taxi_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Union all green and yellow rows on their common trip columns, in yellow's column order."""
    return union_common(
        [standardize_trips(yellow, YELLOW), standardize_trips(green, GREEN)]
    ).drop("file_month")


def union_distinct_taxi_rows(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Union green and yellow rows, dropping exact duplicates regardless of source file.

    Unlike staging, this keeps different rides that share a business key.
    """
    green = standardize_trips(green, GREEN, GREEN.label).drop("file_month")
    yellow = standardize_trips(yellow, YELLOW, YELLOW.label).drop("file_month")
    shared_columns = [
        name for name in common_columns([yellow, green]) if name != "service_type"
    ]
    return union_by_position(
        [
            green.select(*shared_columns, "ehail_fee", "trip_type", "service_type"),
            yellow.select(
                *shared_columns, "airport_fee", F.lit(STREET_HAIL), "service_type"
            ),
        ],
        distinct=True,
    )


def build_unified_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the unioned trips with decimal amounts and boroughs, keeping unmatched zone ids."""
    return with_boroughs(trips, zones).select(
        "service_type",
        "provider",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "pickup_borough",
        "dropoff_borough",
        to_amount("trip_distance").alias("miles"),
        to_amount("fare_amount").alias("fare"),
        to_amount("tip_amount").alias("tip"),
        to_amount("ehail_fee").alias("ehail_fee"),
        to_amount("airport_fee").alias("airport_fee"),
        "file_month",
    )
