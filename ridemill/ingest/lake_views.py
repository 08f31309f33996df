"""Queries and summaries over the data lake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.functions.amounts import to_amount, total
from ridemill.functions.clock import day_of
from ridemill.functions.codes import short_base_id
from ridemill.operators.unions import union_by_name
from ridemill.plans.services import standardize_trips, union_taxi_trips
from ridemill.schemas import DATE, GREEN, TEXT, YELLOW, Service, build_schema
from ridemill.session import create_local_df
from ridemill.sources.lake import Lake, partition_date
from ridemill.sources.warehouse import register_view

TAXI_VIEW = "trips_data"


def query_taxi_lake(lake: Lake, query: str) -> DataFrame:
    """Register the lake's green and yellow trips as the ``trips_data`` view and run a SQL query."""
    register_view(TAXI_VIEW, union_taxi_trips(lake.trips(GREEN), lake.trips(YELLOW)))
    return lake.spark.sql(query)


def month_totals(
    lake: Lake, services: Sequence[Service], months: Sequence[date]
) -> DataFrame:
    """Return the row count and total amount per service and month, including empty months."""
    trips = union_by_name(
        standardize_trips(lake.read_months(service, months), service)
        for service in services
    )
    totals = trips.groupBy("service_type", partition_date()).agg(
        _row_count(), _total_amount()
    )
    calendar = create_local_df(
        lake.spark,
        [(service.name, month) for service in services for month in months],
        build_schema(service_type=TEXT, file_month=DATE),
    )
    return calendar.join(totals, calendar.columns, "left").fillna(0, "row_count")


def summarize_month_sources(lake: Lake, service: Service) -> DataFrame:
    """Return a service's row count and total amount by month and source format (CSV or Parquet)."""
    trips = lake.read(service, build_schema(*service.schema, loaded_from=TEXT))
    source_format = F.coalesce("loaded_from", F.lit("parquet")).alias("loaded_from")
    return trips.groupBy(partition_date(), source_format).agg(
        _row_count(), _total_amount()
    )


def pickup_month_totals(compacted_trips: Mapping[Service, DataFrame]) -> DataFrame:
    """Return the row count, source month count and total amount per compacted partition."""
    all_trips = union_by_name(
        standardize_trips(trips, service) for service, trips in compacted_trips.items()
    )
    return all_trips.groupBy("service_type", "pickup_month").agg(
        _row_count(),
        F.count_distinct("file_month").alias("source_months"),
        _total_amount(),
    )


def select_app_ride_details(app_rides: DataFrame) -> DataFrame:
    """Select the dates, zones, operator and short base ID of each app ride."""
    return app_rides.select(
        day_of("pickup_datetime").alias("pickup_date"),
        day_of("dropoff_datetime").alias("dropoff_date"),
        "pulocationid",
        "dolocationid",
        "hvfhs_license_num",
        short_base_id("dispatching_base_num").alias("base_id"),
    )


def _row_count() -> Column:
    return F.count("*").alias("row_count")


def _total_amount() -> Column:
    return total(to_amount("total_amount")).alias("total_amount")
