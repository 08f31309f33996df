"""Lake and database jobs over the source tables in ``data_dir``.

Output is written to ``output_dir``, which defaults to a new directory in the shared scratch space.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridemill.ingest import lake_views
from ridemill.ingest.lake_loads import copy_to_lake
from ridemill.schedule import month_range
from ridemill.schemas import HVFHV, TAXIS, YELLOW
from ridemill.session import run_concurrently
from ridemill.sources.lake import Lake
from ridemill.sources.warehouse import Warehouse
from ridemill.storage import list_names, materialize


def hvfhv_to_lake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_month: int = 24,
    overwrite: bool = False,
) -> DataFrame:
    """Write app rides to a lake in evenly sized files, then derive their dates and base IDs."""
    lake = Lake.for_output(spark, output_dir)
    copy_to_lake(
        lake, HVFHV, Warehouse(spark, data_dir).trips(HVFHV), files_per_month, overwrite
    )
    has_files = bool(list_names(spark, lake.path(HVFHV)))
    return lake_views.select_app_ride_details(
        lake.read(HVFHV, None if has_files else HVFHV.schema)
    )


def lake_count_by_service(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy both taxi tables to a lake and count trips per service using SQL."""
    query = f"SELECT service_type, count(*) AS total FROM {lake_views.TAXI_VIEW} GROUP BY ALL"
    return lake_views.query_taxi_lake(_taxi_lake(spark, data_dir, output_dir), query)


def lake_month_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = date(2020, 10, 1),
    stop: date = date(2021, 3, 1),
) -> DataFrame:
    """Copy both taxi tables to a lake and return monthly totals from ``start`` until ``stop``."""
    lake = _taxi_lake(spark, data_dir, output_dir)
    return lake_views.month_totals(lake, TAXIS, month_range(start, stop))


def _taxi_lake(spark: SparkSession, data_dir: str, output_dir: str | None) -> Lake:
    source = Warehouse(spark, data_dir)
    lake = replace(Lake.for_output(spark, output_dir), plain_folders=True)
    run_concurrently(
        spark, lambda service: copy_to_lake(lake, service, source.trips(service)), TAXIS
    )
    return lake
