"""Streaming commands. Each processes the available files and stops, unless ``--every`` is set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from ridemill.cli.common import (
    LAKE_HELP,
    RAW_HELP,
    STAGE_HELP,
    WAREHOUSE_HELP,
    Subparsers,
    add_command,
    service_argument_options,
)
from ridemill.schemas import ALL_SERVICES, TAXIS, Service
from ridemill.sources.lake import Lake
from ridemill.sources.stage import Stage
from ridemill.sources.warehouse import Warehouse
from ridemill.streaming import activity, loads, models
from ridemill.streaming.control import await_all

# Maps each table that can be streamed from staged files to the function that starts its stream.
MODEL_STREAMS = {
    "fhv-staging": models.start_fhv_staging,
    "revenue-mart": models.start_revenue_mart,
    "hourly-demand": activity.start_hourly_demand,
    "base-sessions": activity.start_base_sessions,
}


def add_commands(subparsers: Subparsers) -> None:
    """Register this module's subcommands."""
    table_parser = add_command(
        subparsers, stream_table, stage=STAGE_HELP, warehouse=WAREHOUSE_HELP
    )
    table_parser.add_argument(
        "--service", required=True, **service_argument_options(ALL_SERVICES)
    )

    csv_parser = add_command(subparsers, stream_csv, source=RAW_HELP, target=LAKE_HELP)
    csv_parser.add_argument(
        "--services", nargs="+", default=TAXIS, **service_argument_options(TAXIS)
    )

    model_parser = add_command(
        subparsers, stream_model, stage=STAGE_HELP, warehouse=WAREHOUSE_HELP
    )
    model_parser.add_argument("model", choices=MODEL_STREAMS)

    for parser in (table_parser, csv_parser, model_parser):
        parser.add_argument(
            "--every", metavar="INTERVAL", help='keep running, e.g. "5 minutes"'
        )
        parser.add_argument(
            "--max-batch-bytes", type=int, help="take a backlog in several batches"
        )


def stream_table(
    spark: SparkSession,
    stage: str,
    warehouse: str,
    service: Service,
    every: str | None,
    max_batch_bytes: int | None,
) -> None:
    """Append each staged file of a service to its source table exactly once."""
    target_warehouse = Warehouse(spark, warehouse)
    staging_area = Stage(spark, stage, max_batch_bytes)
    await_all(loads.start_table_load(target_warehouse, staging_area, service, every))


def stream_csv(
    spark: SparkSession,
    source: str,
    target: str,
    services: Sequence[Service],
    every: str | None,
    max_batch_bytes: int | None,
) -> None:
    """Append new CSV exports to the lake and quarantine malformed lines."""
    await_all(
        loads.start_csv_ingest(
            Lake(spark, target), source, services, every, max_batch_bytes
        )
    )


def stream_model(
    spark: SparkSession,
    model: str,
    stage: str,
    warehouse: str,
    every: str | None,
    max_batch_bytes: int | None,
) -> None:
    """Incrementally update a derived table as files are staged.

    The revenue mart requires the zone lookup in the warehouse; see load-zones.
    """
    target_warehouse = Warehouse(spark, warehouse)
    staging_area = Stage(spark, stage, max_batch_bytes)
    await_all(MODEL_STREAMS[model](target_warehouse, staging_area, every=every))
