"""Commands that ingest files into the lake, the warehouse or a database."""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from ridemill.cli.common import (
    LAKE_HELP,
    RAW_HELP,
    STAGE_HELP,
    WAREHOUSE_HELP,
    Subparsers,
    add_command,
    add_month_range,
    service_argument_options,
    show,
)
from ridemill.ingest import database_loads, lake_loads, warehouse_loads
from ridemill.quality.inventory import LandingFolder, compare_inventory_schemas
from ridemill.schedule import parse_month, build_schedule
from ridemill.schemas import ALL_SERVICES, KEYED_SERVICES, TAXIS, Service
from ridemill.sources.database import CHUNK_ROWS, CONNECTIONS, Database
from ridemill.sources.lake import Lake
from ridemill.sources.stage import Stage
from ridemill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "RIDEMILL_DATABASE_PASSWORD"


def add_commands(subparsers: Subparsers) -> None:
    """Register this module's subcommands."""
    add_command(
        subparsers, inventory, source="any folder of trip files", target=WAREHOUSE_HELP
    )

    csv_parser = add_command(subparsers, csv_to_lake, source=RAW_HELP, target=LAKE_HELP)
    table_parser = add_command(
        subparsers, table_to_lake, source=WAREHOUSE_HELP, target=LAKE_HELP
    )
    for parser, services in ((csv_parser, TAXIS), (table_parser, ALL_SERVICES)):
        parser.add_argument(
            "--service", required=True, **service_argument_options(services)
        )
        parser.add_argument(
            "--files-per-month", type=int, help="by default, as the size calls for"
        )
        parser.add_argument(
            "--overwrite", action="store_true", help="replace the service's folder"
        )
        parser.add_argument(
            "--plain-folders", action="store_true", help="name them YYYY/MM"
        )

    parser = add_command(subparsers, reload_months, source=RAW_HELP, target=LAKE_HELP)
    parser.add_argument("--service", required=True, **service_argument_options(TAXIS))
    parser.add_argument(
        "--months", required=True, nargs="+", type=parse_month, metavar="YYYY-MM"
    )

    parser = add_command(
        subparsers, compact_lake, source=LAKE_HELP, target="folder of the new lake"
    )
    parser.add_argument(
        "--service", required=True, **service_argument_options(ALL_SERVICES)
    )
    parser.add_argument("--max-file-bytes", type=int, default=lake_loads.MAX_FILE_BYTES)

    parser = add_command(
        subparsers, backfill, stage=STAGE_HELP, warehouse=WAREHOUSE_HELP
    )
    parser.add_argument(
        "--services",
        nargs="+",
        default=KEYED_SERVICES,
        **service_argument_options(ALL_SERVICES),
    )
    add_month_range(parser)

    add_command(
        subparsers, load_zones, source="a CSV file of zones", warehouse=WAREHOUSE_HELP
    )

    database_parser = add_command(
        subparsers, load_database, source="Parquet files of trips"
    )
    database_parser.add_argument("--chunk-rows", type=int, default=CHUNK_ROWS)
    database_parser.add_argument(
        "--zones", nargs="+", default=[], metavar="PATH", help="oldest first"
    )
    database_parser.add_argument("--zone-table", default="zone_lookup")
    for parser in (
        database_parser,
        add_command(subparsers, csv_to_database, source="a CSV file"),
    ):
        parser.add_argument("--url", required=True, help="JDBC URL of the database")
        parser.add_argument(
            "--user", help=f"its password is read from ${PASSWORD_ENV_VAR}"
        )
        parser.add_argument(
            "--table", required=True, help="the table for the source's rows"
        )
        parser.add_argument(
            "--connections", type=int, default=CONNECTIONS, help="parallel writers"
        )


def inventory(spark: SparkSession, source: str, target: str) -> None:
    """Profile downloaded files: row counts, schemas and problems that prevent loading."""
    landing_folder = LandingFolder(spark, source)
    target_warehouse = Warehouse(spark, target)
    inventory_df = target_warehouse.replace(
        "file_inventory", landing_folder.inventory()
    )
    target_warehouse.replace("file_schemas", compare_inventory_schemas(inventory_df))
    target_warehouse.replace("file_types", landing_folder.inferred_types())
    show(inventory_df.drop("column_names", "column_types").orderBy("file_path"))
    show(target_warehouse.replace("file_problems", landing_folder.problems()))


def csv_to_lake(
    spark: SparkSession,
    service: Service,
    source: str,
    target: str,
    files_per_month: int | None,
    overwrite: bool,
    plain_folders: bool,
) -> None:
    """Convert a service's CSV exports to Parquet in the lake."""
    lake = Lake(spark, target, plain_folders)
    lake_df = lake_loads.convert_exports(
        lake, service, source, files_per_month, overwrite
    )
    logger.info("%s holds %d rows", lake.path(service), lake_df.count())


def table_to_lake(
    spark: SparkSession,
    service: Service,
    source: str,
    target: str,
    files_per_month: int | None,
    overwrite: bool,
    plain_folders: bool,
) -> None:
    """Copy a service's source table into the lake, partitioned by file month."""
    trips = Warehouse(spark, source).trips(service)
    lake = Lake(spark, target, plain_folders)
    lake_loads.copy_to_lake(lake, service, trips, files_per_month, overwrite)


def reload_months(
    spark: SparkSession,
    service: Service,
    source: str,
    target: str,
    months: Sequence[date],
) -> None:
    """Overwrite the given month partitions in the lake from their CSV exports."""
    lake_loads.reload_months(Lake(spark, target), service, source, months)


def compact_lake(
    spark: SparkSession, service: Service, source: str, target: str, max_file_bytes: int
) -> None:
    """Compact a service's lake data into large files, partitioned by pickup month."""
    lake_loads.compact_by_pickup_month(
        Lake(spark, source), service, target, max_file_bytes
    )


def backfill(
    spark: SparkSession,
    stage: str,
    warehouse: str,
    services: Sequence[Service],
    first_month: date | None,
    last_month: date | None,
) -> None:
    """Idempotently load the available scheduled files and show each month's load status."""
    target_warehouse = Warehouse(spark, warehouse)
    schedule = build_schedule(services, first_month, last_month)
    warehouse_loads.backfill(target_warehouse, Stage(spark, stage), schedule)
    show(
        warehouse_loads.schedule_status(target_warehouse, schedule).orderBy(
            "service", "file_month"
        )
    )


def load_zones(spark: SparkSession, source: str, warehouse: str) -> None:
    """Load a zone lookup CSV and make it the active version for the models."""
    warehouse_loads.activate_zone_list(Warehouse(spark, warehouse), source)


def load_database(
    spark: SparkSession,
    source: str,
    url: str,
    user: str | None,
    table: str,
    connections: int,
    chunk_rows: int,
    zones: Sequence[str],
    zone_table: str,
) -> None:
    """Load trips into a new database table, then replace the zone table from CSV releases."""
    database = _build_database(spark, url, user, connections)
    database_loads.load_trips(database, table, source, chunk_rows)
    database_loads.replace_zones(database, zone_table, zones)


def csv_to_database(
    spark: SparkSession,
    source: str,
    url: str,
    user: str | None,
    table: str,
    connections: int,
) -> None:
    """Overwrite a database table from a CSV file, inferring the schema."""
    database_loads.replace_from_csv(
        _build_database(spark, url, user, connections), table, source
    )


def _build_database(
    spark: SparkSession, url: str, user: str | None, connections: int
) -> Database:
    credentials = {"user": user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {name: value for name, value in credentials.items() if value}
    return Database(spark, url, properties, connections)
