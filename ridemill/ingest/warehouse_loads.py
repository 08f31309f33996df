"""Load staged files and the zone list into the warehouse's source tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.operators.unions import union_by_position
from ridemill.schedule import LOAD_SCHEDULE, Schedule, list_scheduled_files
from ridemill.schemas import TEXT, Service, build_schema
from ridemill.session import run_concurrently, create_local_df
from ridemill.sources.csv_files import read_zone_list, read_zone_releases
from ridemill.sources.journal import FILE_SCHEMA, MonthlyFile
from ridemill.sources.partitions import overwrite_partitions
from ridemill.sources.stage import Stage
from ridemill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Name of the load history ledger shared by the source tables.
LOAD_HISTORY = "loaded"


def copy_into(
    warehouse: Warehouse, stage: Stage, service: Service, months: Sequence[date]
) -> DataFrame:
    """Load monthly files into the service's table, matching columns by name, and return the table.

    The load is idempotent: each file overwrites its own partition, so a reload cannot duplicate
    rows. The files are already split by month, so no shuffle is needed.
    """
    warehouse.claim(service.table, "batch-load")
    overwrite_partitions(
        stage.read(service, months), warehouse.path(service.table), "file_month"
    )
    return warehouse.trips(service)


def backfill(
    warehouse: Warehouse, stage: Stage, schedule: Schedule = LOAD_SCHEDULE
) -> None:
    """Load every scheduled file that is staged and not yet in the load history.

    Each service's pending months are loaded in one job. The history is updated only after the
    data is written, so if a run fails between the two steps, the next run reloads those months.
    """
    history = warehouse.ledger(LOAD_HISTORY)
    loaded_files = history.files()

    def load_pending(service: Service) -> list[MonthlyFile]:
        due_months = [
            month
            for month in schedule[service]
            if (service.name, month) not in loaded_files
        ]
        staged_files = stage.files(service)
        pending_months = [month for month in due_months if month in staged_files]
        missing_months = ", ".join(
            f"{month:%Y-%m}" for month in due_months if month not in staged_files
        )
        if missing_months:
            logger.info("no %s file yet for %s", service.name, missing_months)
        logger.info("loading %d %s files", len(pending_months), service.name)
        if pending_months or not warehouse.has(service.table):
            copy_into(warehouse, stage, service, pending_months)
        return [(service.name, month) for month in pending_months]

    files_by_service = run_concurrently(warehouse.spark, load_pending, schedule)
    history.add([file for files in files_by_service for file in files])


def schedule_status(
    warehouse: Warehouse, schedule: Schedule = LOAD_SCHEDULE
) -> DataFrame:
    """Report each scheduled file as ``loaded`` or ``missing``, with row count and pickup range."""
    loaded_files = warehouse.ledger(LOAD_HISTORY).files()
    statuses = create_local_df(
        warehouse.spark,
        [
            (*file, "loaded" if file in loaded_files else "missing")
            for file in list_scheduled_files(schedule)
        ],
        build_schema(*FILE_SCHEMA, status=TEXT),
    )
    pickups = union_by_position(
        warehouse.read_or_empty(service.table, service.table_schema)
        .select(F.lit(service.name), "file_month", service.pickup)
        .toDF(*FILE_SCHEMA.names, "pickup")
        for service in schedule
    )
    partition_stats = pickups.groupBy(FILE_SCHEMA.names).agg(
        F.count("*").alias("row_count"),
        F.min("pickup").alias("first_pickup"),
        F.max("pickup").alias("last_pickup"),
    )
    return statuses.join(partition_stats, FILE_SCHEMA.names, "left").fillna(
        0, "row_count"
    )


def load_zone_releases(warehouse: Warehouse, source_dir: str) -> DataFrame:
    """Overwrite the ``zone_releases`` table with all zone list releases in ``source_dir``."""
    return warehouse.replace(
        "zone_releases", read_zone_releases(warehouse.spark, source_dir)
    )


def activate_zone_list(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the ``zone_lookup`` table used by the models with the given CSV release."""
    return warehouse.replace("zone_lookup", read_zone_list(warehouse.spark, path))
