"""Warehouse maintenance commands."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ridemill.cli.common import WAREHOUSE_HELP, Subparsers, add_command
from ridemill.plans.changes import MONTH_COLUMN
from ridemill.plans.incremental_facts import FACTS_TABLE
from ridemill.plans.incremental_mart import MART_TABLE
from ridemill.sources.warehouse import Warehouse
from ridemill.streaming.activity import BASE_SESSIONS_TABLE, HOURLY_DEMAND_TABLE
from ridemill.streaming.models import TAXI_ROWS_TABLE

# Each journal's partition column, then any sort column its job uses for data skipping.
JOURNAL_LAYOUTS = {
    FACTS_TABLE: (MONTH_COLUMN, "pickup_datetime"),
    TAXI_ROWS_TABLE: (MONTH_COLUMN, "pickup_datetime"),
    MART_TABLE: (MONTH_COLUMN,),
    HOURLY_DEMAND_TABLE: (MONTH_COLUMN,),
    BASE_SESSIONS_TABLE: ("end_month", "session_end"),
}


def add_commands(subparsers: Subparsers) -> None:
    """Register this module's subcommands."""
    add_command(subparsers, compact_journals, warehouse=WAREHOUSE_HELP)


def compact_journals(spark: SparkSession, warehouse: str) -> None:
    """Compact each incremental table's batches by month and list the obsolete directories."""
    target_warehouse = Warehouse(spark, warehouse)
    for name, (partition_by, *sort_by) in JOURNAL_LAYOUTS.items():
        for obsolete_dir in target_warehouse.journal(name, partition_by).compact(
            *sort_by
        ):
            print(obsolete_dir)
