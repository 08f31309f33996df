"""Commands that build, update and validate the warehouse models."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import DecimalType

from ridemill.cli.common import (
    RAW_HELP,
    STAGE_HELP,
    WAREHOUSE_HELP,
    Subparsers,
    add_command,
    add_month_range,
    show_and_enforce_report,
    show,
)
from ridemill.functions.amounts import CENTS
from ridemill.plans import queries, restatement
from ridemill.plans.build import (
    SOURCE_SCHEMAS,
    SUMMARY_TABLE,
    build_and_check,
    get_declared_models,
)
from ridemill.plans.catalog_build import (
    build_in_catalog,
    check_catalog,
    find_stale_tables,
)
from ridemill.plans.flow import run_revenue_pipeline
from ridemill.plans.incremental_facts import merge_deliveries
from ridemill.schedule import build_schedule
from ridemill.schemas import TAXIS
from ridemill.sources.catalog import Catalog
from ridemill.sources.csv_files import read_export_lines, read_zone_list
from ridemill.sources.csv_lines import parse_lines
from ridemill.sources.stage import Stage
from ridemill.sources.warehouse import Warehouse
from ridemill.storage import temporary_table

SOURCE_HELP = "folder of the source tables and the zone list"
TARGET_HELP = "folder of the built tables"


def add_commands(subparsers: Subparsers) -> None:
    """Register this module's subcommands."""
    parser = add_command(subparsers, build, source=SOURCE_HELP, target=TARGET_HELP)
    model_names = [model.name for model in get_declared_models()]
    parser.add_argument(
        "--select", nargs="+", choices=model_names, help="also builds what they read"
    )
    parser.add_argument(
        "--sample-rows", type=int, help="cut staging and fact models to this size"
    )
    parser.add_argument(
        "--precision", type=int, default=CENTS.precision, help="digits of amounts"
    )
    parser.add_argument(
        "--scale", type=int, default=CENTS.scale, help="decimals of amounts"
    )
    parser.add_argument(
        "--database", help="also register the tables in this catalog database"
    )
    parser.add_argument(
        "--no-summary", action="store_true", help="skip counting the views' rows"
    )

    parser = add_command(subparsers, build_catalog)
    parser.add_argument(
        "--source-database", required=True, help="holds the source tables"
    )
    parser.add_argument(
        "--target-database", required=True, help="gets the views and tables"
    )
    parser.add_argument(
        "--source-tables",
        nargs="+",
        default=[],
        type=_parse_table_mapping,
        metavar="SOURCE=TABLE",
        help=f"other names for {', '.join(SOURCE_SCHEMAS)}",
    )
    parser.add_argument(
        "--dry-run", action="store_true", help="only name the stale tables"
    )

    parser = add_command(subparsers, check, source=SOURCE_HELP)
    parser.add_argument(
        "--all-models", action="store_true", help="more checks than a build runs"
    )

    parser = add_command(
        subparsers,
        flow,
        stage=STAGE_HELP,
        zones="a CSV file of zones",
        warehouse=WAREHOUSE_HELP,
    )
    add_month_range(parser)

    add_command(
        subparsers,
        merge_facts,
        stage=STAGE_HELP,
        source="folder of the delivery log and the zone list",
        target=TARGET_HELP,
    )
    add_command(subparsers, refresh_mart, source=SOURCE_HELP, target=TARGET_HELP)
    add_command(subparsers, restate, source=RAW_HELP, warehouse=WAREHOUSE_HELP)


def build(
    spark: SparkSession,
    source: str,
    target: str,
    select: Sequence[str] | None,
    sample_rows: int | None,
    precision: int,
    scale: int,
    database: str | None,
    no_summary: bool,
) -> None:
    """Build the models in dependency order and run their data quality checks."""
    source_warehouse = Warehouse(spark, source)
    target_warehouse = Warehouse(spark, target, database)
    amount_type = DecimalType(precision, scale)
    report = build_and_check(
        source_warehouse,
        target_warehouse,
        select,
        sample_rows,
        amount_type,
        not no_summary,
    )
    if not no_summary:
        show(target_warehouse.read(SUMMARY_TABLE))
    show_and_enforce_report(report)


def build_catalog(
    spark: SparkSession,
    source_database: str,
    target_database: str,
    source_tables: Sequence[tuple[str, str]],
    dry_run: bool,
) -> None:
    """Create the views in a catalog database, rebuild stale tables and run data quality checks."""
    source = Catalog(spark, source_database, dict(source_tables))
    target = Catalog(spark, target_database)
    if dry_run:
        print("stale:", *find_stale_tables(source, target))
        return
    print("rebuilt:", *build_in_catalog(source, target))
    with temporary_table(check_catalog(target), "check-report") as report:
        show_and_enforce_report(report)


def check(spark: SparkSession, source: str, all_models: bool) -> None:
    """Run data quality checks on models built from the source tables, without publishing them."""
    report_fn = queries.dq_report_all_models if all_models else queries.dq_report
    with temporary_table(report_fn(spark, source), "check-report") as report:
        show_and_enforce_report(report)


def flow(
    spark: SparkSession,
    stage: str,
    zones: str,
    warehouse: str,
    first_month: date | None,
    last_month: date | None,
) -> None:
    """Run the end-to-end pipeline from staged taxi files to the validated revenue mart."""
    _, report = run_revenue_pipeline(
        Warehouse(spark, warehouse),
        Stage(spark, stage),
        read_zone_list(spark, zones),
        build_schedule(TAXIS, first_month, last_month),
    )
    show_and_enforce_report(report)


def merge_facts(spark: SparkSession, stage: str, source: str, target: str) -> None:
    """Merge newly delivered taxi files into the stored fact table.

    If the source directory has no delivery log, all staged files are treated as delivered.
    """
    source_warehouse = Warehouse(spark, source)
    staging_area = Stage(spark, stage)
    deliveries = (
        source_warehouse.deliveries()
        if source_warehouse.has("staged_files")
        else staging_area.deliveries(TAXIS)
    )
    merge_deliveries(
        Warehouse(spark, target), staging_area, deliveries, source_warehouse.zones()
    )


def refresh_mart(spark: SparkSession, source: str, target: str) -> None:
    """Refresh the revenue mart incrementally from new monthly files and show the latest changes."""
    show(queries.monthly_revenue_incremental_refresh(spark, source, target))


def restate(spark: SparkSession, source: str, warehouse: str) -> None:
    """Replace monthly files with their reissued CSV exports and restate the trip facts."""
    target_warehouse = Warehouse(spark, warehouse)
    exports = {
        service: parse_lines(
            read_export_lines(spark, source, service), service.csv_schema
        )
        for service in TAXIS
    }
    restatement.restate(
        target_warehouse,
        restatement.exports_to_reissues(exports),
        target_warehouse.zones(),
    )
    show(
        restatement.read_reissue_log(target_warehouse).orderBy(
            "run", "service", "file_month", ascending=False
        )
    )


def _parse_table_mapping(setting: str) -> tuple[str, str]:
    source, _, table = setting.partition("=")
    if source not in SOURCE_SCHEMAS or not table:
        raise argparse.ArgumentTypeError(
            f"write SOURCE=TABLE with one of {', '.join(SOURCE_SCHEMAS)}"
        )
    return source, table
