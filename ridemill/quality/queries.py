"""Data-quality reports over the source tables in ``data_dir``.

Jobs that also write tables use ``output_dir``, which defaults to the shared scratch space.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ridemill.functions.codes import PAYMENT_TYPES
from ridemill.operators.unions import union_by_name
from ridemill.plans.services import union_service_trips, standardize_trips
from ridemill.quality import (
    conformance,
    csv_audit,
    deliveries,
    inference,
    profiles,
    reconciliation,
    validation,
)
from ridemill.schedule import LOAD_SCHEDULE, Schedule
from ridemill.schemas import (
    ALL_SERVICES,
    DELIVERY_SCHEMA,
    KEYED_SERVICES,
    TAXIS,
    Service,
)
from ridemill.session import run_concurrently
from ridemill.sources.csv_lines import (
    filter_data_lines,
    filter_service_lines,
    parse_trip_lines,
)
from ridemill.sources.lake import Lake, partition_date
from ridemill.sources.warehouse import Warehouse


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per raw column and monthly file to detect columns missing from a delivery."""
    source = Warehouse(spark, data_dir)
    return union_by_name(
        profiles.count_nulls(source.trips(service), service) for service in ALL_SERVICES
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's cardinality, skew and range to help choose types and keys."""
    source = Warehouse(spark, data_dir)
    return union_by_name(
        profiles.profile_columns(source.trips(service), service)
        for service in ALL_SERVICES
    )


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate business keys.

    Exact duplicates are distinguished from conflicting rows that staging would discard.
    """
    source = Warehouse(spark, data_dir)
    return union_by_name(
        profiles.find_duplicate_keys(source.trips(service), service)
        for service in KEYED_SERVICES
    )


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone ids in raw trips that are missing from the zone lookup."""
    source = Warehouse(spark, data_dir)
    return profiles.find_orphan_zone_ids(union_service_trips(source), source.zones())


def dq_accepted_values(
    spark: SparkSession, data_dir: str, accepted: Collection[int] = tuple(PAYMENT_TYPES)
) -> DataFrame:
    """Count payment codes outside the accepted list, per monthly file."""
    taxi_trips = union_service_trips(Warehouse(spark, data_dir), TAXIS)
    return profiles.count_unaccepted_values(taxi_trips, "payment_type", accepted)


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from pickup to file month to detect late-arriving trips and clock errors."""
    return profiles.compute_reporting_lags(
        union_service_trips(Warehouse(spark, data_dir))
    )


def fare_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals that differ from the sum of their charges, per vendor and monthly file."""
    return profiles.compute_total_discrepancies(
        union_service_trips(Warehouse(spark, data_dir), TAXIS)
    )


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered file's schema with the declared schema of its table."""
    declared_schemas = {service.name: service.schema for service in KEYED_SERVICES}
    return conformance.compare_schemas(
        Warehouse(spark, data_dir).deliveries(), declared_schemas
    )


def delivery_timeliness(
    spark: SparkSession, data_dir: str, schedule: Schedule = LOAD_SCHEDULE
) -> DataFrame:
    """Classify each monthly file as on time, late, missing or unscheduled, and count its rows."""
    source = Warehouse(spark, data_dir)
    trips = union_service_trips(source, list(schedule))
    return deliveries.check_timeliness(source.deliveries(), trips, schedule)


def file_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per monthly file and day, flagging low-volume days to catch incomplete files."""
    source = Warehouse(spark, data_dir)
    delivery_log = source.read_or_empty("staged_files", DELIVERY_SCHEMA)
    return deliveries.compute_daily_coverage(union_service_trips(source), delivery_log)


def file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between consecutive monthly files to catch unit changes and clock shifts."""
    return deliveries.compute_distribution_drift(
        union_service_trips(Warehouse(spark, data_dir))
    )


def trip_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw taxi trips into valid and quarantined rows, and return the latter with reasons."""
    source = Warehouse(spark, data_dir)
    taxi_trips = union_service_trips(source, TAXIS).drop("provider")
    output = Warehouse.for_output(spark, output_dir)
    _, quarantined = validation.validate_and_publish_trips(
        taxi_trips, source.zones(), output
    )
    return quarantined.select(
        "service_type",
        "file_month",
        "vendorid",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "payment_type",
        "total_amount",
        "reasons",
    )


def row_loss_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly file's rows dropped between the source and fact tables, by reason."""
    source = Warehouse(spark, data_dir)
    zones = source.zones()
    return union_by_name(
        reconciliation.reconcile_row_counts(source.trips(service), service, zones)
        for service in KEYED_SERVICES
    )


def discarded_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the revenue of taxi rows discarded by deduplication, per pickup month and cause."""
    source = Warehouse(spark, data_dir)

    def compute_discarded_amounts(service: Service) -> DataFrame:
        return reconciliation.discarded_amounts(source.trips(service), service)

    return union_by_name(run_concurrently(spark, compute_discarded_amounts, TAXIS))


def lake_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trips in the CSV exports with the Parquet deliveries by business key."""
    source = Warehouse(spark, data_dir)
    lines = filter_data_lines(source.trip_lines())
    csv_trips = union_by_name(
        standardize_trips(
            parse_trip_lines(filter_service_lines(lines, service), service), service
        )
        for service in TAXIS
    )
    lake_trips = csv_trips.select("*", partition_date())
    return reconciliation.compare_by_key(lake_trips, union_service_trips(source, TAXIS))


def zone_release_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the latest zone release would change and how many trips it would restate."""
    source = Warehouse(spark, data_dir)
    latest_zones = reconciliation.get_latest_zone_snapshot(source.zone_lines())
    changes = reconciliation.diff_zones(source.zones(), latest_zones)
    return reconciliation.with_affected_trips(changes, union_service_trips(source))


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid CSV lines into a lake and return quarantined lines with location and reason."""
    lines = filter_data_lines(Warehouse(spark, data_dir).trip_lines())
    lake = Lake.for_output(spark, output_dir)

    def load_service(service: Service) -> None:
        lake.claim(service, "archive-load")
        csv_audit.load_checked_lines(
            filter_service_lines(lines, service), service, lake
        )

    run_concurrently(spark, load_service, TAXIS)
    return csv_audit.read_quarantined_lines(lake, TAXIS)


def tolerant_code_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of a tolerant cast for each raw passenger count and payment code."""
    lines = filter_data_lines(Warehouse(spark, data_dir).trip_lines())
    code_cols = ["passenger_count", "payment_type"]
    return union_by_name(
        csv_audit.profile_raw_codes(
            filter_service_lines(lines, service), service, code_cols
        )
        for service in TAXIS
    )


def infer_schema_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the column types inferred from each CSV file's first ten rows and from all rows."""
    return inference.infer_types(Warehouse(spark, data_dir).trip_lines())
