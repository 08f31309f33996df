"""Entry points for building models from the source tables in ``data_dir``.

Views are registered in the Spark session. Tables are overwritten in ``output_dir``, which defaults
to a new directory in the shared scratch space, then read back and returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.operators.unions import union_by_name
from ridemill.plans import build, restatement, revenue, services
from ridemill.plans.facts import get_taxi_facts
from ridemill.plans.incremental_mart import get_changed_groups, refresh_mart
from ridemill.plans.zone_history import apply_releases
from ridemill.schemas import GREEN, TAXIS, YELLOW, Service
from ridemill.session import run_concurrently
from ridemill.sources.csv_lines import (
    filter_data_lines,
    filter_service_lines,
    parse_trip_lines,
)
from ridemill.sources.journal import collect_source_files
from ridemill.sources.partitions import rebalance_if_needed, unsorted_writes
from ridemill.sources.warehouse import Warehouse, register_view


def stg_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage green trips: one row per business key, with an id, decimal amounts and a payment label."""
    return _build_view(spark, data_dir, "stg_green")


def stg_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage yellow trips: one row per business key, with an id, decimal amounts and a payment label."""
    return _build_view(spark, data_dir, "stg_yellow")


def stg_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage for-hire trips: one row per base and pickup time, with an id and a shared-ride label."""
    return _build_view(spark, data_dir, "stg_fhv")


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone dimension, relabeling outer service zones as green service zones."""
    return _build_view(spark, data_dir, "dim_zones")


def fact_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fact table of green and yellow trips joined to known pickup and dropoff zones."""
    return _build_table(spark, data_dir, output_dir, "fact_trips")


def fact_fhv_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fact table of for-hire trips joined to known pickup and dropoff zones."""
    return _build_table(spark, data_dir, output_dir, "fact_fhv_trips")


def monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the revenue mart: charges, trip counts and averages by pickup zone, month and service."""
    facts = get_taxi_facts(Warehouse(spark, data_dir), revenue.MART_DETAILS)
    target = Warehouse.for_output(spark, output_dir)
    return target.replace("monthly_revenue", revenue.revenue_mart(facts))


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result and severity of each data quality check in a build."""
    return build.check_sources(Warehouse(spark, data_dir))


def dq_report_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the build's data quality checks plus key, zone and code checks on the other five models."""
    return build.check_sources(
        Warehouse(spark, data_dir), build.CHECKS + build.EXTENDED_CHECKS
    )


def daily_model_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and validate all seven models, returning the size and check results of each."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    build.build_and_check(source, target, summarise=True)
    return target.read(build.SUMMARY_TABLE)


def sample_run(
    spark: SparkSession, data_dir: str, sample_rows: int | None = 100
) -> DataFrame:
    """Run a deterministic smoke test on sampled models and return trips from both fact models."""
    fact_names = ["fact_trips", "fact_fhv_trips"]
    models = build.build_models(
        Warehouse(spark, data_dir), select=fact_names, sample_rows=sample_rows
    )
    trips = union_by_name(
        models[name].withColumn("model_name", F.lit(name)) for name in fact_names
    )
    return trips.fillna("FHV", "service_type").select(
        "model_name",
        "service_type",
        "tripid",
        "pickup_datetime",
        "pickup_zone",
        "dropoff_zone",
    )


def whole_unit_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue from amounts rounded to cents and to whole units."""
    source = Warehouse(spark, data_dir)
    return revenue.compute_rounding_effect(
        source.trips(GREEN), source.trips(YELLOW), source.zones()
    )


def revenue_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly trips and revenue by arrival lag, to help decide when to close a month."""
    source = Warehouse(spark, data_dir)
    return revenue.compute_revenue_maturity(
        source.trips(GREEN), source.trips(YELLOW), source.zones()
    )


def monthly_revenue_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored mart with the latest monthly files and return the changed groups.

    Unprocessed earlier files are backfilled first. On the initial run, this is all earlier files.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    raw_trips = {service: source.trips(service) for service in TAXIS}
    zones = source.zones()
    files = collect_source_files(raw_trips)
    latest_month = max((month for _, month in files), default=None)
    refresh_mart(
        target,
        raw_trips,
        [(name, month) for name, month in files if month < latest_month],
        zones,
    )
    return get_changed_groups(target, refresh_mart(target, raw_trips, files, zones))


def corrected_file_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the archived CSV exports as reissued monthly files and return the changed trips.

    Changes are applied to copies of the source tables, created in ``output_dir`` on the first run.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)

    def copy_table(service: Service) -> None:
        if not target.has(service.table):
            trips = rebalance_if_needed(source.trips(service), "file_month")
            target.replace(service.table, trips, ["file_month"], gather=False)

    with unsorted_writes(spark):
        run_concurrently(spark, copy_table, TAXIS)
    lines = filter_data_lines(source.trip_lines())
    exports = {
        service: parse_trip_lines(filter_service_lines(lines, service), service)
        for service in TAXIS
    }
    restatement.restate(
        target, restatement.exports_to_reissues(exports), source.zones()
    )
    return restatement.read_trip_changes(target).drop("run")


def zone_dimension_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the version history of each zone, with the releases each version was valid for."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    return apply_releases(target, source.zones(), source.zone_lines())


def union_all_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all raw green and yellow rows on their common columns, labeled by service."""
    source = Warehouse(spark, data_dir)
    return services.union_taxi_trips(source.trips(GREEN), source.trips(YELLOW))


def union_distinct_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union green and yellow rows, dropping exact duplicates but not rows that only share a key."""
    source = Warehouse(spark, data_dir)
    return services.union_distinct_taxi_rows(source.trips(GREEN), source.trips(YELLOW))


def all_service_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one trip table for all four services, preserving every row and separate fee columns."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    trips = services.build_unified_trips(
        services.union_service_trips(source), source.zones()
    )
    return target.replace("all_service_trips", trips, ["service_type", "file_month"])


def _build_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return register_view(
        name, build.build_models(Warehouse(spark, data_dir), select=[name])[name]
    )


def _build_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    return build.build_models(source, target, select=[name])[name]
