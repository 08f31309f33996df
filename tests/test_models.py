"""Tests for data model logic on hand-written trips, data quality checks, and build jobs."""

from dataclasses import replace
from decimal import Decimal

import pytest

from ridemill.functions.amounts import WHOLE_UNITS
from ridemill.plans import build, staging
from ridemill.plans.facts import build_taxi_facts_from_raw
from ridemill.plans.flow import run_revenue_pipeline
from ridemill.plans.revenue import MART_DETAILS, revenue_mart
from ridemill.plans.staging import stage_fhv_trips, stage_taxi_trips
from ridemill.quality import checks
from ridemill.schemas import FHV, GREEN, YELLOW
from ridemill.sources.warehouse import Warehouse
from ridemill.storage import list_names
from tests.support.compare import (
    assert_same_frames,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.support.faults import stopped_at
from tests.support.tables import (
    FEBRUARY,
    JANUARY,
    UNKNOWN_ZONE,
    parse_timestamp,
    list_data_files,
    write_staged_file,
    create_df,
    make_trip,
    create_trips_df,
    write_tables,
    create_zones_df,
)


def build_facts_df(spark, green=(), yellow=(), detail_columns=None):
    raw_dfs = create_trips_df(spark, GREEN, green), create_trips_df(
        spark, YELLOW, yellow
    )
    return build_taxi_facts_from_raw(*raw_dfs, create_zones_df(spark), detail_columns)


def test_staging_deduplicates_to_first_sorted_row_per_key(spark):
    trips = [
        make_trip(GREEN, fare_amount=12.0),
        make_trip(GREEN, fare_amount=None),
        make_trip(GREEN, fare_amount=2.675, payment_type=None),
        make_trip(GREEN, pickup=None, fare_amount=5.0),
        make_trip(GREEN, pickup=None, fare_amount=4.0),
        make_trip(GREEN, vendorid=None),
    ]
    staged_df = stage_taxi_trips(create_trips_df(spark, GREEN, trips), GREEN)
    assert collect_sorted_values(
        staged_df, "fare_amount", "payment_type", "payment_type_description"
    ) == [
        (Decimal("2.68"), 0, "EMPTY"),
        (Decimal("4.00"), 1, "Credit card"),
    ]


def test_dispatching_base_key_is_case_and_whitespace_sensitive(spark):
    bases = ["B00001", "B00001", "b00001", "B00001 ", "", None]
    trips_df = create_trips_df(
        spark, FHV, [make_trip(FHV, dispatching_base_num=base) for base in bases]
    )
    staged_df = stage_fhv_trips(trips_df)
    assert collect_sorted_values(staged_df, "dispatching_base_num") == [
        "",
        "B00001",
        "B00001 ",
        "b00001",
    ]


def test_facts_drop_key_when_deduplicated_row_has_unknown_zone(spark):
    trips = [
        make_trip(YELLOW, vendorid=1, passenger_count=1, dolocationid=UNKNOWN_ZONE),
        make_trip(YELLOW, vendorid=1, passenger_count=2),
        make_trip(YELLOW, vendorid=2, pulocationid=None),
        make_trip(YELLOW, vendorid=3, pulocationid=77),
        make_trip(YELLOW, vendorid=4),
    ]
    facts_df = build_facts_df(spark, yellow=trips)
    assert collect_sorted_values(
        facts_df, "vendorid", "pickup_zone", "dropoff_zone"
    ) == [(4, "Harbour", "Hill")]


def test_facts_keep_shared_trip_id_per_service_and_unify_fee_columns(spark):
    facts_df = build_facts_df(
        spark, [make_trip(GREEN, ehail_fee=2.0)], [make_trip(YELLOW, airport_fee=9.0)]
    )
    assert len(set(collect_sorted_values(facts_df, "tripid"))) == 1
    fees = collect_sorted_values(facts_df, "service_type", "ehail_fee", "trip_type")
    assert fees == [("Green", 2, None), ("Yellow", 9, 1)]


def test_column_pruning_does_not_change_revenue_mart(spark, odd_dir):
    source = Warehouse(spark, odd_dir)
    raw_dfs = source.trips(GREEN), source.trips(YELLOW), source.zones()
    pruned_df, full_df = (
        build_taxi_facts_from_raw(*raw_dfs, columns) for columns in (MART_DETAILS, None)
    )
    assert_same_frames(revenue_mart(pruned_df), revenue_mart(full_df))


def test_each_check_type_reports_failure_count_and_status(spark):
    rows = [("a", 1), ("a", 99), ("b", 99), (None, 0), (None, None)]
    models = {
        "child": create_df(spark, "id string, code int", rows),
        "parent": spark.range(1, 3),
    }
    quality_checks = [
        checks.Unique("child", "id", severity="warn"),
        checks.NotNull("child", "id"),
        checks.AcceptedValues("child", "code", (1, 2), severity="warn"),
        checks.Relationship("child", "code", "parent", "id", severity="warn"),
        checks.NotNull("parent", "id"),
    ]
    report_df = checks.run_checks(spark, models, quality_checks)
    assert collect_sorted_values(report_df, "check_name", "failures", "status") == [
        ("accepted_values", 2, "warn"),
        ("not_null", 0, "pass"),
        ("not_null", 2, "error"),
        ("relationships", 3, "warn"),
        ("unique", 1, "warn"),
    ]
    checks.raise_on_error(report_df.filter("severity = 'warn'"))
    with pytest.raises(
        checks.ChecksFailed, match=r"not_null on child\.id \(2 failures\)"
    ):
        checks.raise_on_error(report_df)


def test_fact_key_check_allows_trip_id_across_services_but_rejects_duplicates(spark):
    facts_df = build_facts_df(spark, [make_trip(GREEN)], [make_trip(YELLOW)])
    key_checks = [
        check for check in build.EXTENDED_CHECKS if "service_type" in check.columns
    ]
    for df, expected in (
        (facts_df, (0, "pass")),
        (facts_df.union(facts_df.limit(1)), (1, "error")),
    ):
        report_df = checks.run_checks(spark, {"fact_trips": df}, key_checks)
        assert collect_sorted_values(report_df, "failures", "status") == [expected]


def test_sample_returns_lowest_trip_ids_when_initial_range_is_too_narrow(
    spark, monkeypatch
):
    monkeypatch.setattr(staging, "_AMPLE_BYTES_PER_TRIP", 1e-3)
    trips_df = create_trips_df(
        spark, GREEN, [make_trip(GREEN, vendorid=n % 40) for n in range(80)]
    )
    sample_df = staging.sample_rows_by_trip_id(trips_df, GREEN, 5)
    assert sample_df.count() == 10
    all_ids = collect_sorted_values(stage_taxi_trips(trips_df, GREEN), "tripid")
    assert (
        collect_sorted_values(stage_taxi_trips(sample_df, GREEN), "tripid")
        == all_ids[:5]
    )


@pytest.fixture
def source(spark, tmp_path):
    green = [make_trip(GREEN, vendorid=vendor, total_amount=2.5) for vendor in range(5)]
    return Warehouse(spark, write_tables(tmp_path, green=green, fhv=[make_trip(FHV)]))


def test_selective_build_includes_dependencies_and_is_idempotent(
    spark, source, warehouse
):
    for _ in range(2):
        models = build.build_models(source, warehouse, select=["fact_fhv_trips"])
    assert list(models) == ["stg_fhv", "dim_zones", "fact_fhv_trips"]
    assert list_names(spark, warehouse.root) == ["fact_fhv_trips.parquet"]
    join_sql = "SELECT pickup_zone FROM fact_fhv_trips JOIN stg_fhv USING (tripid)"
    assert collect_sorted_rows(spark.sql(join_sql)) == [("Harbour",)]
    with pytest.raises(ValueError, match="no such model: facts"):
        build.build_models(source, select=["facts"])


def test_tables_can_be_registered_in_a_catalog_database(spark, source, warehouse):
    spark.sql("CREATE DATABASE IF NOT EXISTS marts")
    for _ in range(2):
        build.build_models(
            source, replace(warehouse, database="marts"), ["fact_fhv_trips"]
        )
    assert spark.table("marts.fact_fhv_trips").count() == 1


def test_build_applies_sample_size_and_amount_type_options(source):
    models = build.build_models(source, sample_rows=3, amount_type=WHOLE_UNITS)
    assert collect_sorted_values(
        models["monthly_revenue"], "revenue_monthly_total_amount"
    ) == [3 * 3]
    all_ids = collect_sorted_values(
        build.build_models(source, select=["stg_green"])["stg_green"], "tripid"
    )
    assert collect_sorted_values(models["fact_trips"], "tripid") == all_ids[:3]


def test_model_raises_on_schema_mismatch(source):
    (zones_model,) = (
        model for model in build.get_declared_models() if model.name == "dim_zones"
    )
    mismatched_model = replace(zones_model, define=lambda df: df.drop("borough"))
    with pytest.raises(build.SchemaMismatchError, match="dim_zones"):
        mismatched_model.plan({"zone_lookup": source.zones()})


def test_pipeline_restarts_without_reloading_files(spark, warehouse, stage):
    write_staged_file(stage, YELLOW, JANUARY, [make_trip(YELLOW)])
    write_staged_file(
        stage, YELLOW, FEBRUARY, [make_trip(YELLOW), make_trip(YELLOW, vendorid=2)]
    )
    write_staged_file(
        stage,
        YELLOW,
        JANUARY.replace(year=2030),
        [make_trip(YELLOW, total_amount=-1.0)],
    )
    with stopped_at(build, "build_models"):
        run_revenue_pipeline(warehouse, stage, create_zones_df(spark))
    loaded_files = list_data_files(warehouse.path(YELLOW.table))

    mart_df, report_df = run_revenue_pipeline(warehouse, stage, create_zones_df(spark))

    assert list_data_files(warehouse.path(YELLOW.table)) == loaded_files
    monthly_totals = collect_sorted_values(
        mart_df, "revenue_month", "total_monthly_trips", "revenue_monthly_total_amount"
    )
    assert monthly_totals == [(parse_timestamp("2019-01-01"), 2, 20)]
    assert collect_sorted_values(report_df, "status") == ["pass"] * 6
