"""Tests that incremental tables match a full rebuild without rewriting unchanged partitions."""

from datetime import date

import pytest

from ridemill.plans import changes, incremental_facts, incremental_mart, queries
from ridemill.plans.facts import compute_current_taxi_facts
from ridemill.plans.revenue import revenue_mart
from ridemill.schemas import GREEN, TAXIS, YELLOW
from ridemill.sources.journal import ProcessedFileLog, collect_source_files
from ridemill.sources.warehouse import Warehouse
from ridemill.storage import TableOwnershipError
from tests.support.compare import (
    assert_same_frames,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.support.faults import stopped_at
from tests.support.tables import (
    FEBRUARY,
    JANUARY,
    MARCH,
    UNKNOWN_ZONE,
    parse_timestamp,
    list_data_files,
    write_staged_file,
    create_df,
    make_trip,
    write_tables,
    create_zones_df,
)
from tests.support.writes import shuffles_of_writes

# Among rows with the same key, deduplication keeps the one with the lowest passenger count.
FIRST_FILE_TRIPS = [
    make_trip(YELLOW, "2018-09-01", passenger_count=5),
    make_trip(YELLOW, "2018-10-01", passenger_count=5),
    make_trip(YELLOW, "2018-10-08", pulocationid=2),
    make_trip(YELLOW, "2018-11-01", passenger_count=5),
    make_trip(YELLOW, "2018-12-01", passenger_count=5, pulocationid=UNKNOWN_ZONE),
    make_trip(YELLOW, "2019-01-01", passenger_count=5),
    make_trip(YELLOW, None, passenger_count=5),
]
SECOND_FILE_TRIPS = [
    record | {"file_month": FEBRUARY}
    for record in (
        make_trip(YELLOW, "2018-09-01", passenger_count=5),
        make_trip(YELLOW, "2018-10-01", passenger_count=1, pulocationid=3),
        make_trip(YELLOW, "2018-11-01", passenger_count=1, pulocationid=UNKNOWN_ZONE),
        make_trip(YELLOW, "2018-12-01", passenger_count=9),
        make_trip(YELLOW, "2019-01-02"),
        make_trip(YELLOW, None, passenger_count=1, total_amount=None),
    )
]
UNCHANGED_PARTITION = "pickup_month=2018-09-01"


@pytest.fixture
def source(spark, tmp_path):
    return Warehouse(
        spark,
        write_tables(tmp_path / "source", yellow=FIRST_FILE_TRIPS + SECOND_FILE_TRIPS),
    )


@pytest.fixture
def merge(spark, warehouse, stage):
    write_staged_file(stage, YELLOW, JANUARY, FIRST_FILE_TRIPS)
    write_staged_file(stage, YELLOW, FEBRUARY, SECOND_FILE_TRIPS)
    write_staged_file(stage, GREEN, MARCH, [])

    def run_merge(*files):
        deliveries = create_df(spark, "service string, file_month date", files)
        incremental_facts.merge_deliveries(
            warehouse, stage, deliveries, create_zones_df(spark)
        )
        return list_data_files(warehouse.path(incremental_facts.FACTS_TABLE))

    return run_merge


def test_merge_upserts_and_deletes_but_rewrites_only_changed_partitions(
    source, warehouse, merge
):
    files_before = merge(("yellow", JANUARY))
    deliveries = [
        ("yellow", JANUARY),
        ("yellow", FEBRUARY),
        ("green", MARCH),
        ("fhv", MARCH),
    ]
    files_after = merge(*deliveries)

    assert_same_frames(
        incremental_facts.read_facts(warehouse), compute_current_taxi_facts(source)
    )
    for unchanged_week in ("2018-08-27", "2018-10-08"):
        assert (
            files_after[f"pickup_week={unchanged_week}"]
            == files_before[f"pickup_week={unchanged_week}"]
        )
    assert (
        files_after["pickup_week=2018-12-31"] > files_before["pickup_week=2018-12-31"]
    )
    assert merge(*deliveries, ("yellow", JANUARY)) == files_after


def test_merge_rewrites_partitions_without_shuffling_facts(source, warehouse, merge):
    merge(("yellow", JANUARY))
    with shuffles_of_writes() as shuffles:
        merge(("yellow", FEBRUARY))
    assert shuffles and not any("tripid" in columns for columns in shuffles)
    assert_same_frames(
        incremental_facts.read_facts(warehouse), compute_current_taxi_facts(source)
    )


def test_merge_recovers_from_failure_before_logging_processed_files(
    source, warehouse, merge
):
    merge(("yellow", FEBRUARY))
    with stopped_at(ProcessedFileLog, "add"):
        merge(("yellow", JANUARY))
    merge(("yellow", JANUARY), ("green", MARCH))
    assert_same_frames(
        incremental_facts.read_facts(warehouse), compute_current_taxi_facts(source)
    )


def test_merge_recovers_from_failure_between_delete_and_insert(
    source, warehouse, merge
):
    merge(("yellow", JANUARY))
    with stopped_at(incremental_facts, "append_partitions"):
        merge(("yellow", FEBRUARY))
    merge(("yellow", FEBRUARY))
    assert_same_frames(
        incremental_facts.read_facts(warehouse), compute_current_taxi_facts(source)
    )


def test_mart_refresh_reports_and_writes_only_changes(
    spark, source, warehouse, tmp_path
):
    def refresh(tables_dir):
        return queries.monthly_revenue_incremental_refresh(
            spark, tables_dir, warehouse.root
        )

    refresh(write_tables(tmp_path / "so-far", yellow=FIRST_FILE_TRIPS))
    files_before = list_data_files(warehouse.path(incremental_mart.MART_TABLE))

    assert collect_sorted_rows(refresh(source.root).drop("service_type")) == [
        ("Harbour", None, "update", 1, 1, 10, None),
        ("Harbour", parse_timestamp("2018-10-01"), "delete", 1, 0, 10, None),
        ("Harbour", parse_timestamp("2018-11-01"), "delete", 1, 0, 10, None),
        ("Harbour", parse_timestamp("2019-01-01"), "update", 1, 2, 10, 20),
        ("Market", parse_timestamp("2018-10-01"), "insert", 0, 1, None, 10),
    ]
    files_after = list_data_files(warehouse.path(incremental_mart.MART_TABLE))
    assert files_after[UNCHANGED_PARTITION] == files_before[UNCHANGED_PARTITION]
    rebuilt_mart = revenue_mart(compute_current_taxi_facts(source))
    assert_same_frames(incremental_mart.read_mart(warehouse), rebuilt_mart)

    assert refresh(source.root).isEmpty()
    assert list_data_files(warehouse.path(incremental_mart.MART_TABLE)) == files_after


def test_mart_refresh_rejects_changed_zone_lookup(source, warehouse):
    raw_trips = {service: source.trips(service) for service in TAXIS}
    zones = source.zones()
    incremental_mart.refresh_mart(warehouse, raw_trips, [], zones)
    incremental_mart.refresh_mart(warehouse, raw_trips, [], zones.orderBy("zone"))
    with pytest.raises(TableOwnershipError):
        incremental_mart.refresh_mart(
            warehouse, raw_trips, [], zones.replace("Hill", "Heights")
        )


def test_mart_matches_full_rebuild_after_out_of_order_edge_case_files_and_failure(
    spark, odd_dir, warehouse
):
    source = Warehouse(spark, odd_dir)
    raw_trips = {service: source.trips(service) for service in TAXIS}
    files = collect_source_files(raw_trips)
    late_files = {(name, month) for name, month in files if month < date(2020, 1, 1)}

    incremental_mart.refresh_mart(
        warehouse, raw_trips, files - late_files, source.zones()
    )
    with stopped_at(ProcessedFileLog, "add"):
        incremental_mart.refresh_mart(
            warehouse, raw_trips, [min(late_files)], source.zones()
        )
    incremental_mart.refresh_mart(warehouse, raw_trips, files, source.zones())

    rebuilt_mart = revenue_mart(compute_current_taxi_facts(source))
    assert_same_frames(incremental_mart.read_mart(warehouse), rebuilt_mart)


def test_facts_match_full_rebuild_after_out_of_order_edge_case_batches(
    spark, odd_dir, warehouse
):
    source = Warehouse(spark, odd_dir)
    for batch_id, year in enumerate((2020, 2021, 2019)):
        raw_trips = {
            service: source.trips(service).filter(f"year(file_month) = {year}")
            for service in TAXIS
        }
        incremental_facts.merge_rows(
            warehouse, changes.taxi_rows(raw_trips), batch_id, source.zones()
        )
    assert_same_frames(
        incremental_facts.read_facts(warehouse), compute_current_taxi_facts(source)
    )


def test_only_matching_keys_are_superseded_and_ties_keep_existing_row(source):
    existing_df, new_df = (
        changes.taxi_rows(
            {service: source.trips(service).filter(condition) for service in TAXIS}
        )
        for condition in (f"file_month = '{JANUARY}'", f"file_month = '{FEBRUARY}'")
    )
    with changes.beaten_rows(new_df, existing_df) as superseded_df:
        superseded_rows = collect_sorted_values(
            superseded_df, "pickup_datetime", "passenger_count", changes.IS_NEW_COLUMN
        )
    assert superseded_rows == [
        (None, 5, False),
        (parse_timestamp("2018-09-01"), 5, True),
        (parse_timestamp("2018-10-01"), 5, False),
        (parse_timestamp("2018-11-01"), 5, False),
        (parse_timestamp("2018-12-01"), 9, True),
    ]
