"""Test the streaming jobs, including checkpoint recovery and mid-batch failures."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from ridemill.ingest.lake_loads import compact_by_pickup_month
from ridemill.ingest.warehouse_loads import copy_into
from ridemill.plans.facts import build_taxi_facts_from_raw
from ridemill.plans.incremental_mart import read_mart
from ridemill.plans.revenue import revenue_mart
from ridemill.schemas import FHV, GREEN, HVFHV, YELLOW
from ridemill.sources.warehouse import Warehouse
from ridemill.storage import TableOwnershipError
from ridemill.streaming import activity, loads, models
from ridemill.streaming.control import await_all
from tests.support.compare import (
    assert_same_frames,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.support.faults import stopped_after
from tests.support.tables import (
    FEBRUARY,
    JANUARY,
    MARCH,
    UNKNOWN_ZONE,
    parse_timestamp,
    format_csv_line,
    list_data_files,
    write_staged_file,
    write_csv_export,
    make_trip,
    create_trips_df,
    write_parquet,
    create_zones_df,
)


def test_redelivered_file_is_loaded_exactly_once(warehouse, stage):
    def run_load():
        await_all(loads.start_table_load(warehouse, stage, GREEN))
        return collect_sorted_values(warehouse.trips(GREEN), "file_month")

    write_staged_file(stage, GREEN, FEBRUARY, [make_trip(GREEN)] * 2)
    write_staged_file(stage, YELLOW, FEBRUARY, [make_trip(YELLOW)])
    assert run_load() == [FEBRUARY] * 2

    write_staged_file(stage, GREEN, FEBRUARY, [make_trip(GREEN)] * 2)
    write_staged_file(stage, GREEN, JANUARY, [make_trip(GREEN)])
    write_staged_file(stage, GREEN, MARCH, [])
    assert run_load() == run_load() == [JANUARY, FEBRUARY, FEBRUARY]


def test_stream_rejects_table_owned_by_batch_load(warehouse, stage):
    write_staged_file(stage, GREEN, JANUARY, [make_trip(GREEN)])
    copy_into(warehouse, stage, GREEN, [JANUARY])
    with pytest.raises(TableOwnershipError, match="kept by batch-load"):
        loads.start_table_load(warehouse, stage, GREEN)


def test_stream_rejects_second_file_for_same_month_at_startup_and_runtime(
    warehouse, stage
):
    def publish_file(name):
        write_parquet(f"{stage.root}/.part", HVFHV.schema, [make_trip(HVFHV)])
        Path(stage.root, ".part").rename(f"{stage.root}/{name}.parquet")

    publish_file("fhvhv_tripdata_2019-01")
    (query,) = loads.start_table_load(warehouse, stage, HVFHV, every="200 milliseconds")
    try:
        publish_file("fhvhv_tripdata_2019-02")
        query.processAllAvailable()
        publish_file("hvfhv_2019-02")
        with pytest.raises(Exception, match="same month"):
            query.processAllAvailable()
    finally:
        query.stop()
    with pytest.raises(ValueError, match="same month"):
        loads.start_table_load(warehouse, stage, HVFHV)
    assert collect_sorted_values(warehouse.trips(HVFHV), "file_month") == [
        JANUARY,
        FEBRUARY,
    ]


def test_max_batch_bytes_splits_backlog_into_micro_batches(warehouse, stage):
    for month in (JANUARY, FEBRUARY, MARCH):
        write_staged_file(stage, GREEN, month, [make_trip(GREEN)])
    (query,) = loads.start_table_load(
        warehouse, replace(stage, max_batch_bytes=1), GREEN
    )
    await_all([query])
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]


def test_table_load_stays_active_with_processing_time_trigger(warehouse, stage):
    Path(stage.root).mkdir()
    (query,) = loads.start_table_load(warehouse, stage, GREEN, every="200 milliseconds")
    try:
        write_staged_file(stage, GREEN, JANUARY, [make_trip(GREEN)])
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert warehouse.trips(GREEN).count() == 1


def test_csv_lines_are_loaded_or_quarantined_exactly_once(lake, raw_root):
    valid_line = format_csv_line(GREEN, make_trip(GREEN))
    header = ",".join(GREEN.csv_schema.names)
    # The malformed lines are synthetic test data.
    write_csv_export(
        raw_root,
        GREEN,
        "2020/01",
        [valid_line, valid_line, "", header, "cut\x01short"],
        "a b+c.csv.gz",
    )
    with stopped_after(loads, "load_checked_lines"):
        await_all(loads.start_csv_ingest(lake, raw_root, [GREEN]))
    write_csv_export(
        raw_root, GREEN, "2020/01", [valid_line + "," * 120_000], "d.csv.gz", header=""
    )
    await_all(loads.start_csv_ingest(lake, raw_root, [GREEN]))

    assert collect_sorted_rows(loads.summarize_ingested_files(lake, [GREEN])) == [
        ("raw/green/2020/01/a b+c.csv.gz", 2, 2, parse_timestamp("2019-01-10 08:00")),
        ("raw/green/2020/01/d.csv.gz", 0, 1, None),
    ]
    assert (
        collect_sorted_values(lake.read(GREEN), "lake_year", "lake_month")
        == [(2020, 1)] * 2
    )


def test_lake_written_by_stream_can_be_compacted(lake, raw_root, tmp_path):
    for month_dir in ("2019/01", "2019/02"):
        write_csv_export(
            raw_root, GREEN, month_dir, [format_csv_line(GREEN, make_trip(GREEN))]
        )
    await_all(loads.start_csv_ingest(lake, raw_root, [GREEN]))
    compacted_df = compact_by_pickup_month(lake, GREEN, str(tmp_path / "compact"))
    months = collect_sorted_values(compacted_df, "pickup_month", "file_month")
    assert months == [(JANUARY, JANUARY), (JANUARY, FEBRUARY)]


def test_fhv_staging_keeps_first_record_and_drops_late_duplicates(warehouse, stage):
    initial_trips = [
        make_trip(FHV, pulocationid=3),
        make_trip(FHV, None, pulocationid=3),
    ]
    write_staged_file(
        stage,
        FHV,
        JANUARY,
        [*initial_trips, *initial_trips, make_trip(FHV, dispatching_base_num=None)],
    )
    await_all(models.start_fhv_staging(warehouse, stage))
    write_staged_file(
        stage,
        FHV,
        date(2030, 1, 1),
        [make_trip(FHV), make_trip(FHV, None), make_trip(FHV, "2001-01-01")],
    )
    await_all(models.start_fhv_staging(warehouse, stage))

    # Delete the last checkpoint commit to simulate a crash and force that batch to replay.
    for commit_file in Path(
        warehouse.root, "checkpoints", models.FHV_STAGING_TABLE, "commits"
    ).glob("*1*"):
        commit_file.unlink()
    await_all(models.start_fhv_staging(warehouse, stage))

    staged_rows = collect_sorted_values(
        models.read_staged_fhv_trips(warehouse), "pickup_datetime", "pickup_locationid"
    )
    assert staged_rows == [
        (None, 3),
        (parse_timestamp("2001-01-01"), 1),
        (parse_timestamp("2019-01-10 08:00"), 3),
    ]


def test_streaming_mart_retracts_superseded_trips(spark, warehouse, stage):
    zones_df = create_zones_df(spark)
    green_trips = [make_trip(GREEN)]
    initial_trips = [
        make_trip(YELLOW, passenger_count=5),
        make_trip(YELLOW, "2018-12-01", passenger_count=5),
    ]
    restated_trips = [
        make_trip(YELLOW, passenger_count=1, pulocationid=3),
        make_trip(YELLOW, "2018-12-01", passenger_count=1, dolocationid=UNKNOWN_ZONE),
    ]
    write_staged_file(stage, YELLOW, JANUARY, initial_trips)
    await_all(models.start_revenue_mart(warehouse, stage, zones=zones_df))
    write_staged_file(stage, YELLOW, FEBRUARY, restated_trips)
    write_staged_file(stage, GREEN, JANUARY, green_trips)
    with stopped_after(Warehouse, "merge"):
        await_all(models.start_revenue_mart(warehouse, stage, zones=zones_df))
    await_all(models.start_revenue_mart(warehouse, stage, zones=zones_df))

    raw_dfs = create_trips_df(spark, GREEN, green_trips), create_trips_df(
        spark, YELLOW, initial_trips + restated_trips
    )
    assert_same_frames(
        read_mart(warehouse),
        revenue_mart(build_taxi_facts_from_raw(*raw_dfs, zones_df)),
    )


def test_hourly_demand_quarantines_invalid_timestamps_and_counts_out_of_order_files(
    warehouse, stage
):
    def run_hourly_demand(month, *pickups):
        write_staged_file(
            stage, HVFHV, month, [make_trip(HVFHV, pickup) for pickup in pickups]
        )
        demand_query, _ = queries = activity.start_hourly_demand(warehouse, stage)
        await_all(queries)
        assert not demand_query.lastProgress.stateOperators

    run_hourly_demand(
        JANUARY, "2019-01-01 00:30", "2019-01-31 23:59:59", "2088-01-01", None
    )
    run_hourly_demand(
        FEBRUARY, "2019-01-01 00:59:59.5", "2018-12-28", "2018-12-27 23:59:59"
    )
    run_hourly_demand(date(2019, 9, 1), "2019-09-30 10:00")
    with stopped_after(Warehouse, "merge"):
        run_hourly_demand(MARCH, "2019-03-05", "2019-01-31 23:00")
    run_hourly_demand(date(1960, 1, 1), "1960-01-02")

    assert collect_sorted_values(
        activity.read_hourly_demand(warehouse), "hour_start", "trips", "fare_sum"
    ) == [
        (parse_timestamp("1960-01-02 00:00"), 1, 10),
        (parse_timestamp("2018-12-28 00:00"), 1, 10),
        (parse_timestamp("2019-01-01 00:00"), 2, 20),
        (parse_timestamp("2019-01-31 23:00"), 2, 20),
        (parse_timestamp("2019-03-05 00:00"), 1, 10),
        (parse_timestamp("2019-09-30 10:00"), 1, 10),
    ]
    quarantined_pickups = collect_sorted_values(
        activity.read_quarantined_rides(warehouse), "pickup_datetime"
    )
    assert quarantined_pickups == [
        None,
        parse_timestamp("2018-12-27 23:59:59"),
        parse_timestamp("2088-01-01"),
    ]


def test_late_arriving_pickup_merges_two_sessions(warehouse, stage):
    def run_sessionization(month, *times):
        write_staged_file(
            stage,
            HVFHV,
            month,
            [make_trip(HVFHV, time and f"2019-01-10 {time}") for time in times],
        )
        await_all(activity.start_base_sessions(warehouse, stage))

    run_sessionization(JANUARY, "08:00", "08:00", "09:00", "09:30:01", None)
    with stopped_after(Warehouse, "merge"):
        run_sessionization(MARCH, "08:30")
    await_all(activity.start_base_sessions(warehouse, stage))

    assert collect_sorted_rows(
        activity.read_base_sessions(warehouse).drop("dispatching_base_num")
    ) == [
        (parse_timestamp("2019-01-10 08:00"), parse_timestamp("2019-01-10 09:00"), 4),
        (
            parse_timestamp("2019-01-10 09:30:01"),
            parse_timestamp("2019-01-10 09:30:01"),
            1,
        ),
    ]


def test_sessions_merge_across_month_boundary_without_rewriting_other_partitions(
    warehouse, stage
):
    def run_sessionization(month, *pickups):
        write_staged_file(
            stage, HVFHV, month, [make_trip(HVFHV, pickup) for pickup in pickups]
        )
        await_all(activity.start_base_sessions(warehouse, stage))
        return list_data_files(warehouse.path(activity.BASE_SESSIONS_TABLE))[
            "end_month=2018-11-01"
        ]

    november_files = run_sessionization(
        JANUARY, "2018-11-05", "2019-01-31 23:50", "2019-02-01 00:40"
    )
    assert (
        run_sessionization(FEBRUARY, "2019-02-01 00:20")
        == run_sessionization(MARCH, "2019-01-31 23:50")
        == november_files
    )
    assert collect_sorted_rows(
        activity.read_base_sessions(warehouse).drop("dispatching_base_num")
    ) == [
        (parse_timestamp("2018-11-05"), parse_timestamp("2018-11-05"), 1),
        (parse_timestamp("2019-01-31 23:50"), parse_timestamp("2019-02-01 00:40"), 4),
    ]
