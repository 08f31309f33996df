"""Tests for batch loads into the lake and warehouse, including reruns and failure recovery."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from ridemill.ingest import lake_loads, lake_views, warehouse_loads
from ridemill.schedule import month_range, build_schedule
from ridemill.schemas import FHV, GREEN, HVFHV, YELLOW
from ridemill.sources.journal import ProcessedFileLog
from ridemill.sources.lake import with_lake_partition_columns, repartition_by_month
from tests.support.compare import (
    assert_same_frames,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.support.faults import stopped_at
from tests.support.settings import session_setting
from tests.support.tables import (
    FEBRUARY,
    JANUARY,
    MARCH,
    parse_timestamp,
    format_csv_line,
    list_data_files,
    write_staged_file,
    write_csv_export,
    make_trip,
    create_trips_df,
    write_parquet,
)


def make_csv_lines(service, *totals):
    return [
        format_csv_line(service, make_trip(service, total_amount=total))
        for total in totals
    ]


def test_month_range_is_end_exclusive_and_schedule_is_end_inclusive():
    assert month_range(date(2018, 12, 31), FEBRUARY) == [date(2018, 12, 1), JANUARY]
    assert build_schedule([GREEN], last=FEBRUARY) == {GREEN: [JANUARY, FEBRUARY]}
    assert [len(months) for months in build_schedule([YELLOW, FHV]).values()] == [
        24,
        12,
    ]
    with pytest.raises(ValueError, match="no schedule"):
        build_schedule([HVFHV], last=FEBRUARY)


def test_exports_are_partitioned_by_source_month_into_balanced_files(lake, raw_root):
    write_csv_export(raw_root, GREEN, "2020/11", make_csv_lines(GREEN, *range(30)))
    write_csv_export(raw_root, GREEN, "2021/01", make_csv_lines(GREEN, 7))
    lake_df = lake_loads.convert_exports(lake, GREEN, raw_root, files_per_month=3)

    monthly_counts_df = lake_df.groupBy("lake_year", "lake_month").count()
    assert collect_sorted_rows(monthly_counts_df) == [(2020, 11, 30), (2021, 1, 1)]
    november_files = Path(lake.path(GREEN), "lake_year=2020/lake_month=11").glob(
        "part-*"
    )
    assert [pq.read_metadata(file).num_rows for file in november_files] == [10, 10, 10]


def test_repartition_by_month_is_independent_of_input_order(spark):
    def get_partition_assignments(totals):
        trips_df = create_trips_df(
            spark, GREEN, [make_trip(GREEN, total_amount=total) for total in totals]
        )
        repartitioned_df = repartition_by_month(
            with_lake_partition_columns(trips_df.coalesce(1)), files_per_month=4
        )
        return collect_sorted_rows(
            repartitioned_df.selectExpr("total_amount", "spark_partition_id()")
        )

    assert get_partition_assignments(range(10)) == get_partition_assignments(
        reversed(range(10))
    )


def test_large_gzip_export_is_written_by_multiple_tasks(
    spark, lake, raw_root, monkeypatch
):
    monkeypatch.setattr(lake_loads, "EXPORT_SLICE_BYTES", 400)
    write_csv_export(raw_root, GREEN, "2020/11", make_csv_lines(GREEN, *range(1000)))
    write_csv_export(raw_root, GREEN, "2020/12", make_csv_lines(GREEN, *range(5)))
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        lake_df = lake_loads.convert_exports(lake, GREEN, raw_root)

    files = list_data_files(lake.path(GREEN))
    assert lake_df.count() == 1005
    assert len(files["lake_year=2020/lake_month=11"]) > 1
    assert len(files["lake_year=2020/lake_month=12"]) == 1


def test_convert_exports_requires_overwrite_when_lake_exists(lake, raw_root):
    write_csv_export(raw_root, GREEN, "2020/11", make_csv_lines(GREEN, 1))
    lake_loads.convert_exports(lake, GREEN, raw_root)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        lake_loads.convert_exports(lake, GREEN, raw_root)
    assert (
        lake_loads.convert_exports(lake, GREEN, raw_root, overwrite=True).count() == 1
    )


def test_reload_overwrites_only_selected_months_with_source_rows(spark, lake, raw_root):
    trips = [
        make_trip(YELLOW, file_month=month)
        for month in (JANUARY, FEBRUARY, FEBRUARY, MARCH)
    ]
    lake_loads.copy_to_lake(lake, YELLOW, create_trips_df(spark, YELLOW, trips))
    files_before = list_data_files(lake.path(YELLOW))
    for folder, totals in {
        "2019/01": [1],
        "2019/02": [2],
        "2019/03": [],
        "2019/04": [4],
    }.items():
        write_csv_export(raw_root, YELLOW, folder, make_csv_lines(YELLOW, *totals))

    for _ in range(2):
        lake_loads.reload_months(
            lake, YELLOW, raw_root, month_range(FEBRUARY, date(2019, 6, 1))
        )

    assert collect_sorted_rows(lake_views.summarize_month_sources(lake, YELLOW)) == [
        (JANUARY, "parquet", 1, 10),
        (FEBRUARY, "csv", 1, 2),
        (MARCH, "parquet", 1, 10),
        (date(2019, 4, 1), "csv", 1, 4),
    ]
    files_after = list_data_files(lake.path(YELLOW))
    assert [
        folder
        for folder in sorted(files_before)
        if files_after[folder] != files_before[folder]
    ] == ["lake_year=2019/lake_month=2"]


def test_month_totals_prunes_partitions_outside_range(spark, lake):
    lake_loads.copy_to_lake(
        lake, GREEN, create_trips_df(spark, GREEN, [make_trip(GREEN)])
    )
    corrupt_file = Path(lake.path(GREEN), "lake_year=2019/lake_month=3/part-0.parquet")
    corrupt_file.parent.mkdir()
    corrupt_file.write_text("deliberately not Parquet")
    totals_df = lake_views.month_totals(lake, [GREEN], [JANUARY, FEBRUARY])
    assert collect_sorted_rows(totals_df) == [
        ("green", JANUARY, 1, Decimal(10)),
        ("green", FEBRUARY, 0, None),
    ]


def test_sql_reads_lake_with_non_hive_partition_layout(lake):
    for service in (GREEN, YELLOW):
        write_parquet(
            f"{lake.path(service)}/2020/01/a.parquet",
            service.schema,
            [make_trip(service)],
        )
    statement = "SELECT service_type, pickup_datetime FROM trips_data"
    result_df = lake_views.query_taxi_lake(lake, statement)
    assert collect_sorted_rows(result_df) == [
        (name, parse_timestamp("2019-01-10 08:00")) for name in ("green", "yellow")
    ]


def test_non_hive_partition_layout_supports_write_reload_and_read_by_month(
    spark, lake, raw_root
):
    trips_df = create_trips_df(
        spark, GREEN, [make_trip(GREEN), make_trip(GREEN, file_month=FEBRUARY)]
    )
    lake_loads.copy_to_lake(replace(lake, plain_folders=True), GREEN, trips_df)
    write_csv_export(raw_root, GREEN, "2019/02", make_csv_lines(GREEN, 1, 2))
    lake_loads.reload_months(lake, GREEN, raw_root, [FEBRUARY])

    assert sorted(list_data_files(lake.path(GREEN))) == ["2019/01", "2019/02"]
    totals_df = lake_views.month_totals(lake, [GREEN], [JANUARY, FEBRUARY, MARCH])
    assert collect_sorted_values(totals_df, "file_month", "row_count") == [
        (JANUARY, 1),
        (FEBRUARY, 2),
        (MARCH, 0),
    ]
    month_sources = collect_sorted_rows(lake_views.summarize_month_sources(lake, GREEN))
    assert month_sources == [(JANUARY, "parquet", 1, 10), (FEBRUARY, "csv", 2, 3)]


def test_compaction_partitions_by_pickup_month_and_preserves_all_rows(
    spark, lake, tmp_path
):
    pickups = ["2019-01-10 08:00"] * 60 + ["2018-12-31 23:59", None]
    trips_df = create_trips_df(
        spark, YELLOW, [make_trip(YELLOW, pickup) for pickup in pickups]
    )
    lake_loads.copy_to_lake(lake, YELLOW, trips_df, files_per_month=12)

    compacted_df = lake_loads.compact_by_pickup_month(
        lake, YELLOW, str(tmp_path / "compact")
    )

    assert_same_frames(compacted_df.drop("pickup_month"), trips_df)
    partition_counts = collect_sorted_rows(compacted_df.groupBy("pickup_month").count())
    assert partition_counts == [(None, 1), (date(2018, 12, 1), 1), (JANUARY, 60)]
    assert all(
        len(files) == 1 for files in list_data_files(tmp_path / "compact").values()
    )


def test_compaction_splits_skewed_timestamp_to_limit_file_size(spark, lake, tmp_path):
    trips_df = create_trips_df(spark, YELLOW, [make_trip(YELLOW)] * 100)
    lake_loads.copy_to_lake(lake, YELLOW, trips_df)
    total_bytes = sum(file.stat().st_size for file in Path(lake.root).rglob("part-*"))

    lake_loads.compact_by_pickup_month(
        lake, YELLOW, str(tmp_path / "compact"), total_bytes // 4
    )

    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "compact").rglob("part-*")
    ]
    assert sum(row_counts) == 100
    assert max(row_counts) <= 25


def test_source_schema_drift_does_not_change_table_schema(warehouse, stage):
    drifted_schema = StructType.fromDDL(
        "Total_Amount double, VendorID int, surprise string"
    )
    write_parquet(stage.path(YELLOW, JANUARY), drifted_schema, [(5.5, 2, "x")])
    write_staged_file(stage, YELLOW, FEBRUARY, [make_trip(YELLOW)])

    warehouse_loads.copy_into(warehouse, stage, YELLOW, [JANUARY, FEBRUARY])

    loaded_df = warehouse.read(YELLOW.table)
    assert loaded_df.schema == YELLOW.table_schema
    assert collect_sorted_values(
        loaded_df, "file_month", "vendorid", "total_amount", "fare_amount"
    ) == [
        (JANUARY, 2, 5.5, None),
        (FEBRUARY, 1, 10.0, 10.0),
    ]


def test_stage_accepts_filename_variants_but_rejects_duplicate_months(warehouse, stage):
    write_parquet(
        f"{stage.root}/hvfhv_trip_data_2019-02.parquet",
        HVFHV.schema,
        [make_trip(HVFHV)],
    )
    warehouse_loads.backfill(warehouse, stage, build_schedule([HVFHV], JANUARY, MARCH))
    assert collect_sorted_values(warehouse.trips(HVFHV), "file_month") == [FEBRUARY]

    write_staged_file(stage, HVFHV, FEBRUARY, [])
    with pytest.raises(ValueError, match="same month"):
        stage.files(HVFHV)


def test_backfill_loads_scheduled_files_exactly_once_across_restarts(warehouse, stage):
    schedule = build_schedule([GREEN], JANUARY, MARCH)

    def get_load_status():
        status_df = warehouse_loads.schedule_status(warehouse, schedule)
        return collect_sorted_values(status_df, "status", "row_count")

    write_staged_file(stage, GREEN, JANUARY, [make_trip(GREEN)] * 2)
    write_staged_file(stage, GREEN, MARCH, [])
    write_staged_file(stage, GREEN, date(2019, 4, 1), [make_trip(GREEN)])
    with stopped_at(ProcessedFileLog, "add"):
        warehouse_loads.backfill(warehouse, stage, schedule)
    warehouse_loads.backfill(warehouse, stage, schedule)
    assert get_load_status() == [("loaded", 0), ("loaded", 2), ("missing", 0)]

    january_files = list_data_files(warehouse.path(GREEN.table))[
        f"file_month={JANUARY}"
    ]
    write_staged_file(stage, GREEN, FEBRUARY, [make_trip(GREEN)])
    warehouse_loads.backfill(warehouse, stage, schedule)
    assert get_load_status() == [("loaded", 0), ("loaded", 1), ("loaded", 2)]
    assert warehouse.trips(GREEN).count() == 3
    assert (
        list_data_files(warehouse.path(GREEN.table))[f"file_month={JANUARY}"]
        == january_files
    )
