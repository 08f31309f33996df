"""Tests for data quality job outputs and findings not covered by the SQL comparison tests."""

import pytest

from ridemill.plans.services import union_service_trips, standardize_trips
from ridemill.quality import deliveries, queries, reconciliation
from ridemill.schemas import TAXIS, YELLOW
from ridemill.sources.lake import Lake
from ridemill.sources.sql import TRIP_DATA_LINES_SQL
from ridemill.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_same_frames,
    collect_sorted_rows,
    fetch_sql_rows,
    collect_sorted_values,
)
from tests.support.tables import (
    FEBRUARY,
    JANUARY,
    MARCH,
    create_df,
    make_trip,
    create_trips_df,
)


def test_union_of_clean_and_quarantined_trips_equals_input(spark, odd_dir):
    queries.trip_validation(spark, odd_dir)
    combined_df = spark.table("clean_trips").union(
        spark.table("quarantined_trips").drop("reasons")
    )
    assert_same_frames(
        combined_df,
        union_service_trips(Warehouse(spark, odd_dir), TAXIS).drop("provider"),
    )


def test_data_lines_are_loaded_or_quarantined_exactly_once_across_reruns(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        quarantined_df = queries.csv_quarantine(spark, odd_dir, str(tmp_path))
    key_columns = ["file_path", "line_no"]
    output_dfs = [
        quarantined_df,
        *(Lake(spark, str(tmp_path)).read(service) for service in TAXIS),
    ]
    actual_keys = [
        key for df in output_dfs for key in collect_sorted_values(df, *key_columns)
    ]
    expected_keys = fetch_sql_rows(
        odd_dir, f"SELECT file_path, line_no FROM ({TRIP_DATA_LINES_SQL})"
    )
    assert sorted(actual_keys) == sorted(expected_keys)


def test_discarded_duplicates_are_classified_by_difference_from_retained_row(spark):
    totals = [-10.0, -10.0, 10.0, 12.5]
    trips = [make_trip(YELLOW, total_amount=total) for total in totals]
    trips += [
        make_trip(YELLOW, tpep_dropoff_datetime=None, total_amount=7.0),
        make_trip(YELLOW, vendorid=2),
    ]
    discarded_df = reconciliation.discarded_amounts(
        create_trips_df(spark, YELLOW, trips), YELLOW
    )
    assert collect_sorted_values(
        discarded_df, "cause", "row_count", "total_amount"
    ) == [
        ("another_ride", 1, 7),
        ("repeat", 1, -10),
        ("restated", 1, 12.5),
        ("reversed", 1, 10),
    ]


def test_distribution_drift_detects_file_with_fares_in_cents(spark):
    fares = {
        JANUARY: [5.0, 9.0],
        FEBRUARY: [5.5, 9.5, 6.0, 10.0],
        MARCH: [500.0, 900.0],
    }
    trips = [
        make_trip(YELLOW, file_month=month, fare_amount=fare)
        for month in fares
        for fare in fares[month]
    ]
    drift_df = deliveries.compute_distribution_drift(
        standardize_trips(create_trips_df(spark, YELLOW, trips), YELLOW)
    )
    assert collect_sorted_rows(drift_df.filter("drift > 0").drop("service_type")) == [
        (MARCH, "fare", 2, 1.0)
    ]


def test_daily_coverage_flags_low_volume_days_at_end_of_truncated_file(spark):
    rows_per_day = dict.fromkeys(range(1, 29), 30) | {10: 14, 29: 3}
    trips = [
        make_trip(YELLOW, f"2019-01-{day:02}")
        for day, row_count in rows_per_day.items()
        for _ in range(row_count)
    ]
    invalid_date_trips = [make_trip(YELLOW, "2018-12-31"), make_trip(YELLOW, None)] * 30
    trips_df = standardize_trips(
        create_trips_df(spark, YELLOW, trips + invalid_date_trips), YELLOW
    )
    coverage_df = deliveries.compute_daily_coverage(
        trips_df, create_df(spark, "service string, file_month date", [])
    )
    low_volume_df = coverage_df.filter("is_thin").selectExpr(
        "day(pickup_date)", "row_count", "usual_rows"
    )
    assert collect_sorted_rows(low_volume_df) == [(29, 3, 30), (30, 0, 30), (31, 0, 30)]


@pytest.mark.parametrize("last_day", [0, 5, 10])
def test_daily_coverage_uses_adjacent_months_as_baseline_for_early_truncation(
    spark, last_day
):
    trips_df = (
        spark.range(90 * 100)
        .selectExpr(
            "'yellow' service_type",
            "date_add('2019-01-01', int(id % 90)) pickup_datetime",
        )
        .selectExpr("*", "trunc(pickup_datetime, 'month') AS file_month")
        .filter(f"month(file_month) != 2 OR day(pickup_datetime) <= {last_day}")
    )
    delivered_files_df = create_df(
        spark, "service string, file_month date", [("yellow", FEBRUARY)]
    )
    low_volume_df = deliveries.compute_daily_coverage(
        trips_df, delivered_files_df
    ).filter("is_thin")
    missing_days = [(FEBRUARY.replace(day=day), 100) for day in range(last_day + 1, 29)]
    assert (
        collect_sorted_values(low_volume_df, "pickup_date", "usual_rows")
        == missing_days
    )
