"""Hand-computed edge cases for the report and data quality queries."""

from datetime import date

import pytest

from ridemill.networks.queries import fhv_route_completion
from ridemill.quality import queries as quality
from ridemill.reports import queries as reports
from ridemill.schemas import (
    DELIVERY_SCHEMA,
    FHV,
    GREEN,
    TRIP_LINE_SCHEMA,
    YELLOW,
    ZONE_SCHEMA,
)
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.support.tables import (
    FEBRUARY,
    JANUARY,
    UNKNOWN_ZONE,
    parse_timestamp,
    format_csv_line,
    make_trip,
    write_parquet,
    write_tables,
)


def make_yellow_trips_with_totals(totals):
    return [
        make_trip(YELLOW, pickup, total_amount=total)
        for pickup, total in totals.items()
    ]


def write_archive(folder, lines):
    rows = [("raw/yellow/2019/01/a.csv.gz", *line) for line in enumerate(lines)]
    write_parquet(f"{folder}/trip_csv_lines.parquet", TRIP_LINE_SCHEMA, rows)
    return str(folder)


def test_revenue_growth_requires_same_quarter_of_prior_year(spark, tmp_path):
    totals = {"2019-03-31 23:59:59": 10.0, "2020-01-01": 15.0, "2022-01-01": 1.0}
    totals |= {"2019-04-01": 0.0, "2020-06-30": 5.0, None: 9.0}
    folder = write_tables(tmp_path, yellow=make_yellow_trips_with_totals(totals))
    growth = reports.quarterly_revenue_growth(spark, folder)
    assert collect_sorted_values(
        growth, "pickup_year", "pickup_quarter", "prior_revenue", "growth"
    ) == [
        (2019, 1, None, None),
        (2019, 2, None, None),
        (2020, 1, 10, 0.5),
        (2020, 2, 0, None),
        (2022, 1, None, None),
    ]


def test_rolling_mean_spans_seven_calendar_days_and_ytd_resets(spark, tmp_path):
    totals = {"2019-12-26": 7.0, "2020-01-01": 14.0, "2020-01-02": None}
    trend = reports.daily_revenue_trend(
        spark, write_tables(tmp_path, yellow=make_yellow_trips_with_totals(totals))
    )
    assert collect_sorted_values(
        trend, "pickup_date", "revenue", "week_mean", "year_to_date"
    ) == [
        (date(2019, 12, 26), 7, 1.0, 7),
        (date(2020, 1, 1), 14, 3.0, 14),
        (date(2020, 1, 2), 0, 2.0, 14),
    ]


def test_top_ten_zones_break_ties_by_name_with_nulls_last(spark, tmp_path):
    names = [None, *"aJIHGFEDCB", "a"]
    trips = [
        make_trip(YELLOW, vendorid=zone, pulocationid=zone)
        for zone in range(len(names))
    ]
    folder = write_tables(tmp_path, yellow=trips)
    zones = [(zone, "North", name, "Boro Zone") for zone, name in enumerate(names)]
    write_parquet(tmp_path / "zone_lookup.parquet", ZONE_SCHEMA, zones)
    top_zones = reports.top_revenue_zones(spark, folder).drop(
        "service_type", "pickup_month", "revenue"
    )
    tied_rows = [(rank, name, 1 / 12) for rank, name in enumerate("BCDEFGHIJ", 2)]
    assert_same_rows(top_zones.collect(), [(1, "a", 2 / 12), *tied_rows])


def test_prior_share_is_zero_for_absent_service_and_null_for_empty_month(
    spark, tmp_path
):
    yellow = [
        make_trip(YELLOW, pickup)
        for pickup in ("2019-01-05", "2019-02-05", "2019-04-05")
    ]
    green = [make_trip(GREEN, "2019-02-05")] * 3 + [
        make_trip(GREEN, pulocationid=UNKNOWN_ZONE)
    ]
    shares = reports.service_market_share(
        spark, write_tables(tmp_path, yellow=yellow, green=green)
    )
    assert collect_sorted_values(
        shares, "pickup_month", "service_type", "share", "prior_share"
    ) == [
        (JANUARY, "yellow", 1.0, None),
        (FEBRUARY, "green", 0.75, 0.0),
        (FEBRUARY, "yellow", 0.25, 1.0),
        (date(2019, 4, 1), "yellow", 1.0, None),
    ]


def test_demand_spike_requires_ten_trips_and_triple_the_four_week_mean(spark, tmp_path):
    pickups = {
        "2019-02-05 08:59:59": {1: 10, 2: 9, 3: 12, 4: 12},
        "2019-01-08 08:00:00": {3: 16, 4: 17},
        "2019-01-01 08:00:00": {1: 9},
    }
    trips = [
        make_trip(FHV, time, pulocationid=zone)
        for time, counts in pickups.items()
        for zone, count in counts.items()
        for _ in range(count)
    ]
    spikes = reports.demand_spikes(spark, write_tables(tmp_path, fhv=trips))
    hour = parse_timestamp("2019-02-05 08:00")
    assert collect_sorted_rows(spikes.filter("day(hour_start) = 5")) == [
        (1, hour, 10, 0.0),
        (3, hour, 12, 4.0),
    ]


def test_trips_with_one_unknown_zone_are_prorated_across_known_routes(spark, tmp_path):
    zone_pairs = (
        [(1, 2)] * 3
        + [(1, 3)]
        + [(1, None), (1, UNKNOWN_ZONE)] * 4
        + [(2, None), (None, None)]
    )
    trips = [
        make_trip(FHV, pulocationid=origin, dolocationid=destination)
        for origin, destination in zone_pairs
    ]
    routes = fhv_route_completion(spark, write_tables(tmp_path, fhv=trips))
    assert collect_sorted_rows(routes) == [
        (1, 2, 3, pytest.approx(9)),
        (1, 3, 1, pytest.approx(3)),
    ]


def test_schema_inference_samples_ten_data_lines_and_uses_64_bit_integers(
    spark, tmp_path
):
    base_line = f"{2**63 - 1},{2**63},2020-02-29 00:00:00,2019-02-29 00:00:00,"
    lines = ["a,b,c,d,e,f", "", *[base_line] * 9, f"{base_line}, 1", "1.5,,,,7"]
    types = quality.infer_schema_sample(spark, write_archive(tmp_path, lines))
    assert collect_sorted_values(types, "column_name", "sample_type", "full_type") == [
        ("a", "bigint", "double"),
        ("b", "double", "double"),
        ("c", "timestamp", "timestamp"),
        ("d", "string", "string"),
        ("e", "void", "bigint"),
        ("f", "string", "string"),
    ]


def test_schema_conformance_uses_first_duplicate_column_and_widens_only_int(
    spark, tmp_path
):
    columns = [
        ("PULocationID", "int"),
        ("pulocationid", "bigint"),
        ("dolocationid", "double"),
    ]
    columns += [
        ("sr_flag", "int"),
        ("PICKUP_DATETIME", "timestamp_ntz"),
        (" sr_flag", "string"),
    ]
    deliveries = [
        (n, name, JANUARY, parse_timestamp("2019-02-01"), columns)
        for n, name in enumerate(["fhv", "FHV"])
    ]
    write_parquet(tmp_path / "staged_files.parquet", DELIVERY_SCHEMA, deliveries)
    statuses = quality.schema_conformance(spark, str(tmp_path))
    assert collect_sorted_values(statuses, "column_name", "status") == [
        (" sr_flag", "extra"),
        ("affiliated_base_number", "missing"),
        ("dispatching_base_num", "missing"),
        ("dolocationid", "mismatch"),
        ("dropoff_datetime", "missing"),
        ("pickup_datetime", "ok"),
        ("pulocationid", "widens"),
        ("sr_flag", "mismatch"),
    ]


def test_row_loss_counts_first_drop_reason_and_keeps_duplicate_from_earlier_file(
    spark, tmp_path
):
    trips = [
        make_trip(GREEN, vendorid=None, pulocationid=None),
        make_trip(GREEN, vendorid=1, file_month=FEBRUARY),
        make_trip(GREEN, vendorid=1),
        make_trip(GREEN, vendorid=2, pulocationid=UNKNOWN_ZONE, dolocationid=None),
        make_trip(GREEN, vendorid=3, dolocationid=77),
    ]
    reconciliation = quality.row_loss_reconciliation(
        spark, write_tables(tmp_path, green=trips)
    )
    assert collect_sorted_rows(reconciliation) == [
        ("green", JANUARY, 4, 1, 0, 1, 1, 1),
        ("green", FEBRUARY, 1, 0, 1, 0, 0, 0),
    ]


def test_reconciliation_compares_row_count_and_rounded_total_per_key(spark, tmp_path):
    def make_trips(*totals):
        return [
            make_trip(YELLOW, vendorid=vendor, total_amount=total)
            for vendor, total in totals
        ]

    write_tables(
        tmp_path,
        yellow=make_trips((1, 5.004), (2, None), (3, 4.0), (4, 5.005), (5, 1.0)),
    )
    exported = make_trips(
        (1, 5.0), (2, None), (3, 2.0), (3, 2.0), (4, 5.0), (6, 1.0), (None, 1.0)
    )
    folder = write_archive(
        tmp_path, ["header", *(format_csv_line(YELLOW, trip) for trip in exported)]
    )
    assert collect_sorted_rows(
        quality.lake_warehouse_reconciliation(spark, folder)
    ) == [("yellow", JANUARY, 1, 1, 2, 2)]
