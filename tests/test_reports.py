"""Test the revenue bridge and publishable route counts against hand-computed and plain Python results."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from ridemill.plans.sql import TAXI_FACTS_SQL
from ridemill.reports import queries as reports
from ridemill.schemas import YELLOW
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    collect_sorted_values,
)
from tests.support.tables import FEBRUARY, JANUARY, make_trip, write_tables


def fetch_dated_facts(data_dir, columns):
    month_expr = "date_trunc('month', pickup_datetime)::DATE"
    query = f"SELECT {month_expr}, {columns} FROM ({TAXI_FACTS_SQL}) WHERE pickup_datetime IS NOT NULL"
    return fetch_sql_rows(data_dir, query)


def write_yellow_tables(output_dir, trip_specs):
    """Write test tables with yellow trips built from (pickup date, drop-off zone, total amount) tuples."""
    trips = [
        make_trip(
            YELLOW, day, vendorid=vendor_id, dolocationid=zone, total_amount=total
        )
        for vendor_id, (day, zone, total) in enumerate(trip_specs)
    ]
    return write_tables(output_dir, yellow=trips)


def test_revenue_bridge_decomposes_change_into_volume_price_and_mix(spark, tmp_path):
    trip_specs = [
        ("2019-01-05", 2, 10.0),
        ("2019-01-31", 3, 30.0),
        ("2019-01-31", 3, None),
    ]
    trip_specs += [("2019-02-01", 2, 12.0)] * 2 + [("2019-02-01", 1, 5.0)]
    trip_specs += [("2019-04-01", 2, 9.0), (None, 2, 99.0)]
    bridge_df = reports.revenue_bridge(spark, write_yellow_tables(tmp_path, trip_specs))
    effect_columns = ("change", "volume_effect", "price_effect", "mix_effect")
    assert collect_sorted_values(bridge_df, "pickup_month", *effect_columns) == [
        (JANUARY, None, None, None, None),
        (FEBRUARY, -11, 20, 4, -35),
        (date(2019, 4, 1), None, None, None, None),
    ]


def test_revenue_bridge_matches_python_reference(spark, data_dir):
    monthly_amounts = defaultdict(lambda: defaultdict(list))
    columns = "service_type, total_amount, pickup_locationid, dropoff_locationid"
    for month, service, total, *route in fetch_dated_facts(data_dir, columns):
        if total is not None:
            monthly_amounts[service, month][tuple(route)].append(total)

    bridge_rows = reports.revenue_bridge(spark, data_dir).collect()
    assert len(bridge_rows) == len(monthly_amounts) and any(
        row.change for row in bridge_rows
    )
    for row in (row for row in bridge_rows if row.change is not None):
        current = monthly_amounts[row.service_type, row.pickup_month]
        previous = monthly_amounts[
            row.service_type, (row.pickup_month - timedelta(1)).replace(day=1)
        ]
        prev_means = {
            route: sum(totals) / len(totals) for route, totals in previous.items()
        }
        price_effect = sum(
            total - prev_means[route]
            for route in prev_means
            for total in current.get(route, ())
        )
        assert float(row.price_effect) == pytest.approx(
            float(price_effect), rel=1e-12, abs=0.00501
        )
        assert row.change == sum(map(sum, current.values())) - sum(
            map(sum, previous.values())
        )
        assert row.change == row.volume_effect + row.price_effect + row.mix_effect


def test_route_counts_generalize_small_groups_to_reach_min_trips(spark, tmp_path):
    trip_specs = [("2019-01-01", 3)] * 2 + [("2019-01-02", 3), ("2019-01-03", 3)]
    trip_specs += [
        ("2019-01-04", 1),
        ("2019-01-05", 2),
        ("2019-02-01", 2),
        ("2019-02-01", 3),
    ]
    trip_specs += [("2019-03-01", 2), (None, 2)]
    tables_dir = write_yellow_tables(tmp_path, [(*spec, 10.0) for spec in trip_specs])
    assert collect_sorted_rows(
        reports.publishable_route_counts(spark, tables_dir, min_trips=2)
    ) == [
        ("day and zones", JANUARY, JANUARY, "North", "South", 1, 3, 2),
        ("month", FEBRUARY, None, None, None, None, None, 2),
        ("month and boroughs", JANUARY, None, "North", "North", None, None, 2),
        ("month and zones", JANUARY, None, "North", "South", 1, 3, 2),
    ]


def test_route_counts_match_python_reference(spark, data_dir):
    route_columns = (
        "pickup_borough, dropoff_borough, pickup_locationid, dropoff_locationid"
    )
    remaining, expected = (
        fetch_dated_facts(data_dir, f"pickup_datetime::DATE, {route_columns}"),
        [],
    )
    for masked_indices in ((), (1,), (4, 5), (2, 3), (0,)):
        remaining = [
            tuple(None if i in masked_indices else x for i, x in enumerate(trip))
            for trip in remaining
        ]
        group_counts = Counter(remaining)
        expected += [
            (*group_key, count)
            for group_key, count in group_counts.items()
            if count >= 5
        ]
        remaining = [trip for trip in remaining if group_counts[trip] < 5]
    actual_df = reports.publishable_route_counts(spark, data_dir).drop("detail")
    assert_same_rows(actual_df.collect(), expected)
    assert expected and len(remaining) < 5


@pytest.mark.parametrize(
    "report", [reports.revenue_bridge, reports.publishable_route_counts]
)
def test_reports_are_empty_for_empty_tables(spark, empty_dir, report):
    assert report(spark, empty_dir).isEmpty()
