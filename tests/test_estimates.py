"""Tests that approximate reports stay within their error bounds relative to exact results."""

import math
from collections import Counter

from ridemill.functions.sql import to_amount_sql
from ridemill.plans.sql import RAW_TAXI_TRIPS_SQL, RAW_TRIPS_SQL
from ridemill.reports import estimates, queries
from ridemill.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows, fetch_sql_rows


def assert_within_rank_error(row, fares):
    assert row.trips == len(fares)
    for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        min_rank = max(1, math.floor((quantile - 0.001) * len(fares)))
        assert (
            row[name]
            in fares[min_rank - 1 : math.ceil((quantile + 0.001) * len(fares))]
        )


def test_fare_quantiles(spark, data_dir):
    exact_sql = f"""
        SELECT service_type, pulocationid, list(fare_amount ORDER BY fare_amount)
        FROM ({RAW_TRIPS_SQL}) WHERE isfinite(fare_amount) AND fare_amount > 0 GROUP BY ALL"""
    fares = {
        (service, zone): values
        for service, zone, values in fetch_sql_rows(data_dir, exact_sql)
    }
    rows = queries.approx_fare_quantiles(spark, data_dir).collect()
    assert len(rows) == len(fares)
    for row in rows:
        assert_within_rank_error(row, fares[row[:2]])


def test_fare_quantiles_for_group_much_larger_than_sketch(spark):
    trips = spark.range(1, 400_001, numPartitions=7).selectExpr(
        "'yellow' AS service_type", "1 AS pulocationid", "double(id) AS fare_amount"
    )
    assert_within_rank_error(
        estimates.estimate_fare_quantiles(trips).first(), range(1, 400_001)
    )


def test_distinct_trips_are_estimated_from_small_persisted_sketches(
    spark, data_dir, tmp_path
):
    exact_sql = f"""
        SELECT service_type, file_month, count(*), count(DISTINCT row(provider, pickup_datetime))
        FROM ({RAW_TRIPS_SQL}) WHERE provider IS NOT NULL AND service_type <> 'hvfhv'
        GROUP BY service_type, ROLLUP (file_month)"""
    exact_counts = {row[:2]: row[2:] for row in fetch_sql_rows(data_dir, exact_sql)}
    rows = queries.approx_distinct_trips(spark, data_dir, str(tmp_path)).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        row_count, distinct_count = exact_counts[row[:2]]
        assert row.row_count == row_count
        assert abs(row.distinct_trips - distinct_count) <= max(2, 0.05 * distinct_count)
    sketches = Warehouse(spark, str(tmp_path)).read("trip_key_sketches").collect()
    assert all(len(row.sketch) < 20_000 for row in sketches)


def assert_frequent_routes(rows, counts):
    totals = Counter()
    for (service, *_), count in counts.items():
        totals[service] += count
    reported_routes = {row[:3] for row in rows}
    assert {
        route for route, count in counts.items() if count >= 0.002 * totals[route[0]]
    } <= reported_routes
    for row in rows:
        assert row.service_trips == totals[row.service_type]
        assert counts[row[:3]] >= 0.001 * row.service_trips
        assert abs(row.estimated_trips - counts[row[:3]]) <= 0.001 * row.service_trips


def test_frequent_routes(spark, data_dir):
    exact_sql = f"""
        SELECT service_type, pulocationid, dolocationid, count(*) FROM ({RAW_TRIPS_SQL})
        WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL"""
    counts = {row[:3]: row[3] for row in fetch_sql_rows(data_dir, exact_sql)}
    assert_frequent_routes(
        queries.approx_frequent_routes(spark, data_dir).collect(), counts
    )


def test_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    trips = spark.range(200_000, numPartitions=3).selectExpr(
        "'fhv' AS service_type",
        "if(id < 20000, bigint(sqrt(id * 0.3)), id) AS pulocationid",
        "-1L AS dolocationid",
    )
    counts = {row[:3]: row[3] for row in trips.groupBy(trips.columns).count().collect()}
    rows = estimates.estimate_frequent_routes(trips).collect()
    assert rows
    assert_frequent_routes(rows, counts)


def test_sampled_revenue_is_deterministic_and_within_six_standard_errors(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.01")
    exact_sql = f"""
        SELECT service_type, file_month, count(*), sum(total)::DOUBLE, coalesce(stddev(total), 0)
        FROM (SELECT *, {to_amount_sql("total_amount")} AS total FROM ({RAW_TAXI_TRIPS_SQL}))
        WHERE total IS NOT NULL GROUP BY ALL"""
    exact_stats = {row[:2]: row[2:] for row in fetch_sql_rows(data_dir, exact_sql)}
    rows = collect_sorted_rows(queries.sampled_revenue_estimate(spark, data_dir))
    assert len(rows) == len(exact_stats)
    for service, month, row_count, sample_size, estimate in rows:
        count, revenue, stddev = exact_stats[service, month]
        assert (row_count, sample_size) == (
            count,
            min(count, max(200, math.ceil(count / 100))),
        )
        standard_error = (
            count * stddev * math.sqrt((1 - sample_size / count) / sample_size)
        )
        assert abs(estimate - revenue) <= 0.01 + 6 * standard_error
    assert (
        collect_sorted_rows(queries.sampled_revenue_estimate(spark, data_dir)) == rows
    )
