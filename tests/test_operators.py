"""Tests for generic operators against brute force on skewed data (a third of rows share a key)."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ridemill.operators import intervals, joins, unions
from ridemill.operators.asof import asof_join
from ridemill.operators.dedup import deduplicate_by_key
from ridemill.operators.percentiles import exact_percentiles
from ridemill.operators.prefilters import prefilter_by_keys, build_day_overlap_predicate
from ridemill.operators.running import add_running_totals
from ridemill.operators.sampling import sample_by_value, stratified_sample
from ridemill.storage import materialize
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.support.settings import session_setting
from tests.support.tables import parse_timestamp, create_df

# Times fall on either side of a daylight-saving gap.
START = parse_timestamp("2019-03-09 20:00")
HOUR = 3600


@pytest.fixture
def draw():
    return random.Random(3)


def random_skewed_key(draw):
    return "hot" if draw.random() < 1 / 3 else draw.choice(["a", "b", "", None])


def random_timestamp(draw, hours=12):
    return START + timedelta(minutes=10 * draw.randrange(6 * hours))


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def test_deduplicate_by_key_compares_columns_in_order_with_nulls_last(spark, draw):
    rows = [
        (
            draw.choice([2, None]),
            draw.choice(["hot", None, *range(60)]),
            draw.choice("bBé😀Ｎ"),
        )
        for _ in range(200)
    ]
    rows = [(first, key and str(key) or None, last) for first, key, last in rows]
    expected_by_key = {}
    for row in sorted(rows, key=lambda row: (row[0] is None, row[2]), reverse=True):
        expected_by_key[row[1]] = row
    df = create_df(spark, "first int, key string, last string", rows * 2)

    assert_same_rows(
        deduplicate_by_key(df, ["key"]).collect(), list(expected_by_key.values())
    )
    projected_df = deduplicate_by_key(df.repartition(3), ["key"], ["last"])
    assert_same_rows(
        projected_df.collect(), [row[1:] for row in expected_by_key.values()]
    )


def test_asof_join_finds_latest_row_within_tolerance(spark, draw):
    left = [
        (random_skewed_key(draw), random_timestamp(draw, 40), number)
        for number in range(300)
    ]
    left.append(("hot", None, -1))
    right = {
        (random_skewed_key(draw), random_timestamp(draw, 40)): number
        for number in range(40)
    }

    def find_latest_match(left_key, left_time):
        candidates = [
            (right_time, value)
            for (right_key, right_time), value in right.items()
            if left_key is not None and right_key == left_key and left_time
            if timedelta(0) <= left_time - right_time <= timedelta(hours=3)
        ]
        return max(candidates, default=(None, None))

    joined_df = asof_join(
        create_df(spark, "key string, time timestamp_ntz, number int", left),
        create_df(
            spark,
            "key string, seen timestamp_ntz, value int",
            [(*k, right[k]) for k in right],
        ),
        ["key"],
        left_time="time",
        right_time="seen",
        tolerance_seconds=3 * HOUR,
        bucket_seconds=2 * HOUR,
    )
    assert_same_rows(
        joined_df.collect(), [(*row, *find_latest_match(*row[:2])) for row in left]
    )


def test_running_totals_accumulate_across_buckets(spark, draw):
    rows = [
        (random_skewed_key(draw), step, draw.randrange(-5, 9)) for step in range(300)
    ]
    expected = [
        (key, *row, total)
        for key, group in group_by_key(rows).items()
        for row, total in zip(group, accumulate(amount for _, amount in group))
    ]
    df = create_df(spark, "key string, step int, amount bigint", rows)
    totals_df = add_running_totals(
        df, ["key"], ["step"], F.expr("step div 7"), {"t": F.col("amount")}
    )
    assert_same_rows(totals_df.collect(), expected)


@pytest.fixture
def spans(draw):
    starts = [(random_skewed_key(draw), random_timestamp(draw)) for _ in range(250)]
    minutes = [10, 10, 20, 60, 5000]
    return [
        (key, start, start + timedelta(minutes=draw.choice(minutes)))
        for key, start in starts
    ]


def create_intervals_df(spark, rows):
    return create_df(spark, "key string, start timestamp_ntz, end timestamp_ntz", rows)


def test_active_interval_counts_are_start_inclusive_and_end_exclusive(spark, spans):
    expected = [
        (
            key,
            timestamp,
            start_count,
            sum(start <= timestamp < end for start, end in group),
        )
        for key, group in group_by_key(spans).items()
        for timestamp, start_count in Counter(start for start, _ in group).items()
    ]
    counts_df = intervals.count_active_intervals(
        create_intervals_df(spark, spans), ["key"], "start", "end"
    )
    assert_same_rows(counts_df.collect(), expected)


def test_overlap_counts_match_pairwise_comparison(spark, spans):
    expected = [
        (
            key,
            start,
            end,
            sum(start < other[1] and other[0] < end for other in group) - 1,
        )
        for key, group in group_by_key(set(spans)).items()
        for start, end in group
    ]
    counts_df = intervals.count_overlaps(
        create_intervals_df(spark, spans), ["key"], "start", "end"
    )
    assert_same_rows(counts_df.collect(), expected)


def test_merged_batch_sessions_match_full_sessionization(spark, draw):
    events = [(random_skewed_key(draw), random_timestamp(draw, 30)) for _ in range(250)]
    expected = []
    for key, times in group_by_key(events).items():
        sessions = []
        for (time,) in sorted(times):
            if sessions and time - sessions[-1][-1] <= timedelta(minutes=30):
                sessions[-1].append(time)
            else:
                sessions.append([time])
        expected += [(key, times[0], times[-1], len(times)) for times in sessions]

    def sessionize_rows(rows):
        df = create_df(spark, "key string, time timestamp_ntz", rows)
        return intervals.sessionize(df, ["key"], "time", 1800)

    assert_same_rows(sessionize_rows(events).collect(), expected)
    batch_sessions_df = sessionize_rows(events[:100]).union(
        sessionize_rows(events[100:])
    )
    assert_same_rows(
        intervals.merge_sessions(batch_sessions_df, ["key"], 1800).collect(), expected
    )


def test_exact_percentiles_use_nearest_rank(spark, draw):
    rows = [
        (random_skewed_key(draw), draw.choice([None, *range(25)])) for _ in range(400)
    ] + [("one", 7)]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = []
    for key, group in group_by_key(rows).items():
        values = sorted(value for (value,) in group if value is not None)
        ranks = (
            math.ceil(len(values) * percentile / 100)
            for percentile in percentiles.values()
        )
        expected.append((key, len(values), *(values[rank - 1] for rank in ranks)))
    df = create_df(spark, "key string, value int", rows)
    assert_same_rows(
        exact_percentiles(df, ["key"], "value", percentiles, "n").collect(), expected
    )


def test_stratified_sample_is_exact_uniform_and_deterministic(spark):
    population_df = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id < 4 THEN 'few' END AS stratum"
    )

    def collect_sample(df, seed):
        return stratified_sample(
            df, ["stratum"], ["id"], lambda _: F.lit(1000), seed
        ).collect()

    sample = collect_sample(population_df, 0)
    weights = Counter((row.stratum, row.weight) for row in sample)
    assert weights == {("few", 1.0): 4, (None, 29.996): 1000}
    assert all(
        60 < count < 140 for count in Counter(row.id // 3000 for row in sample).values()
    )
    assert (
        set(collect_sample(population_df.repartition(5), 0))
        == set(sample)
        != set(collect_sample(population_df, 1))
    )


def test_sample_by_value_samples_duplicates_independently_and_ignores_data_layout(
    spark,
):
    population_df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS fare", "'all' AS stratum"
    )

    def collect_sample(df):
        return collect_sorted_rows(
            sample_by_value(df, ["stratum"], lambda _: F.lit(900))
        )

    sample = collect_sample(population_df)
    assert len(sample) == 900
    assert 240 < sum(fare is None for fare, *_ in sample) < 360
    assert (
        collect_sample(materialize(population_df.repartition(5), "renamed-and-split"))
        == sample
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    start = "timestamp_ntz '2019-01-01 23:30:00'"
    history_df = spark.range(40_000).selectExpr(
        f"{start} + make_dt_interval(0, int(id)) AS time"
    )
    edge_cases_df = create_df(
        spark, "time timestamp_ntz", [(None,), (datetime.min,), (datetime.max,)]
    )
    history_df = materialize(history_df.union(edge_cases_df), "history")
    keys_df = materialize(
        history_df.filter("hash(time) % 400 = 0").union(edge_cases_df), "wanted"
    )
    filtered_df = prefilter_by_keys(history_df, keys_df, ["time"], "time")
    assert keys_df.subtract(filtered_df).isEmpty()
    assert filtered_df.count() < keys_df.count() + 5
    assert "GreaterThanOrEqual(time" in get_physical_plan(filtered_df)
    assert prefilter_by_keys(history_df, keys_df.limit(0), ["time"], "time").isEmpty()


def test_day_overlap_predicate_selects_overlapping_intervals_and_is_pushed_down(spark):
    cases = [
        ("ends before", "1970-01-01", "1970-01-10 23:59:59"),
        ("ends on it", "1970-01-01", "1970-01-11"),
        ("covers it", "1970-01-01", "1970-01-15"),
        ("starts on it", "1970-01-11 23:59:59", "1970-01-15"),
        ("lies between", "1970-01-12", "1970-01-20"),
    ]
    rows = [
        (name, parse_timestamp(start), parse_timestamp(end))
        for name, start, end in cases
    ]
    schema = "name string, a timestamp_ntz, b timestamp_ntz"
    intervals_df = materialize(create_df(spark, schema, rows), "spans")
    days_df = create_df(spark, "day int", [(10,), (10,), (20,), (None,)])
    filtered_df = intervals_df.filter(build_day_overlap_predicate(days_df, "a", "b"))
    assert collect_sorted_values(filtered_df, "name") == [
        "covers it",
        "ends on it",
        "starts on it",
    ]
    assert "GreaterThanOrEqual(b" in get_physical_plan(filtered_df)
    assert intervals_df.filter(
        build_day_overlap_predicate(days_df.limit(0), "a", "b")
    ).isEmpty()


def test_lookup_is_broadcast_only_within_size_limit(spark):
    lookup_df = materialize(spark.range(100), "lookup")
    facts_df = spark.range(10**10)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        within_limit_plan = get_physical_plan(
            facts_df.join(joins.broadcast_if_small(lookup_df), "id")
        )
        over_limit_plan = get_physical_plan(
            facts_df.join(joins.broadcast_if_small(lookup_df, limit_bytes=10), "id")
        )
    assert "BroadcastHashJoin" in within_limit_plan
    assert "Broadcast" not in over_limit_plan


def test_joins_role_playing_dimension(spark):
    trips_df = create_df(spark, "origin int, target int", [(1, 2), (1, 9), (None, 1)])
    locations_df = create_df(spark, "id int, name string", [(1, "Hill"), (2, "Dale")])
    roles = {"from": "origin", "to": "target"}
    inner_df, left_df = (
        joins.join_dimension_by_role(trips_df, locations_df, "id", roles, how)
        for how in ("inner", "left")
    )
    assert collect_sorted_values(inner_df, "from_name", "to_name") == [("Hill", "Dale")]
    names = collect_sorted_values(left_df, "from_name", "to_name")
    assert names == [(None, "Hill"), ("Hill", None), ("Hill", "Dale")]


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_df(spark, "key int, a string", [(None, "x"), (1, "y")])
    right_df = create_df(spark, "key int, b string", [(None, "z")])
    assert collect_sorted_rows(joins.join_null_safe(left_df, right_df, ["key"])) == [
        (None, "x", "z")
    ]
    assert collect_sorted_rows(
        joins.join_null_safe(left_df, right_df, ["key"], "anti")
    ) == [(1, "y")]


def test_unions_match_by_position_by_name_or_on_common_columns(spark):
    left_df = create_df(spark, "id int, fee int", [(1, 2), (1, 2)])
    right_df = create_df(spark, "id int, toll int", [(3, 9)])
    assert collect_sorted_rows(
        unions.union_by_position([left_df, right_df], distinct=True)
    ) == [(1, 2), (3, 9)]
    assert collect_sorted_rows(unions.union_by_name([left_df, right_df]))[1:] == [
        (1, 2, None),
        (3, None, 9),
    ]
    assert collect_sorted_rows(unions.union_common([left_df, right_df])) == [
        (1,),
        (1,),
        (3,),
    ]
