"""Test that partitioned writes shuffle only when rows are not already clustered by partition."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from ridemill.operators.dedup import (
    HOT_KEY_ROWS,
    deduplicate_range_partitioned,
    get_nth_row_per_key,
)
from ridemill.plans import changes
from ridemill.sources.partitions import needs_rebalance, unsorted_writes
from tests.support.compare import assert_same_frames, collect_sorted_values
from tests.support.writes import get_shuffle_columns


def test_needs_rebalance_when_every_task_spans_all_output_partitions(spark):
    df = spark.range(0, 400, numPartitions=20)
    assert needs_rebalance(df.selectExpr("id % 20 AS part"), "part")
    assert not needs_rebalance(df.selectExpr("nullif(id div 20, 0) AS part"), "part")
    assert not needs_rebalance(df.filter("id < 0"), "id")


def test_unsorted_writes_restores_session_config(spark):
    original_conf = spark.conf.getAll
    with unsorted_writes(spark):
        with unsorted_writes(spark):
            pass
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("size", "shuffles"), [(200, 1), (5 * HOT_KEY_ROWS, 2)])
def test_range_deduplication_keeps_first_rows_and_pre_reduces_hot_keys(
    spark, size, shuffles
):
    df = spark.range(size).selectExpr(
        "if(id < 100, id % 25, NULL) AS key",
        "id % 2 AS side",
        "nullif(id % 7, 0) AS value",
    )
    deduplicated_df = deduplicate_range_partitioned(
        df, ["key"], ["value"], apart=["side"]
    )
    assert len(get_shuffle_columns(deduplicated_df)) == shuffles
    assert_same_frames(
        deduplicated_df, get_nth_row_per_key(df, ["key", "side"], ["value"])
    )


@pytest.mark.parametrize("are_few", [True, False])
@pytest.mark.parametrize("part", ["id div 20", "id % 20"])
def test_exclude_trips_removes_only_matching_facts(spark, are_few, part):
    facts_df = spark.range(0, 400, numPartitions=20).selectExpr(
        "if(id < 4, NULL, timestampadd(DAY, id, TIMESTAMP_NTZ '2019-01-01')) AS pickup_datetime",
        "id AS vendorid",
        "'Green' AS service_type",
        f"{part} AS part",
    )
    with mock.patch.object(changes, "is_small", return_value=are_few):
        remaining_df = changes.exclude_trips_from_facts(
            facts_df, facts_df.filter(F.col("vendorid") % 2 == 1), "part"
        )
    assert sorted(collect_sorted_values(remaining_df, "vendorid")) == list(
        range(0, 400, 2)
    )
