"""Cheap join prefilters with no false negatives and few false positives.

They run in the scan stage of the large side, so its shuffle volume scales with the small side.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.clock import day_of, month_index

# The Bloom filter has at most 2 ** 20 rows of 64 bits, sized for up to ten million keys. More
# keys only increase the false positive rate.
_FILTER_ROW_BITS = 20
_SEGMENT_BITS = 5
_MAX_DAY_RANGES = 32


def prefilter_by_keys(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Keep rows that may match ``build_df`` on ``keys`` (null-safe), which include ``time_col``."""
    days = build_df.select(F.unix_date(day_of(time_col)).alias("day"))
    pruned_df = probe_df.filter(
        F.isnull(time_col) | build_day_overlap_predicate(days, time_col, time_col)
    )
    return apply_bloom_filter(
        pruned_df, build_df, F.xxhash64(*keys), month_index(time_col)
    )


def apply_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    key_hash: Column,
    segment: Column | None = None,
) -> DataFrame:
    """Keep rows whose 64-bit ``key_hash`` passes a Bloom filter built from ``build_df``."""
    return split_by_bloom_filter(probe_df, build_df, key_hash, segment)[0]


def split_by_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    key_hash: Column,
    segment: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match ``build_df`` on the 64-bit ``key_hash``, and the rest.

    Consecutive ``segment`` values map to separate parts of the filter, so a saturated segment, such
    as a batch's main month, does not raise the false positive rate of the others.
    """
    slot = F.shiftrightunsigned(key_hash, 64 - _FILTER_ROW_BITS)
    if segment is not None:
        segment_offset = F.pmod(
            F.coalesce(segment, F.lit(0)), F.lit(1 << _SEGMENT_BITS)
        )
        slot = slot.bitwiseAND(-1 << _SEGMENT_BITS) + segment_offset
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos) for pos in positions
    )
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)

    bloom = build_df.groupBy(slot.alias("_slot")).agg(F.bit_or(key_mask).alias("_bits"))
    might_contain = (slot == F.col("_slot")) & (
        key_mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    bloom = F.broadcast(bloom)
    return probe_df.join(bloom, might_contain, "semi"), probe_df.join(
        bloom, might_contain, "anti"
    )


def build_day_overlap_predicate(days: DataFrame, start: str, end: str) -> Column:
    """Build a Parquet pushdown predicate for intervals that may overlap any given epoch ``day``.

    The days are covered by a limited number of ranges, split at the largest gaps. This sorts in a
    single task, but its input is bounded by the number of distinct calendar days.
    """
    days = days.select("day").dropna().distinct()
    gaps = (
        days.union(days.agg(F.lit(None).cast("int")))
        .withColumn(
            "before", F.lag("day").over(Window.orderBy(F.asc_nulls_last("day")))
        )
        .orderBy(F.desc_nulls_first(F.col("day") - F.col("before")))
        .limit(_MAX_DAY_RANGES + 1)
        .collect()
    )
    range_starts = sorted(gap.day for gap in gaps if gap.day is not None)
    range_ends = sorted(gap.before for gap in gaps if gap.before is not None)

    def start_of_day(day: int) -> Column:
        return F.date_from_unix_date(F.lit(day)).cast("timestamp_ntz")

    range_predicates = (
        (F.col(end) >= start_of_day(first_day))
        & (F.col(start) < start_of_day(last_day + 1))
        for first_day, last_day in zip(range_starts, range_ends)
    )
    return reduce(operator.or_, range_predicates, F.lit(False))
