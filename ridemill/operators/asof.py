"""The as-of join."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.clock import DAY, seconds_interval, period_index
from ridemill.operators.unions import union_by_name


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_time: str,
    right_time: str,
    tolerance_seconds: int,
    bucket_seconds: int = DAY,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    The added columns are null if there is no match within ``tolerance_seconds``. ``right`` must be
    unique by join key and timestamp.

    To avoid generating row pairs, both sides are unioned and sorted by time, and right rows are
    forward-filled onto left rows. Hot keys are split into time buckets, and each bucket's last
    right row is replicated into enough subsequent buckets to cover the tolerance.
    """
    right_columns = [
        right_time,
        *(name for name in right.columns if name not in (*keys, right_time)),
    ]
    candidates = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        period_index(right_time, bucket_seconds).alias("_bucket"),
        F.struct(*right_columns).alias("_match"),
    )
    bucket = F.col("_bucket")
    tolerance_buckets = max(1, math.ceil(tolerance_seconds / bucket_seconds))
    replicated_candidates = (
        candidates.groupBy("_bucket", *keys)
        .agg(F.max("_match").alias("_match"))
        .withColumn(
            "_bucket", F.explode(F.sequence(bucket + 1, bucket + tolerance_buckets))
        )
    )
    bucketed_left = left.withColumns(
        {"_bucket": period_index(left_time, bucket_seconds), "_is_left": F.lit(True)}
    )

    match_time = F.col("_match")[right_time]
    running_window = (
        Window.partitionBy("_bucket", *keys)
        .orderBy(F.coalesce(left_time, match_time), F.asc_nulls_first("_is_left"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_tolerance = F.col(left_time) - match_time <= seconds_interval(
        tolerance_seconds
    )
    return (
        union_by_name([bucketed_left, candidates, replicated_candidates])
        .withColumn("_match", F.last("_match", ignorenulls=True).over(running_window))
        .filter("_is_left")
        .withColumn("_match", F.when(within_tolerance, F.col("_match")))
        .select(*left.columns, "_match.*")
    )
