"""Stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.codes import row_hash
from ridemill.operators.dedup import deduplicate_by_key
from ridemill.operators.joins import broadcast_if_small, join_null_safe
from ridemill.operators.percentiles import build_histogram
from ridemill.storage import materialize, temporary_table

# Number of leading bits of a row's sampling hash that determine its bin.
_BIN_BITS = 12
# Duplicates of a row are numbered in batches of this size to keep array sizes bounded.
_DUPLICATE_BATCH_SIZE = 1 << 16


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_cols: Sequence[str],
    size_fn: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``size_fn(stratum_rows)`` rows uniformly from each stratum.

    Selects the rows with the lowest hash of the seed and ``id_cols``, which must uniquely identify
    a row, so the sample is deterministic across partitionings and retries. A histogram of the
    hashes finds the bins that contain sampled rows, and only those bins are shuffled, partitioned
    by bin. Adds ``stratum_rows`` and each row's sampling ``weight``.
    """
    hashed_df = df.withColumn("_ticket", F.xxhash64(F.lit(seed), *strata, *id_cols))
    hashed_df = hashed_df.withColumn("_bin", F.shiftright("_ticket", 64 - _BIN_BITS))

    stratum_rows = F.col("group_size")
    sample_size = F.least(size_fn(stratum_rows), stratum_rows)
    quotas = build_histogram(hashed_df, strata, "_bin").select(
        *strata,
        "_bin",
        (sample_size - (F.col("last_position") - F.col("occurrences"))).alias("_quota"),
        stratum_rows.alias("stratum_rows"),
        F.try_divide(stratum_rows, sample_size).alias("weight"),
    )
    quotas = broadcast_if_small(
        materialize(quotas.filter("_quota > 0"), "sample-quotas")
    )

    rank_in_bin = F.row_number().over(
        Window.partitionBy("_bin", *strata).orderBy("_ticket")
    )
    return (
        join_null_safe(hashed_df, quotas, [*strata, "_bin"])
        .withColumn("_place", rank_in_bin)
        .filter("_place <= _quota")
        .select(*df.columns, "stratum_rows", "weight")
    )


def sample_by_value(
    df: DataFrame,
    strata: Sequence[str],
    size_fn: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Take a ``stratified_sample`` of rows with no ID, determined only by their values and the seed.

    Each row is identified by a hash of its values and its index among its duplicates, so duplicates
    are sampled individually. Sampling shuffles only the hashes; full rows are looked up afterwards.
    """
    keys = [*strata, "_values"]
    hashed_df = df.withColumn("_values", row_hash(df.columns))
    with temporary_table(hashed_df.groupBy(keys).count(), "row-copies") as counts:
        row_ids = (
            counts.withColumn(
                "_first",
                F.expr(f"explode(sequence(1L, count, {_DUPLICATE_BATCH_SIZE}))"),
            )
            .withColumn(
                "_last", F.least("count", F.col("_first") + _DUPLICATE_BATCH_SIZE - 1)
            )
            .select(*keys, F.explode(F.sequence("_first", "_last")).alias("_copy"))
        )
        sampled_ids = stratified_sample(
            row_ids, strata, ["_values", "_copy"], size_fn, seed
        )
        sampled_ids = broadcast_if_small(materialize(sampled_ids, "drawn-copies"))
    unique_df = deduplicate_by_key(
        join_null_safe(hashed_df, sampled_ids, keys, "semi"), keys
    )
    return join_null_safe(unique_df, sampled_ids, keys).select(
        *df.columns, "stratum_rows", "weight"
    )
