"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions import quoted

# Approximate row count at which a key is considered hot, detected as a few hits in a small sample.
HOT_KEY_ROWS = 10_000
_HOT_KEY_SAMPLE_HITS = 10
_MAX_HOT_KEYS = 1_000


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row per key, sorted ascending by non-key columns in schema order, nulls last.

    Null keys compare equal. The result depends only on values, not on input order, and can be
    computed incrementally: deduplicating each batch and then their union gives the same result.
    Spark does this on both sides of the shuffle, so a hot key shuffles one row per map task.

    ``columns`` limits the output to the keys and those columns. Columns after the last selected
    one cannot affect the result, so they are neither read nor shuffled.
    """
    value_columns = [name for name in df.columns if name not in keys]
    output_columns = (
        value_columns
        if columns is None
        else [name for name in value_columns if name in columns]
    )
    if not output_columns:
        return df.select(*keys).distinct()
    sort_columns = value_columns[: value_columns.index(output_columns[-1]) + 1]
    deduplicated = get_nth_row_per_key(
        df, keys, [quoted(name) for name in sort_columns]
    )
    return deduplicated.drop(*(set(value_columns) - set(output_columns)))


def get_nth_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], place: int = 1
) -> DataFrame:
    """Return the row at 1-based position ``place`` for each key.

    Rows are sorted ascending by the ``order_by`` SQL expressions, with nulls last. Each map task
    shuffles at most ``place`` rows per key.
    """
    partition_sql = ", ".join(map(quoted, keys))
    order_sql = ", ".join(f"{expr} NULLS LAST" for expr in order_by)
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_sql} ORDER BY {order_sql}) _rank",
    )
    return ranked.filter(f"_rank = {place}").drop("_rank")


def deduplicate_range_partitioned(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    apart: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate with ``get_nth_row_per_key`` and range-partition by key in the same shuffle.

    Each key keeps one row per distinct value of the ``apart`` columns, all in the same partition.
    Range partitioning cannot split hot keys, so they are deduplicated first. Which keys are
    detected as hot never affects the result.
    """
    dedup_keys = [*keys, *apart]
    key_hash = F.xxhash64(*map(quoted, keys))
    sampled_keys = df.select(key_hash.alias("key")).sample(
        _HOT_KEY_SAMPLE_HITS / HOT_KEY_ROWS, seed=0
    )
    counts = (
        sampled_keys.groupBy("key")
        .count()
        .filter(F.col("count") >= _HOT_KEY_SAMPLE_HITS)
    )
    if hot_keys := counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS):
        is_hot = key_hash.isin([row.key for row in hot_keys])
        df = df.filter(~is_hot).unionByName(
            get_nth_row_per_key(df.filter(is_hot), dedup_keys, order_by)
        )
    return get_nth_row_per_key(
        df.repartitionByRange(*map(quoted, keys)), dedup_keys, order_by
    )
