"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions import ColumnOrName
from ridemill.operators.unions import union_by_name


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    bucket: Column,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add named running totals per key, including the current row.

    A plain window would sort all rows of a key in one task. Instead, each key is split by
    ``bucket``, a number that must be non-decreasing in ``order_by`` order. Each bucket is summed
    independently, starting from an opening balance row that holds the total of all earlier buckets.
    """
    bucketed_df = df.withColumns(
        {**totals, "_bucket": bucket, "_is_opening": F.lit(False)}
    )
    bucket_window = Window.partitionBy(*keys).orderBy("_bucket")
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    opening_balances = (
        bucketed_df.groupBy(*keys, "_bucket")
        .agg(*(F.sum(name).alias(name) for name in totals))
        .withColumns({name: F.sum(name).over(preceding_window) for name in totals})
        .withColumn("_is_opening", F.lit(True))
    )
    running_window = (
        Window.partitionBy("_bucket", *keys)
        .orderBy(F.desc("_is_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([bucketed_df, opening_balances])
        .withColumns({name: F.sum(name).over(running_window) for name in totals})
        .filter("NOT _is_opening")
        .drop("_bucket", "_is_opening")
    )
