"""Exact percentiles computed from histograms.

Spark's ``percentile`` buffers a group's values in the memory of a single task. This module counts
equal values before the shuffle instead, reducing each group to its distinct values (such as cents
or seconds) regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *measures: Column
) -> DataFrame:
    """Count the ``occurrences`` of each non-null value per group, along with any ``measures``.

    ``last_position`` is the cumulative count up to and including the value, and ``group_size`` is
    the total count for the group.
    """
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("occurrences"), *measures)
        .withColumn("last_position", F.sum("occurrences").over(running_window))
        .withColumn("group_size", F.sum("occurrences").over(group_window))
    )


def percentile_from_histogram(value_col: str, percent: int) -> Column:
    """Build a histogram aggregate for the value at rank ``ceil(group_size * percent / 100)``."""
    reaches_rank = F.col("last_position") * 100 >= F.col("group_size") * percent
    return F.min(F.when(reaches_rank, F.col(value_col)))


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    count_col: str,
) -> DataFrame:
    """Compute each group's value count and named nearest-rank percentiles (no interpolation)."""
    percentiles = (
        percentile_from_histogram(value_col, percent).alias(name)
        for name, percent in percents.items()
    )
    grouped_histogram = build_histogram(df, keys, value_col).groupBy(*keys)
    return grouped_histogram.agg(F.sum("occurrences").alias(count_col), *percentiles)
