"""Union helpers for DataFrames with differing schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_by_position(dfs: Iterable[DataFrame], distinct: bool = False) -> DataFrame:
    """Union by column position, keeping the first DataFrame's column names as SQL ``UNION`` does."""
    unioned_df = reduce(lambda left, right: left.union(right), dfs)
    return unioned_df.distinct() if distinct else unioned_df


def common_columns(dfs: Sequence[DataFrame]) -> list[str]:
    """Return the column names present in every DataFrame, in the order of the first."""
    common_names = set.intersection(*(set(df.columns) for df in dfs))
    return [name for name in dfs[0].columns if name in common_names]


def union_common(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames, keeping only their common columns."""
    columns = common_columns(dfs)
    return union_by_position(df.select(columns) for df in dfs)
