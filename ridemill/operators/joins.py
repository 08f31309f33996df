"""Helpers for broadcast, dimension and null-safe joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.session import estimate_size_bytes

BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024


def is_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the input files fit within ``limit_bytes``; False if their size is unknown."""
    return estimate_size_bytes(df) <= limit_bytes


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame ``is_small``.

    Otherwise return it unchanged. The join then shuffles, and adaptive query execution splits any
    skewed partitions.
    """
    return F.broadcast(df) if is_small(df, limit_bytes) else df


def join_dimension_by_role(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    roles: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join a role-playing dimension once per role, adding its columns as ``<role>_<column>``.

    ``roles`` maps each role to the foreign key in ``facts`` that references the dimension's ``key``.
    """
    attributes = [name for name in dimension.columns if name != key]
    dimension = broadcast_if_small(dimension)
    for role, foreign_key in roles.items():
        renames = {key: foreign_key} | {name: f"{role}_{name}" for name in attributes}
        facts = facts.join(dimension.withColumnsRenamed(renames), foreign_key, how)
    return facts


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
