"""Helpers for full and partition-level writes to partitioned Parquet tables.

These writes do not shuffle. Call ``rebalance_partitions`` first if rows are scattered across tasks.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions import quoted
from ridemill.storage import find

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Rebalance if the file count exceeds this multiple of (tasks + partitions) and the files are small.
_SMALL_FILE_COUNT_THRESHOLD = 4
_MIN_ROWS_PER_FILE = 50_000

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_FILE_WRITERS = 16


def rebalance_partitions(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance for few, evenly sized files: one task per small partition, many per skewed one."""
    return df.hint("rebalance", *partition_by)


def needs_rebalance(df: DataFrame, column: str) -> bool:
    """Check whether an unshuffled write partitioned by ``column`` would create many small files."""
    rows_per_file = df.groupBy(F.spark_partition_id().alias("_task"), column).count()
    baseline_file_count = F.count_distinct("_task") + F.count_distinct(F.struct(column))
    has_many_files = F.count("*") > _SMALL_FILE_COUNT_THRESHOLD * baseline_file_count
    has_small_files = F.avg("count") < _MIN_ROWS_PER_FILE
    return rows_per_file.agg(has_many_files & has_small_files).first()[0]


def rebalance_if_needed(df: DataFrame, column: str) -> DataFrame:
    """Rebalance scanned rows only if needed. Checking one column can avoid a full shuffle."""
    return rebalance_partitions(df, column) if needs_rebalance(df, column) else df


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers so tasks with few partitions skip the sort.

    A full Parquet split is too large to sort in memory. An existing session setting is respected.
    """
    if spark.conf.get(_MAX_FILE_WRITERS_KEY, None) is not None:
        yield
        return
    spark.conf.set(_MAX_FILE_WRITERS_KEY, _MAX_FILE_WRITERS)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_FILE_WRITERS_KEY)


def append_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Append rows to their partitions as new files."""
    df.write.parquet(path, mode="append", partitionBy=list(partition_by))


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    New files are staged and then swapped in one partition at a time, so no partition mixes old and
    new rows, and ``df`` can safely read from the partitions being overwritten.
    """
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def replace_partitions(
    df: DataFrame, path: str, column: str, values: Collection
) -> None:
    """Replace the given integer, date or null partitions, emptying any with no rows in ``df``."""
    if not values:
        return
    partition_names = ",".join(
        _NULL_PARTITION if value is None else str(value) for value in values
    )
    spark = df.sparkSession
    file_glob = f"{path}/{column}={{{partition_names}}}/part-*"
    files_before = set(find(spark, file_glob))
    overwrite_partitions(df, path, column)
    stale_files = files_before.intersection(find(spark, file_glob))
    for partition_path in {file.rpartition("/")[0] for file in stale_files}:
        df.drop(column).limit(0).write.parquet(partition_path, mode="overwrite")


def collect_partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column, one per partition directory."""
    return [row[column] for row in df.select(column).distinct().collect()]


def in_partitions(column: str, values: Collection) -> Column:
    """Build a partition filter for integer, date or null values that never evaluates to null.

    Dates are written as SQL literals because ``lit`` rejects the early years from faulty clocks.
    """
    non_null_values = [value for value in values if value is not None]
    literals = (
        f"DATE '{value}'" if isinstance(value, date) else f"{value:d}"
        for value in non_null_values
    )
    in_predicate = (
        F.expr(f"{quoted(column)} IN ({', '.join(literals)})")
        if non_null_values
        else F.lit(False)
    )
    return (
        in_predicate | F.isnull(column)
        if None in values
        else in_predicate & F.isnotnull(column)
    )
