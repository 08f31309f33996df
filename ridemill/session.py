"""Helpers for a caller-provided SparkSession. Only the CLI creates a session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently, so stragglers overlap other jobs."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a schedule, that can be scanned without a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: total file size for a scan, very large if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
