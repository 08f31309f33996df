"""Data lake ingestion and compaction."""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.clock import truncate_to_month
from ridemill.schemas import Service
from ridemill.sources.csv_files import read_export_lines
from ridemill.sources.csv_lines import parse_lines
from ridemill.sources.lake import (
    MONTH_COLUMNS,
    Lake,
    with_lake_partition_columns,
    repartition_by_month,
)
from ridemill.sources.partitions import rebalance_partitions, in_partitions
from ridemill.storage import get_folder_size_bytes

# About half a million lines of a gzip export.
EXPORT_SLICE_BYTES = 12 * 1024 * 1024
MAX_FILE_BYTES = 256 * 1024 * 1024
# Range partition boundaries are sampled, so leave headroom to avoid tiny overflow files.
_FILL_FACTOR = 0.9


def convert_exports(
    lake: Lake,
    service: Service,
    raw_root: str,
    files_per_month: int | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Load all of a service's CSV exports into the lake in one job and return its lake data."""
    lines_df = read_export_lines(lake.spark, raw_root, service)
    lake.write(
        service, _repartition_and_parse(lines_df, service, files_per_month), overwrite
    )
    return lake.read(service, service.csv_schema)


def reload_months(
    lake: Lake, service: Service, raw_root: str, months: Collection[date]
) -> None:
    """Overwrite month partitions from their CSV exports, skipping months with no source rows."""
    lines_df = read_export_lines(lake.spark, raw_root, service, months)
    lake.replace_months(service, _repartition_and_parse(lines_df, service))


def copy_to_lake(
    lake: Lake,
    service: Service,
    trips: DataFrame,
    files_per_month: int | None = None,
    overwrite: bool = False,
) -> None:
    """Write a source table's rows to the lake unchanged, partitioned by file month."""
    lake.write(
        service,
        repartition_by_month(with_lake_partition_columns(trips), files_per_month),
        overwrite,
    )


def compact_by_pickup_month(
    lake: Lake, service: Service, target_root: str, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Compact a service's lake data into ``<target_root>/<service>/pickup_month=<date>``.

    This enables partition pruning on ``pickup_month``. A month within the size limit is written as
    one file. Larger months are range-partitioned by pickup time, with the row index as a tiebreaker
    to avoid skew on repeated timestamps. File sizes are estimated from the source's bytes per row.
    Returns the compacted data.
    """
    trips = lake.trips(service)
    with_month_df = trips.withColumn("pickup_month", truncate_to_month(service.pickup))
    month_counts = dict(with_month_df.groupBy("pickup_month").count().collect())
    source_count = sum(month_counts.values())
    source_bytes = get_folder_size_bytes(lake.spark, lake.path(service))
    rows_per_file = max(1, source_count * max_file_bytes // max(1, source_bytes))

    large_months = [
        month for month, count in month_counts.items() if count > rows_per_file
    ]
    range_key = F.struct(service.pickup, "_metadata.row_index")
    num_files = sum(
        math.ceil(count / rows_per_file / _FILL_FACTOR)
        for count in month_counts.values()
    )
    target_path = f"{target_root}/{service.name}"
    (
        with_month_df.withColumn(
            "_place", F.when(in_partitions("pickup_month", large_months), range_key)
        )
        .repartitionByRange(max(1, num_files), "pickup_month", "_place")
        .drop("_place")
        .sortWithinPartitions("pickup_month", service.pickup)
        .write.option("maxRecordsPerFile", rows_per_file)
        .parquet(target_path, partitionBy="pickup_month")
    )
    compacted_df = lake.spark.read.schema(with_month_df.schema).parquet(target_path)
    target_count = compacted_df.count()
    if target_count != source_count:
        raise RuntimeError(
            f"{target_path} holds {target_count} rows, but its source holds {source_count}"
        )
    return compacted_df


def _repartition_and_parse(
    lines_df: DataFrame, service: Service, files_per_month: int | None = None
) -> DataFrame:
    """Repartition raw lines across the write tasks before parsing them.

    A gzip file is read by a single task, and AQE cannot split one map task's output, so large
    exports are salted with a hash of each line.
    """
    if files_per_month is None:
        num_slices = F.ceil(F.col("file_bytes") / EXPORT_SLICE_BYTES)
        salted_df = lines_df.withColumn(
            "_slice", F.pmod(F.xxhash64("line_text"), num_slices)
        )
        repartitioned_df = rebalance_partitions(salted_df, *MONTH_COLUMNS, "_slice")
    else:
        repartitioned_df = repartition_by_month(lines_df, files_per_month)
    parsed_df = parse_lines(repartitioned_df, service.csv_schema)
    return parsed_df.select(
        *service.csv_schema.names, *MONTH_COLUMNS, F.lit("csv").alias("loaded_from")
    )
