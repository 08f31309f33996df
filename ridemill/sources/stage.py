"""The staging area, where monthly Parquet files are delivered."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ridemill.schemas import Service
from ridemill.session import create_local_df
from ridemill.sources.journal import FILE_SCHEMA
from ridemill.sources.parquet_files import read_by_name
from ridemill.sources.partitions import in_partitions
from ridemill.storage import list_names


@dataclass(frozen=True)
class Stage:
    """Staged files at ``<root>/<service>_<YYYY-MM>.parquet``, each a file or a directory of parts.

    Names may have extra segments before the month, as in ``yellow_tripdata_2019-01.parquet``.
    ``max_batch_bytes`` limits the size of each streaming micro-batch.
    """

    spark: SparkSession
    root: str
    max_batch_bytes: int | None = None

    def path(self, service: Service, month: date) -> str:
        """Return the delivery path for a monthly file. Off-cycle file names include the day."""
        date_suffix = month.isoformat().removesuffix("-01")
        return f"{self.root}/{service.name}_{date_suffix}.parquet"

    def files(self, service: Service) -> dict[date, str]:
        """Return the paths of the service's staged files, keyed by month."""
        paths = {}
        for name in list_names(self.spark, self.root):
            if month := parse_file_month(name, service):
                if month in paths:
                    raise ValueError(f"{name} is for the same month as {paths[month]}")
                paths[month] = f"{self.root}/{name}"
        return paths

    def deliveries(self, services: Iterable[Service]) -> DataFrame:
        """List each staged file's ``service`` and ``file_month``, in place of a delivery log."""
        files = [
            (service.name, month)
            for service in services
            for month in self.files(service)
        ]
        return create_local_df(self.spark, files, FILE_SCHEMA)

    def read(self, service: Service, months: Iterable[date]) -> DataFrame:
        """Read the given months' files, matching columns to the service's schema by name."""
        staged_files = self.files(service)
        paths = [staged_files.get(month, self.path(service, month)) for month in months]
        df = read_by_name(self.spark, paths, service.schema)
        month = _extract_file_month(_extract_file_stem("source_file", service))
        return df.withColumn("file_month", month).drop("source_file")

    def stream(self, service: Service) -> DataFrame:
        """Stream the service's files as they arrive, using its fixed schema.

        Duplicate files for a month are rejected. To enforce this while running, new files must be
        for a new month and share the prefix of the latest file at startup. Any other file fails the
        query before its rows are written, and is ingested after a restart unless it is a duplicate.
        """
        files = self.files(service)
        known_stems = [PurePosixPath(path).stem for _, path in sorted(files.items())]
        prefix = known_stems[-1].rpartition("_")[0] if known_stems else service.name
        stem = F.col("_stem")
        month = _extract_file_month(F.col("_stem"))
        expected_stem = F.concat(
            F.lit(f"{prefix}_"), F.regexp_replace(month.cast("string"), "-01$", "")
        )
        is_unique_for_month = stem.isin(known_stems) | (
            stem == expected_stem
        ) & ~in_partitions("file_month", files)
        duplicate_error = F.raise_error(
            F.concat(stem, F.lit(" may be for the same month as another file"))
        )

        reader = create_file_stream_reader(self.spark, self.max_batch_bytes).schema(
            service.schema
        )
        return (
            reader.parquet(
                f"{self.root}/{{{','.join(service.file_prefixes)}}}_*.parquet"
            )
            .withColumn("_stem", _extract_file_stem("_metadata.file_path", service))
            .withColumn("file_month", month)
            .filter(F.when(is_unique_for_month, True).otherwise(duplicate_error))
            .drop("_stem")
        )


def parse_file_month(file_name: str, service: Service) -> date | None:
    """Parse the month from a service's Parquet file name, or return ``None`` for any other name."""
    prefixes = "|".join(service.file_prefixes)
    match = re.fullmatch(
        rf"(?:{prefixes})_(?:\w+_)?(\d{{4}}-\d\d)(-\d\d)?\.parquet", file_name
    )
    return match and date.fromisoformat(match[1] + (match[2] or "-01"))


def create_file_stream_reader(
    spark: SparkSession, max_batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that tracks processed files indefinitely.

    By default Spark tracks file names for a week, after which a redelivered file is reloaded and a
    file with an old modification time is skipped. ``max_batch_bytes`` splits a backlog into
    micro-batches, oldest files first, so an interruption loses at most one batch of progress.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )


def _extract_file_stem(path_column: str, service: Service) -> Column:
    """Extract the monthly file's stem, starting at the last service prefix in the path."""
    path_suffixes = (
        F.concat(F.lit(f"{prefix}_"), F.substring_index(path_column, f"/{prefix}_", -1))
        for prefix in service.file_prefixes
    )
    shortest_suffix = reduce(
        lambda a, b: F.when(F.length(a) <= F.length(b), a).otherwise(b), path_suffixes
    )
    return F.substring_index(shortest_suffix, ".parquet", 1)


def _extract_file_month(stem: Column) -> Column:
    return F.substring_index(stem, "_", -1).cast("date")
