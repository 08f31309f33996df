"""Persistent state for incremental jobs: the files and batches already processed."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemill import storage
from ridemill.operators.unions import union_by_position
from ridemill.schemas import BIGINT, DATE, TEXT, Service, build_schema
from ridemill.session import create_local_df
from ridemill.sources.parquet_files import read_with_schema
from ridemill.sources.partitions import (
    append_partitions,
    rebalance_partitions,
    in_partitions,
    collect_partition_values,
)

# A monthly file is identified by (service name, month).
MonthlyFile = tuple[str, date]
FILE_SCHEMA = build_schema(service=TEXT, file_month=DATE)

# Prefix of a snapshot's commit marker. The suffix is the last batch ID in the snapshot.
_THROUGH_MARKER_PREFIX = "_through_"


def collect_monthly_files(log_df: DataFrame) -> set[MonthlyFile]:
    """Collect the distinct ``(service, file_month)`` pairs, only a few per calendar month."""
    return {tuple(row) for row in log_df.select(FILE_SCHEMA.names).distinct().collect()}


def collect_source_files(
    trips_by_service: Mapping[Service, DataFrame],
) -> set[MonthlyFile]:
    """Collect the monthly files that the given source tables were loaded from."""
    file_dfs = (
        trips.select(F.lit(service.name).alias("service"), "file_month")
        for service, trips in trips_by_service.items()
    )
    return collect_monthly_files(union_by_position(file_dfs))


def get_service_months(service: Service, files: Collection[MonthlyFile]) -> list[date]:
    """Return the sorted months of the given service's files."""
    return sorted(month for name, month in files if name == service.name)


@dataclass(frozen=True)
class ProcessedFileLog:
    """Log of the monthly files that a job has fully processed."""

    spark: SparkSession
    path: str

    def files(self) -> set[MonthlyFile]:
        """Return all files recorded so far."""
        if not storage.exists(self.spark, self.path):
            return set()
        return set(
            map(tuple, read_with_schema(self.spark, [self.path], FILE_SCHEMA).collect())
        )

    def add(self, files: Collection[MonthlyFile]) -> None:
        """Record files as processed, writing a single part file so the append is atomic."""
        if files:
            entries = create_local_df(self.spark, sorted(files), FILE_SCHEMA)
            entries.coalesce(1).write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class BatchJournal:
    """Batch history for a table with one partition column, stored as ``<path>/batch_id=<id>``.

    Any table partition can be rebuilt from the journal, so a job can safely be interrupted at any
    point and replay its last batch. Batches are written unpartitioned: a few outlier rows would
    each create a small file, and Parquet statistics already provide data skipping.
    As batches accumulate, use ``compact`` so that reads do not have to open all of them.
    """

    spark: SparkSession
    path: str
    partition_by: str

    def is_first_attempt(self, batch_id: int) -> bool:
        """Mark a batch as attempted, returning ``False`` if it was already marked."""
        return storage.create_marker(self.spark, f"{self.path}/_attempted/{batch_id}")

    def record(self, batch_df: DataFrame, batch_id: int) -> JournalEntry:
        """Write a batch to the journal, overwriting any previous attempt."""
        if any(batch_id <= last_id for last_id, _ in self._snapshots()):
            raise ValueError(
                f"batch {batch_id} of {self.path} is settled and cannot be replayed"
            )
        batch_path = self._folder(batch_id)

        def collect_batch_partitions() -> list:
            stored_df = read_with_schema(self.spark, [batch_path], batch_df.schema)
            return collect_partition_values(stored_df, self.partition_by)

        previous_partitions = (
            collect_batch_partitions() if storage.exists(self.spark, batch_path) else []
        )
        batch_df.write.parquet(batch_path, mode="overwrite")
        affected_partitions = list({*previous_partitions, *collect_batch_partitions()})
        history = self.read(batch_df.schema, batch_id)
        return JournalEntry(
            batch_id,
            affected_partitions,
            history.filter(in_partitions(self.partition_by, affected_partitions)),
        )

    def read(self, schema: StructType, max_batch_id: int) -> DataFrame:
        """Read all batches up to and including ``max_batch_id``, with a ``batch_id`` column."""
        schema = build_schema(*schema, batch_id=BIGINT)
        last_compacted_id, snapshot_path = max(self._snapshots(), default=(-1, None))
        dfs = (
            [read_with_schema(self.spark, [snapshot_path], schema)]
            if snapshot_path
            else []
        )
        if uncompacted_paths := [
            self._folder(batch_id)
            for batch_id in self._batch_ids()
            if last_compacted_id < batch_id <= max_batch_id
        ]:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            dfs.append(reader.parquet(*uncompacted_paths).select(schema.names))
        df = union_by_position(dfs or [create_local_df(self.spark, [], schema)])
        return df.filter(F.col("batch_id") <= max_batch_id)

    def compact(self, *sort_by: str) -> list[str]:
        """Compact all batches into one snapshot, except the latest, which may still be replayed.

        The snapshot is partitioned to allow partition pruning. It only becomes visible once its
        commit marker is written, so compaction can safely be interrupted at any point.
        Returns the obsolete directories without deleting them.
        """
        last_compacted_id, _ = max(self._snapshots(), default=(-1, None))
        if uncompacted_ids := [
            batch_id
            for batch_id in self._batch_ids()[:-1]
            if batch_id > last_compacted_id
        ]:
            last_compacted_id, snapshot_path = (
                uncompacted_ids[-1],
                f"{self.path}/_snapshots/{uuid.uuid4().hex}",
            )
            df = self.read(
                self.spark.read.parquet(self._folder(last_compacted_id)).schema,
                last_compacted_id,
            )
            df = rebalance_partitions(df, self.partition_by)
            sorted_df = df.sortWithinPartitions(self.partition_by, *sort_by)
            append_partitions(sorted_df, snapshot_path, self.partition_by)
            storage.create_marker(
                self.spark,
                f"{snapshot_path}/{_THROUGH_MARKER_PREFIX}{last_compacted_id}",
            )
        compacted_paths = [
            self._folder(batch_id)
            for batch_id in self._batch_ids()
            if batch_id <= last_compacted_id
        ]
        return compacted_paths + [path for _, path in self._snapshots()[:-1]]

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def _batch_ids(self) -> list[int]:
        names = storage.list_names(self.spark, self.path)
        return sorted(int(name.removeprefix("batch_id=")) for name in names)

    def _snapshots(self) -> list[tuple[int, str]]:
        """Return the last batch ID and path of each committed snapshot, oldest first."""
        markers = storage.find(
            self.spark, f"{self.path}/_snapshots/*/{_THROUGH_MARKER_PREFIX}*"
        )
        marker_parts = (
            marker.rpartition(f"/{_THROUGH_MARKER_PREFIX}") for marker in markers
        )
        return sorted((int(last_id), path) for path, _, last_id in marker_parts)


@dataclass(frozen=True)
class JournalEntry:
    """A recorded batch, the ``partitions`` affected by any attempt, and their ``history``."""

    batch_id: int
    partitions: list
    history: DataFrame

    def rows(self) -> DataFrame:
        """Return the rows of this batch."""
        return self.history.filter(F.col("batch_id") == self.batch_id).drop("batch_id")

    def earlier_rows(self) -> DataFrame | None:
        """Return earlier batches' rows in the affected partitions, or ``None`` for batch 0."""
        if self.batch_id == 0:
            return None
        return self.history.filter(F.col("batch_id") < self.batch_id).drop("batch_id")
