"""A warehouse backed by a directory of named Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemill import schemas, storage
from ridemill.sources.catalog import Catalog
from ridemill.sources.journal import ProcessedFileLog, BatchJournal
from ridemill.sources.parquet_files import read_with_schema, read_if_present
from ridemill.sources.partitions import rebalance_partitions, replace_partitions

# The zone lookup columns that fact tables depend on.
_ZONE_NAME_COLUMNS = ("locationid", "borough", "zone")
_SOURCE_VERSION_PREFIX = "_built_from_"


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at ``<root>/<name>.parquet``, each a single file or a directory.

    Tables written with ``replace`` can be queried by name in SQL: as catalog tables if
    ``database`` is set, otherwise as temporary views.
    """

    spark: SparkSession
    root: str
    database: str | None = None

    @classmethod
    def for_output(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Return the warehouse at ``root``, or a new one in the shared scratch directory."""
        return cls(spark, root or storage.new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return a table's path."""
        return f"{self.root}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Check whether a table exists."""
        return storage.exists(self.spark, self.path(name))

    def fingerprint(self, names: Sequence[str], settings: str = "") -> str:
        """Compute a digest that changes whenever the settings or any of the tables' files do."""
        return storage.fingerprint(
            self.spark, [self.path(name) for name in names], settings
        )

    def built_from(self, name: str) -> str | None:
        """Return the source fingerprint recorded when the table was last replaced, if any."""
        markers = storage.find(
            self.spark, f"{self.path(name)}/{_SOURCE_VERSION_PREFIX}*"
        )
        return markers[0].rpartition(_SOURCE_VERSION_PREFIX)[2] if markers else None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with the given schema and column order, or infer the schema if omitted."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        return read_with_schema(self.spark, [self.path(name)], schema)

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return read_if_present(self.spark, self.path(name), schema)

    def trips(self, service: schemas.Service) -> DataFrame:
        """Read a service's raw trips."""
        return self.read(service.table, service.table_schema)

    def zones(self) -> DataFrame:
        """Read the current zone lookup table."""
        return self.read("zone_lookup", schemas.ZONE_SCHEMA)

    def trip_lines(self) -> DataFrame:
        """Read the archived text lines of the trip CSV exports."""
        return self.read("trip_csv_lines", schemas.TRIP_LINE_SCHEMA)

    def zone_lines(self) -> DataFrame:
        """Read the archived text lines of the zone lookup releases."""
        return self.read("zone_csv_lines", schemas.ZONE_LINE_SCHEMA)

    def deliveries(self) -> DataFrame:
        """Read the log of monthly files delivered to the staging area."""
        return self.read("staged_files", schemas.DELIVERY_SCHEMA)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        built_from: str | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Write a new table version to a staging path, swap it in, and read it back.

        A failed write leaves the previous version intact, and ``df`` may read from it. That version
        is retained in ``_versions`` for rollback. ``built_from`` is a fingerprint of the sources.
        Set ``gather=False`` to skip rebalancing if rows are already clustered by partition.
        """
        version_path = (
            f"{self.root}/_versions/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )
        output_df = (
            rebalance_partitions(df, *partition_by) if partition_by and gather else df
        )
        output_df.write.parquet(f"{version_path}-new", partitionBy=list(partition_by))
        if built_from:
            storage.create_marker(
                self.spark, f"{version_path}-new/{_SOURCE_VERSION_PREFIX}{built_from}"
            )
        if self.has(name):
            storage.move(self.spark, self.path(name), f"{version_path}-replaced")
        storage.move(self.spark, f"{version_path}-new", self.path(name))

        stored_df = self.read(name, df.schema)
        if not self.database:
            return register_view(name, stored_df)
        Catalog(self.spark, self.database).point(
            name, self.path(name), df.schema, partition_by
        )
        return stored_df

    def claim(self, name: str, job: str, zones: DataFrame | None = None) -> None:
        """Register ``job`` as an incremental table's owner, optionally pinning the zone lookup."""
        if zones is not None:
            (digest,) = zones.agg(
                F.hex(F.bit_xor(F.xxhash64(*_ZONE_NAME_COLUMNS)))
            ).first()
            job = f"{job}-with-zones-{digest}"
        storage.claim(self.spark, self.root, name, job)

    def ledger(self, name: str) -> ProcessedFileLog:
        """Return the log of monthly files loaded into a table."""
        return ProcessedFileLog(self.spark, self.path(f"{name}_files"))

    def journal(self, name: str, partition_by: str) -> BatchJournal:
        """Return the batch journal of a partitioned table."""
        return BatchJournal(self.spark, self.path(f"{name}_journal"), partition_by)

    def merge(
        self,
        name: str,
        batch_df: DataFrame,
        batch_id: int,
        partition_by: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge a batch of aggregates into a table, applying inserts, updates and deletes.

        The batch is first recorded in the table's journal. The affected partitions are then
        rebuilt: ``transform`` receives their journal rows and returns their new contents. Both
        steps overwrite and neither reads the target table, so replaying a batch is idempotent.
        """
        entry = self.journal(name, partition_by).record(batch_df, batch_id)
        rebuilt_df = rebalance_partitions(transform(entry.history), partition_by)
        replace_partitions(rebuilt_df, self.path(name), partition_by, entry.partitions)


def register_view(name: str, df: DataFrame) -> DataFrame:
    """Register a DataFrame as a temporary view without evaluating it."""
    df.createOrReplaceTempView(name)
    return df
