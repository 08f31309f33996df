"""Data lake of raw trips in Parquet, partitioned by service and source file year and month."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemill import storage
from ridemill.schemas import INT, Service, build_schema
from ridemill.session import run_concurrently, get_shuffle_partitions, create_local_df
from ridemill.sources.csv_lines import extract_partition_columns
from ridemill.sources.partitions import rebalance_partitions, overwrite_partitions

MONTH_COLUMNS = ("lake_year", "lake_month")

_HIVE_FOLDER_FORMAT = "{}/lake_year={}/lake_month={}"
_PLAIN_FOLDER_FORMAT = "{}/{:04}/{:02}"


@dataclass(frozen=True)
class Lake:
    """A data lake laid out as ``<root>/<service>/lake_year=<year>/lake_month=<month>``.

    With ``plain_folders``, a service is written as ``<root>/<service>/<YYYY>/<MM>`` instead. All
    read methods support both layouts, and ``replace_months`` uses the service's existing layout.
    """

    spark: SparkSession
    root: str
    plain_folders: bool = False

    @classmethod
    def for_output(cls, spark: SparkSession, root: str | None = None) -> Lake:
        """Return the lake at ``root``, or a new one in the shared scratch directory."""
        return cls(spark, root or storage.new_scratch_path(spark, "lake"))

    def path(self, service: Service) -> str:
        """Return the service's directory."""
        return f"{self.root}/{service.name}"

    def quarantine_path(self, service: Service) -> str:
        """Return the directory for the service's rejected CSV lines."""
        return f"{self.root}/quarantine/{service.name}"

    def claim(self, service: Service, job: str) -> None:
        """Register ``job`` as the service's only loader, since each uses a different layout."""
        storage.claim(self.spark, self.root, service.name, job)

    def write(self, service: Service, df: DataFrame, overwrite: bool = False) -> None:
        """Write all months of a service, failing if its path exists unless ``overwrite`` is set.

        Each task writes one file per month in its data; see ``repartition_by_month``.
        """
        self.claim(service, "batch-load")
        writer = df.write.partitionBy(*MONTH_COLUMNS).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            self.path(service), mode="overwrite" if overwrite else "errorifexists"
        )
        if self.plain_folders:
            for pattern, width in (("*/lake_month=*", 2), ("lake_year=*", 4)):
                for partition_path in storage.find(
                    self.spark, f"{self.path(service)}/{pattern}"
                ):
                    parent = partition_path.rpartition("/")[0]
                    value = partition_path.rpartition("=")[2]
                    storage.move(
                        self.spark, partition_path, f"{parent}/{value.zfill(width)}"
                    )

    def replace_months(self, service: Service, df: DataFrame) -> None:
        """Overwrite or create the month partitions present in ``df``, leaving others unchanged."""
        self.claim(service, "batch-load")
        if not self._is_plain(service):
            overwrite_partitions(df, self.path(service), *MONTH_COLUMNS)
            return
        with storage.temporary_table(df, "lake-months", *MONTH_COLUMNS) as staged_df:

            def replace_month(month: Row) -> None:
                month_df = staged_df.filter(
                    "lake_year = {} AND lake_month = {}".format(*month)
                )
                partition_path = _PLAIN_FOLDER_FORMAT.format(self.path(service), *month)
                month_df.drop(*MONTH_COLUMNS).write.parquet(
                    partition_path, mode="overwrite"
                )

            months = staged_df.select(*MONTH_COLUMNS).distinct().collect()
            run_concurrently(self.spark, replace_month, months)

    def read(self, service: Service, schema: StructType | None = None) -> DataFrame:
        """Read all rows with their partition columns, inferring the schema if none is given."""
        reader = (
            self.spark.read
            if schema is None
            else self.spark.read.schema(_add_partition_fields(schema))
        )
        if self._is_plain(service):
            return _read_folders(reader, service, self.path(service))
        return reader.parquet(self.path(service))

    def trips(self, service: Service) -> DataFrame:
        """Read all trips with the service's source table schema, however they were loaded.

        Rows from CSV exports have no ``file_month``, so it is derived from their partition.
        """
        reader = self.spark.read.schema(service.table_schema)
        df = _read_folders(reader, service, self.path(service))
        filled_df = df.withColumn(
            "file_month", F.coalesce("file_month", partition_date())
        )
        return filled_df.drop(*MONTH_COLUMNS)

    def read_months(self, service: Service, months: Iterable[date]) -> DataFrame:
        """Read the given months without listing other partitions, skipping missing months."""
        candidate_paths = (
            layout.format(self.path(service), month.year, month.month)
            for month in months
            for layout in (_HIVE_FOLDER_FORMAT, _PLAIN_FOLDER_FORMAT)
        )
        paths = [path for path in candidate_paths if storage.exists(self.spark, path)]
        schema = _add_partition_fields(service.schema)
        if not paths:
            return create_local_df(self.spark, [], schema)
        return _read_folders(self.spark.read.schema(schema), service, *paths)

    def _is_plain(self, service: Service) -> bool:
        year_dirs = storage.list_names(self.spark, self.path(service))
        return any(map(str.isdecimal, year_dirs)) if year_dirs else self.plain_folders


def with_lake_partition_columns(trips: DataFrame) -> DataFrame:
    """Add the ``lake_year`` and ``lake_month`` partition columns, derived from ``file_month``."""
    month = F.col("file_month")
    return trips.withColumns({"lake_year": F.year(month), "lake_month": F.month(month)})


def partition_date() -> Column:
    """Return the first day of the row's partition month, aliased as ``file_month``."""
    return F.make_date(*MONTH_COLUMNS, F.lit(1)).alias("file_month")


def repartition_by_month(
    df: DataFrame, files_per_month: int | None = None
) -> DataFrame:
    """Repartition for ``files_per_month`` evenly sized files per month, or by data size if unset.

    Months map to different tasks, so the write uses the session's full shuffle parallelism. A plain
    ``repartition(n)`` would limit the entire write to n tasks.
    """
    if files_per_month is None:
        return rebalance_partitions(df, *MONTH_COLUMNS)
    if files_per_month < 1:
        raise ValueError("files_per_month must be at least 1")
    num_partitions = max(files_per_month, get_shuffle_partitions(df.sparkSession))
    file_index = (
        F.monotonically_increasing_id() + F.spark_partition_id()
    ) % files_per_month
    month_offset = (
        F.col("lake_year").cast("bigint") * 12 + F.col("lake_month")
    ) * files_per_month
    # Sort first so the round-robin assignment is deterministic across task retries.
    sorted_df = df.sortWithinPartitions(
        *MONTH_COLUMNS, *df.drop(*MONTH_COLUMNS).columns
    )
    assigned_df = sorted_df.withColumn(
        "_task", F.pmod(month_offset + file_index, F.lit(num_partitions)).cast("int")
    )
    return assigned_df.repartitionById(num_partitions, "_task").drop("_task")


def _read_folders(reader: DataFrameReader, service: Service, *paths: str) -> DataFrame:
    df = reader.parquet(*paths, recursiveFileLookup=True)
    return df.withColumns(extract_partition_columns("_metadata.file_path", service))


def _add_partition_fields(schema: StructType) -> StructType:
    return build_schema(*schema, **dict.fromkeys(MONTH_COLUMNS, INT))
