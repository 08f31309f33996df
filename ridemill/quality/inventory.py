"""Inventory of a landing folder of downloaded trip files, taken before loading.

Monthly Parquet files are identified by name, as in ``fhvhv_tripdata_2021-01.parquet``, and CSV
exports by folder, ``<service>/<YYYY>/<MM>/``, at any depth. Either may be a folder of part files.
Files of the same format are scanned together, and only the file list is collected to the driver.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ridemill import storage
from ridemill.operators.joins import broadcast_if_small
from ridemill.operators.unions import union_by_name
from ridemill.quality.conformance import compare_schemas
from ridemill.quality.inference import infer_types
from ridemill.schemas import (
    ALL_SERVICES,
    BIGINT,
    DATE,
    DELIVERY_SCHEMA,
    INT,
    TAXIS,
    TEXT,
    Service,
    build_schema,
)
from ridemill.session import run_concurrently, create_local_df
from ridemill.sources.csv_files import read_lines
from ridemill.sources.csv_lines import split_headers_and_data
from ridemill.sources.stage import parse_file_month

logger = logging.getLogger(__name__)

PROBLEM_SCHEMA = build_schema(file_path=TEXT, problem=TEXT)

_FILE_SCHEMA = build_schema(
    file_path=TEXT,
    service_type=TEXT,
    file_month=DATE,
    file_format=TEXT,
    declared=ArrayType(TEXT),
)
_COLUMNS_SCHEMA = build_schema(DELIVERY_SCHEMA["file_columns"], file_path=TEXT)
_CONTENT_SCHEMA = build_schema(*_COLUMNS_SCHEMA, row_count=BIGINT)
# Spark error conditions that indicate a bad file rather than a cluster or query failure.
_FILE_ERROR_PATTERN = re.compile(
    "FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|PARQUET_TYPE|COLUMN_ALREADY"
)


@dataclass(frozen=True)
class LandedFile:
    """A recognised file, with its ``path`` relative to the folder and its ordered part paths."""

    path: str
    service: Service
    month: date
    file_format: str
    parts: tuple[str, ...]


class LandingFolder:
    """The files under ``root``. Unrecognised or unreadable files are recorded and skipped."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self._root_path = storage.get_fs_and_path(spark, self.root)[1].toUri().getPath()
        self._problems: dict[str, str] = {}
        listing = spark.read.format("binaryFile").load(
            self.root, recursiveFileLookup=True
        )
        # Scans skip zero-byte files, so those have no URI here.
        uris = listing.select("_metadata.file_path").collect()
        self._uris = {self._within(uri): uri for (uri,) in uris}
        parts_by_file = defaultdict(list)
        for part in map(self._within, listing.inputFiles()):
            if file_info := _parse_file_path(part):
                parts_by_file[file_info].append(part)
            else:
                self._pass_over(part, "unrecognised")
        self.files = [
            LandedFile(
                *file_info,
                tuple(sorted(self._uris.keys() & parts, key=_natural_sort_key)),
            )
            for file_info, parts in parts_by_file.items()
        ]
        for file in self.files:
            if not file.parts:
                self._pass_over(file.path, "unreadable")

    def inventory(self) -> DataFrame:
        """Return each file's service, month, format, row count, columns and missing columns.

        CSV column types are inferred from the file's first ten data lines.
        """
        content_dfs = [
            create_local_df(self.spark, [], _CONTENT_SCHEMA),
            *self._of_readable(self._in_format("parquet"), self._parquet_contents),
            *self._of_readable(self._in_format("csv"), self._csv_contents),
        ]
        file_metadata = [
            (
                file.path,
                file.service.name,
                file.month,
                file.file_format,
                file.service.schema.names,
            )
            for file in self.files
            if file.path not in self._problems
        ]
        actual_cols = F.transform("file_columns.column_name", F.lower)
        return (
            create_local_df(self.spark, file_metadata, _FILE_SCHEMA)
            .join(union_by_name(content_dfs), "file_path", "left")
            .fillna(0, "row_count")
            .withColumn("file_columns", F.coalesce("file_columns", F.array()))
            .select(
                *_FILE_SCHEMA.names[:-1],
                "row_count",
                F.col("file_columns.column_name").alias("column_names"),
                F.col("file_columns.column_type").alias("column_types"),
                F.array_except("declared", actual_cols).alias("missing_columns"),
            )
        )

    def inferred_types(self) -> DataFrame:
        """Infer CSV column types from a ten-line sample and the full file; see ``infer_types``."""

        def infer_file_types(files: Sequence[LandedFile]) -> DataFrame:
            with storage.temporary_table(self._lines(files), "landed-lines") as lines:
                return storage.materialize(infer_types(lines), "inferred-types")

        return union_by_name(
            self._of_readable(self._in_format("csv"), infer_file_types)
            or [infer_file_types([])]
        )

    def problems(self) -> DataFrame:
        """Return the ``unrecognised`` files and those found ``unreadable`` so far."""
        return create_local_df(self.spark, list(self._problems.items()), PROBLEM_SCHEMA)

    def _parquet_contents(self, files: Sequence[LandedFile]) -> DataFrame:
        def read_schema(file: LandedFile) -> tuple[list, str]:
            return self.spark.read.parquet(*self._paths([file])).dtypes, file.path

        schemas = run_concurrently(self.spark, read_schema, files)
        columns = create_local_df(self.spark, schemas, _COLUMNS_SCHEMA)
        df = self.spark.read.schema(build_schema()).parquet(*self._paths(files))
        part_counts = self._by_file(df.groupBy("_metadata.file_path").count(), files)
        row_counts = part_counts.groupBy("file_path").agg(
            F.sum("count").alias("row_count")
        )
        return storage.materialize(
            columns.join(row_counts, "file_path", "left"), "contents"
        )

    def _csv_contents(self, files: Sequence[LandedFile]) -> DataFrame:
        column_info = F.struct(
            "column_no", "column_name", F.col("sample_type").alias("column_type")
        )
        sorted_columns = F.sort_array(F.collect_list(column_info))
        file_columns = F.transform(
            sorted_columns, lambda entry: entry.dropFields("column_no")
        )
        with storage.temporary_table(self._lines(files), "landed-lines") as lines:
            columns = (
                infer_types(lines)
                .groupBy("file_path")
                .agg(file_columns.alias("file_columns"))
            )
            row_counts = lines.groupBy("file_path").agg(
                (F.count("*") - 1).alias("row_count")
            )
            return storage.materialize(
                columns.join(row_counts, "file_path"), "contents"
            )

    def _lines(self, files: Sequence[LandedFile]) -> DataFrame:
        """Read each file's header and data lines, with ``line_no`` ordered across its parts."""
        headers, data = (
            self._by_file(lines, files)
            for lines in split_headers_and_data(
                read_lines(self.spark, self._paths(files))
            )
        )
        line_no = F.struct("part_no", "line_no").alias("line_no")
        return (
            headers.filter("part_no = 0")
            .union(data)
            .select("file_path", line_no, "line_text")
        )

    def _by_file(self, df: DataFrame, files: Sequence[LandedFile]) -> DataFrame:
        """Replace each part's URI in ``file_path`` with its file's path, and add ``part_no``."""
        parts = [
            (self._uris[part], file.path, part_no)
            for file in files
            for part_no, part in enumerate(file.parts)
        ]
        lookup = create_local_df(
            self.spark, parts, build_schema(uri=TEXT, file_path=TEXT, part_no=INT)
        )
        return df.withColumnRenamed("file_path", "uri").join(
            broadcast_if_small(lookup), "uri"
        )

    def _of_readable(
        self,
        files: Sequence[LandedFile],
        inspect: Callable[[Sequence[LandedFile]], DataFrame],
    ) -> list[DataFrame]:
        """Inspect files in one batch, bisecting on file errors to isolate and skip bad files."""
        try:
            return [inspect(files)] if files else []
        except (Py4JJavaError, PySparkException) as exc:
            if not _FILE_ERROR_PATTERN.search(str(exc)):
                raise
        if len(files) == 1:
            self._pass_over(files[0].path, "unreadable")
            return []
        mid = len(files) // 2
        return self._of_readable(files[:mid], inspect) + self._of_readable(
            files[mid:], inspect
        )

    def _in_format(self, file_format: str) -> list[LandedFile]:
        valid_files = (file for file in self.files if file.path not in self._problems)
        return [file for file in valid_files if file.file_format == file_format]

    def _paths(self, files: Sequence[LandedFile]) -> list[str]:
        """Return the full part paths, escaped so that Spark does not expand them as globs."""
        paths = (f"{self.root}/{part}" for file in files for part in file.parts)
        return [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]

    def _within(self, uri: str) -> str:
        return unquote(urlsplit(uri).path).removeprefix(f"{self._root_path}/")

    def _pass_over(self, path: str, problem: str) -> None:
        logger.warning("passing over %s, which is %s", path, problem)
        self._problems[path] = problem


def compare_inventory_schemas(inventory: DataFrame) -> DataFrame:
    """Compare an inventory's Parquet schemas with the declared schemas, per ``file_path``."""
    columns = F.arrays_zip("column_names", "column_types").cast(
        _COLUMNS_SCHEMA[0].dataType
    )
    files = inventory.filter("file_format = 'parquet'").select(
        F.col("file_path").alias("delivery_id"),
        F.col("service_type").alias("service"),
        columns.alias("file_columns"),
    )
    declared_schemas = {service.name: service.schema for service in ALL_SERVICES}
    return compare_schemas(files, declared_schemas).withColumnRenamed(
        "delivery_id", "file_path"
    )


def _parse_file_path(path: str) -> tuple[str, Service, date, str] | None:
    """Parse a file or part path into (file path, service, month, format); None if unrecognised."""
    with suppress(ValueError):
        if parquet_match := re.match(r"(?:[^/]*/)*?([^/]*\.parquet)(?=/|$)", path):
            for service in ALL_SERVICES:
                if month := parse_file_month(parquet_match[1], service):
                    return parquet_match[0], service, month.replace(day=1), "parquet"
            return None
        for service in TAXIS:
            if csv_match := re.match(
                rf"(?:.*/)?{service.name}/(\d{{4}})/(\d\d)/[^/]+", path
            ):
                return (
                    csv_match[0],
                    service,
                    date(int(csv_match[1]), int(csv_match[2]), 1),
                    "csv",
                )
    return None


def _natural_sort_key(path: str) -> list[str | int]:
    return [
        int(token) if token.isdecimal() else token for token in re.split(r"(\d+)", path)
    ]
