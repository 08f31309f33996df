"""CSV parsing for DataFrames of numbered text lines.

Lines are read from an archive table, or directly from files via ``csv_files``. Each row
retains its source position and raw text for auditing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemill.functions.text import field_at, parse_strict, split_csv_line
from ridemill.operators.joins import broadcast_if_small
from ridemill.schemas import TEXT, ZONE_SCHEMA, Service
from ridemill.storage import materialize

NOT_BLANK = "trim(line_text) != ''"


def extract_relative_path(path_column: str, service: Service) -> Column:
    """Extract the file path relative to the service directory."""
    return F.substring_index(path_column, f"/{service.name}/", -1)


def extract_partition_columns(path_column: str, service: Service) -> dict[str, Column]:
    """Derive ``lake_year`` and ``lake_month`` from the file path, not from pickup times."""

    def parse_partition_value(depth: int) -> Column:
        path_prefix = F.substring_index(
            extract_relative_path(path_column, service), "/", depth
        )
        return F.substring_index(
            F.substring_index(path_prefix, "/", -1), "=", -1
        ).try_cast("int")

    return {
        "lake_year": parse_partition_value(1),
        "lake_month": parse_partition_value(2),
    }


def split_headers_and_data(
    lines: DataFrame, file_column: str = "file_path"
) -> tuple[DataFrame, DataFrame]:
    """Split lines into headers (the first line of each file) and non-blank data lines."""
    header_keys = lines.groupBy(file_column).agg(F.min("line_no").alias("line_no"))
    header_keys = broadcast_if_small(materialize(header_keys, "first-lines"))
    join_keys = [file_column, "line_no"]
    data_lines = lines.filter(NOT_BLANK).join(header_keys, join_keys, "anti")
    return lines.join(header_keys, join_keys, "semi"), data_lines


def filter_data_lines(lines: DataFrame, file_column: str = "file_path") -> DataFrame:
    """Drop headers and blank lines."""
    return split_headers_and_data(lines, file_column)[1]


def filter_service_lines(lines: DataFrame, service: Service) -> DataFrame:
    """Keep only the lines from the given service's exports."""
    return lines.filter(F.col("file_path").startswith(f"raw/{service.name}/"))


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each CSV line into a ``fields`` array column."""
    return lines.withColumn("fields", split_csv_line("line_text"))


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add ``fields`` and parse it by position into the columns of ``schema``.

    Empty, missing or unparsable fields become null; no rows are dropped.
    """
    parsed_columns = {
        field.name: (
            field_at("fields", position)
            if field.dataType == TEXT
            else parse_strict(F.get("fields", position), field.dataType)
        )
        for position, field in enumerate(schema)
    }
    return with_fields(lines).withColumns(parsed_columns)


def parse_trip_lines(lines: DataFrame, service: Service) -> DataFrame:
    """Add ``fields``, typed trip columns and year/month partition columns to data lines."""
    return parse_lines(
        lines.withColumns(extract_partition_columns("file_path", service)),
        service.csv_schema,
    )


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse the archived zone lookup releases, keeping ``release_no`` and ``line_no``."""
    stripped_lines = lines.withColumn(
        "line_text", F.regexp_replace("line_text", r"\r\z", "")
    )
    zones = parse_lines(filter_data_lines(stripped_lines, "release_no"), ZONE_SCHEMA)
    return zones.drop("line_text", "fields")
