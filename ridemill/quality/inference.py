"""Column type inference for many CSV files at once, from a sample and from all lines.

Spark's own inference gives one schema per read, so comparing files would take one job per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.text import parse_strict, split_csv_line
from ridemill.schemas import BIGINT, TIME
from ridemill.sources.csv_lines import split_headers_and_data

SAMPLE_LINES = 10

# One bit flag per value type. Flags are combined with bitwise OR, so row order does not matter.
_EMPTY = 0
_INTEGER = 1
_DECIMAL = 2
_TIME = 4
_OTHER = 8


def infer_types(lines: DataFrame, sample_lines: int = SAMPLE_LINES) -> DataFrame:
    """Return one row per file and column, with types inferred from a sample and the full file."""
    join_keys = ["file_path", "position"]
    headers, data = split_headers_and_data(lines)
    header_fields = headers.select(
        "file_path",
        F.posexplode(split_csv_line("line_text")).alias("position", "column_name"),
    )
    row_number = F.row_number().over(Window.partitionBy("file_path").orderBy("line_no"))
    sample = data.withColumn("place", row_number).filter(F.col("place") <= sample_lines)
    return (
        header_fields.join(
            _aggregate_type_flags(sample, "sample_kinds"), join_keys, "left"
        )
        .join(_aggregate_type_flags(data, "all_kinds"), join_keys, "left")
        .select(
            "file_path",
            (F.col("position") + 1).alias("column_no"),
            "column_name",
            _type_name("sample_kinds").alias("sample_type"),
            _type_name("all_kinds").alias("full_type"),
        )
        .withColumn("agrees", F.col("sample_type") == F.col("full_type"))
    )


def _aggregate_type_flags(lines: DataFrame, output_col: str) -> DataFrame:
    text = F.col("text")
    type_flag = (
        F.when(text == "", _EMPTY)
        .when(parse_strict(text, BIGINT).isNotNull(), _INTEGER)
        .when(text.rlike(r"\A[+-]?[0-9]++(\.[0-9]++)?\z"), _DECIMAL)
        .when(parse_strict(text, TIME).isNotNull(), _TIME)
        .otherwise(_OTHER)
    )
    values = lines.select(
        "file_path", F.posexplode(split_csv_line("line_text")).alias("position", "text")
    )
    return values.groupBy("file_path", "position").agg(
        F.bit_or(type_flag).alias(output_col)
    )


def _type_name(flags_col: str) -> Column:
    type_flags = F.coalesce(flags_col, F.lit(_EMPTY))
    return (
        F.when(type_flags == _EMPTY, "void")
        .when(type_flags == _INTEGER, "bigint")
        .when(type_flags.isin(_DECIMAL, _INTEGER | _DECIMAL), "double")
        .when(type_flags == _TIME, "timestamp")
        .otherwise("string")
    )
