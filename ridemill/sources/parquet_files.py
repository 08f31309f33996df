"""Parquet readers that handle schema drift."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField, StructType

from ridemill.functions.amounts import round_to_bigint
from ridemill.operators.unions import union_by_position
from ridemill.schemas import BIGINT, TEXT, build_schema
from ridemill.session import run_concurrently, create_local_df
from ridemill.storage import exists


def read_with_schema(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read files or globs with an explicit schema, skipping schema inference from footers.

    Narrower numeric types are widened, missing columns are null and extra columns are not read. A
    type that cannot be widened fails the scan with an error naming the file, column and both types.
    """
    df = spark.read.schema(schema).parquet(*paths)
    return df if df.columns == schema.names else df.select(schema.names)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an incrementally loaded table, or return an empty DataFrame before its first write."""
    if not exists(spark, path):
        return create_local_df(spark, [], schema)
    return read_with_schema(spark, [path], schema)


def read_by_name(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read each file with its own schema, conform it to ``schema`` and add ``source_file``.

    Columns are matched by name, ignoring case and position. Missing columns are null, extra columns
    are dropped and mismatched types are cast. Files with the same column names and types share one
    scan, so the plan grows with the number of distinct schemas rather than the number of files.
    """
    if not paths:
        return create_local_df(spark, [], build_schema(*schema, source_file=TEXT))
    file_schemas = run_concurrently(
        spark, lambda path: spark.read.parquet(path).schema, paths
    )
    paths_by_schema = defaultdict(list)
    for path, file_schema in zip(paths, file_schemas):
        paths_by_schema[_resolve_read_schema(file_schema, schema)].append(path)
    return union_by_position(
        _conform_to_schema(read_with_schema(spark, group_paths, read_schema), schema)
        for read_schema, group_paths in paths_by_schema.items()
    )


def _resolve_read_schema(file_schema: StructType, schema: StructType) -> StructType:
    """Return ``schema``, using the file's casing and type for each column present in the file."""
    file_fields = {
        field.name.lower(): StructField(field.name, field.dataType)
        for field in file_schema
    }
    return StructType([file_fields.get(field.name.lower(), field) for field in schema])


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    casts = {
        target_field.name: _cast_field(source_field, target_field)
        for source_field, target_field in zip(df.schema, schema)
        if source_field.dataType != target_field.dataType
    }
    renamed_df = df.select("*", "_metadata.file_path").toDF(
        *schema.names, "source_file"
    )
    return renamed_df.withColumns(casts)


def _cast_field(source_field: StructField, target_field: StructField) -> Column:
    if target_field.dataType == BIGINT and isinstance(
        source_field.dataType, FractionalType
    ):
        return round_to_bigint(target_field.name)
    return F.col(target_field.name).cast(target_field.dataType)
