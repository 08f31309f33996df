"""Validate delivered file schemas against declared schemas before loading."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemill.operators.joins import broadcast_if_small
from ridemill.schemas import TEXT, build_schema
from ridemill.session import create_local_df


def compare_schemas(
    deliveries: DataFrame, declared_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return one status row per delivery for each column in its file schema or declared schema.

    ``declared_schemas`` maps service names to schemas. The status is ``ok``, ``widens`` (lossless
    upcast), ``mismatch``, ``missing`` from the file or ``extra`` in it. Column names are compared
    in lower case. If a file has duplicate column names, the first is used.
    """
    join_keys = ["delivery_id", "column_name"]
    declared_columns = create_local_df(
        deliveries.sparkSession,
        [
            (service, field.name.lower(), field.dataType.simpleString())
            for service, schema in declared_schemas.items()
            for field in schema
        ],
        build_schema(service=TEXT, column_name=TEXT, declared_type=TEXT),
    )
    expected = deliveries.join(broadcast_if_small(declared_columns), "service")
    actual = (
        deliveries.filter(F.col("service").isin(list(declared_schemas)))
        .select("delivery_id", F.posexplode("file_columns").alias("position", "entry"))
        .filter("entry.column_name IS NOT NULL")
        .groupBy("delivery_id", F.lower("entry.column_name").alias("column_name"))
        .agg(F.min_by("entry", "position").alias("entry"))
    )
    status = F.expr("""
        CASE
            WHEN entry IS NULL THEN 'missing'
            WHEN declared_type IS NULL THEN 'extra'
            WHEN entry.column_type = declared_type THEN 'ok'
            WHEN entry.column_type = 'int' AND declared_type IN ('bigint', 'double') THEN 'widens'
            ELSE 'mismatch'
        END
        """)
    return expected.join(actual, join_keys, "full").select(
        *join_keys,
        "declared_type",
        F.col("entry.column_type").alias("file_type"),
        status.alias("status"),
    )
