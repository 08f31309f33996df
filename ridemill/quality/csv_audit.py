"""Audit CSV exports for data that a typed read would corrupt or misinterpret.

``lines`` are data lines with ``file_path`` and ``line_text``, as returned by
``csv_lines.filter_data_lines``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ridemill.functions.codes import payment_description
from ridemill.functions.text import field_at, parse_lenient_integer
from ridemill.operators.unions import union_by_name
from ridemill.schemas import BIGINT, TEXT, Service, build_schema
from ridemill.sources.csv_lines import parse_trip_lines, with_fields
from ridemill.sources.lake import MONTH_COLUMNS, Lake
from ridemill.sources.parquet_files import read_if_present
from ridemill.sources.partitions import rebalance_partitions, overwrite_partitions
from ridemill.storage import temporary_table

QUARANTINE_SCHEMA = build_schema(
    file_path=TEXT,
    line_no=BIGINT,
    reason=TEXT,
    bad_columns=ArrayType(TEXT),
    line_text=TEXT,
)


def inspect_lines(lines: DataFrame, service: Service) -> DataFrame:
    """Parse lines and add a rejection ``reason``.

    For valid lines, both ``reason`` and ``line_text`` are set to null.
    """
    column_names = service.csv_schema.names
    parsed_count_sql = " + ".join(f"int({name} IS NOT NULL)" for name in column_names)
    reason = F.expr(f"""
        CASE
            WHEN size(fields) < {len(column_names)} THEN 'too_few_fields'
            WHEN size(fields) > {len(column_names)} THEN 'too_many_fields'
            WHEN size(array_remove(fields, '')) > {parsed_count_sql} THEN 'bad_value'
        END
        """)
    inspected = (
        parse_trip_lines(lines, service).withColumn("reason", reason).drop("fields")
    )
    return inspected.withColumn(
        "line_text", F.expr("if(reason IS NULL, NULL, line_text)")
    )


def load_checked_lines(
    lines: DataFrame, service: Service, lake: Lake, load_id: int = 0
) -> None:
    """Write valid lines to the lake as typed rows and quarantine invalid lines.

    Lines are parsed once for both outputs. Both are partitioned by ``load_id``, so a new id
    appends and a repeated id overwrites its own partitions.
    """

    def write_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
        output = rebalance_partitions(df, *partition_columns).withColumn(
            "load_id", F.lit(load_id)
        )
        overwrite_partitions(output, path, *partition_columns, "load_id")

    flagged_lines = inspect_lines(lines, service).withColumn(
        "is_bad", F.isnotnull("reason").cast("int")
    )
    with temporary_table(flagged_lines, "inspected-lines", "is_bad") as inspected:
        valid_rows = inspected.filter("is_bad = 0").drop(
            "line_text", "reason", "is_bad"
        )
        write_partitions(
            valid_rows.withColumn("loaded_from", F.lit("csv")),
            lake.path(service),
            *MONTH_COLUMNS,
        )
        invalid_rows = with_fields(inspected.filter("is_bad = 1"))
        quarantine_rows = invalid_rows.select(
            *lines.columns, "reason", _unparseable_columns(service)
        )
        write_partitions(quarantine_rows, lake.quarantine_path(service))


def read_quarantined_lines(lake: Lake, services: Sequence[Service]) -> DataFrame:
    """Read the quarantined lines from all loads. Only archived lines have a ``line_no``."""
    return union_by_name(
        read_if_present(lake.spark, lake.quarantine_path(service), QUARANTINE_SCHEMA)
        for service in services
    )


def profile_raw_codes(
    lines: DataFrame, service: Service, columns: Sequence[str]
) -> DataFrame:
    """Return the count and lenient parse result of each raw value in the given integer columns.

    Aggregation runs first, so each distinct value is parsed once.
    """
    positions = {name: service.csv_schema.names.index(name) for name in columns}
    value_counts = (
        with_fields(lines)
        .select(
            *(
                field_at("fields", position).alias(name)
                for name, position in positions.items()
            )
        )
        .unpivot([], list(columns), "column_name", "raw_text")
        .groupBy("column_name", "raw_text")
        .agg(F.count("*").alias("row_count"))
        .withColumn("parsed_value", parse_lenient_integer("raw_text"))
    )
    is_payment = F.col("column_name") == "payment_type"
    return value_counts.select(
        F.lit(service.name).alias("service_type"),
        "column_name",
        "raw_text",
        "parsed_value",
        F.coalesce("parsed_value", F.lit(0)).alias("value_or_zero"),
        F.when(is_payment, payment_description("parsed_value")).alias("description"),
        "row_count",
    )


def _unparseable_columns(service: Service) -> Column:
    """List columns whose non-empty field parsed to null, on lines with the expected field count."""
    bad_columns_sql = ", ".join(
        f"if({name} IS NULL AND fields[{position}] != '', '{name}', NULL)"
        for position, name in enumerate(service.csv_schema.names)
    )
    bad_columns = F.expr(
        f"if(reason = 'bad_value', array_compact(array({bad_columns_sql})), array())"
    )
    return bad_columns.alias("bad_columns")
