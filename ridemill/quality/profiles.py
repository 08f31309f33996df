"""Profiles of the raw tables, used to detect data-quality issues before staging masks them.

``combined_trips`` refers to the output of ``plans.services.union_service_trips``.
"""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField

from ridemill.functions.amounts import is_finite, safe_divide, to_amount, total
from ridemill.functions.clock import month_index
from ridemill.operators.joins import broadcast_if_small
from ridemill.operators.unions import union_by_name
from ridemill.plans.zones import RAW_ZONE_ROLES
from ridemill.schemas import BIGINT, DOUBLE, TEXT, TIME, Service, build_schema
from ridemill.session import create_local_df

# The charges that make up a taxi trip's total. Each service has only one of the last two.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "ehail_fee",
    "airport_fee",
)

# One struct field per data type, so that all columns unpivot into one DataFrame without a cast.
_VALUE_FIELDS = {"integer": BIGINT, "real": DOUBLE, "time": TIME, "text": TEXT}


def count_nulls(trips: DataFrame, service: Service) -> DataFrame:
    """Count nulls per column and monthly file. A ``null_share`` of 1 indicates a missing column."""
    columns = service.schema.names
    non_null_counts = trips.groupBy("file_month").agg(
        F.count("*").alias("row_count"),
        *(F.count(name).alias(name) for name in columns),
    )
    null_count = F.col("row_count") - F.col("filled")
    return non_null_counts.unpivot(
        ["file_month", "row_count"], columns, "column_name", "filled"
    ).select(
        F.lit(service.name).alias("service_type"),
        "file_month",
        "column_name",
        "row_count",
        null_count.alias("null_count"),
        safe_divide(null_count, "row_count").alias("null_share"),
    )


def profile_columns(trips: DataFrame, service: Service) -> DataFrame:
    """Compute each column's non-null count, distinct count, top value frequency and range.

    Values are pre-aggregated before the shuffle and all metrics derive from those counts, so one
    scan covers every column, and even a heavily skewed value shuffles only one row per task.
    """

    def to_value_struct(field: StructField) -> Column:
        typed_values = (
            (
                F.col(field.name)
                if field.dataType == dtype
                else F.lit(None).cast(dtype)
            ).alias(name)
            for name, dtype in _VALUE_FIELDS.items()
        )
        return F.struct(F.lit(field.name).alias("column_name"), *typed_values)

    value_counts = (
        trips.select(F.inline(F.array(*map(to_value_struct, service.schema))))
        .filter(reduce(operator.or_, map(F.isnotnull, _VALUE_FIELDS)))
        .groupBy("column_name", *_VALUE_FIELDS)
        .count()
    )
    declared_columns = create_local_df(
        trips.sparkSession,
        [(field.name, field.dataType in (BIGINT, DOUBLE)) for field in service.schema],
        build_schema(column_name=TEXT, is_numeric=BooleanType()),
    )
    number = F.coalesce(
        F.col("integer").cast("double"), F.when(is_finite("real"), F.col("real"))
    )
    grouped = union_by_name([value_counts, declared_columns]).groupBy(
        F.lit(service.name).alias("service_type"), "column_name"
    )
    return grouped.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("value_rows"),
        F.count("count").alias("distinct_values"),
        F.coalesce(F.max("count"), F.lit(0)).alias("top_value_rows"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.sum(
            F.when(number != F.rint(number), F.col("count")).when(
                F.col("is_numeric"), 0
            )
        ).alias("fractional_rows"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.max(F.length("text")).alias("max_length"),
    )


def find_duplicate_keys(trips: DataFrame, service: Service) -> DataFrame:
    """Find duplicate business keys. One version means exact duplicates; more means a conflict."""
    versions = (
        trips.filter(F.isnotnull(service.provider))
        .groupBy(service.schema.names)
        .agg(
            F.count("*").alias("copies"),
            F.min("file_month").alias("first_seen"),
            F.max("file_month").alias("last_seen"),
        )
    )
    key_stats = versions.groupBy(*service.business_key).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("version_count"),
        F.min("first_seen").alias("first_file_month"),
        F.max("last_seen").alias("last_file_month"),
    )
    return key_stats.filter("row_count > 1").select(
        F.lit(service.name).alias("service_type"),
        F.col(service.provider).cast("string").alias("provider"),
        F.col(service.pickup).alias("pickup_datetime"),
        "row_count",
        "version_count",
        "first_file_month",
        "last_file_month",
    )


def unpivot_trip_zones(combined_trips: DataFrame) -> DataFrame:
    """Unpivot each trip into a pickup and a dropoff row with ``zone_role`` and ``locationid``."""
    zone_cols = [F.col(column).alias(role) for role, column in RAW_ZONE_ROLES.items()]
    return combined_trips.unpivot(
        ["service_type", "file_month"], zone_cols, "zone_role", "locationid"
    )


def find_orphan_zone_ids(combined_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find trip zone ids missing from the zone lookup. Ids are aggregated before the anti join."""
    zone_usage = (
        unpivot_trip_zones(combined_trips)
        .filter("locationid IS NOT NULL")
        .groupBy("service_type", "zone_role", "locationid")
        .agg(
            F.count("*").alias("row_count"),
            F.min("file_month").alias("first_file_month"),
            F.max("file_month").alias("last_file_month"),
        )
    )
    zone_ids = broadcast_if_small(zones.select("locationid"))
    return zone_usage.join(zone_ids, "locationid", "anti").select(zone_usage.columns)


def count_unaccepted_values(
    combined_trips: DataFrame, column: str, accepted: Collection
) -> DataFrame:
    """Count rows per monthly file for each value not in ``accepted``. Nulls are ignored."""
    return (
        combined_trips.filter(F.isnotnull(column) & ~F.col(column).isin(list(accepted)))
        .groupBy("service_type", "file_month", column)
        .agg(F.count("*").alias("row_count"))
    )


def compute_reporting_lags(combined_trips: DataFrame) -> DataFrame:
    """Count each file's rows by the lag from pickup month to file month; positive means late."""
    lag = month_index("file_month") - month_index("pickup_datetime")
    file_row_count = F.sum("row_count").over(
        Window.partitionBy("service_type", "file_month")
    )
    return (
        combined_trips.groupBy("service_type", "file_month", lag.alias("lag_months"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("file_share", safe_divide("row_count", file_row_count))
    )


def compute_total_discrepancies(combined_trips: DataFrame) -> DataFrame:
    """Compare taxi trip totals with the sum of their charges, aggregated per vendor and file."""
    zero = F.lit(0)
    charge_sum = reduce(
        operator.add, (F.coalesce(to_amount(charge), zero) for charge in CHARGE_COLUMNS)
    )
    discrepancy = F.col("gap")
    return (
        combined_trips.withColumn("gap", to_amount("total_amount") - charge_sum)
        .groupBy("service_type", "vendorid", "file_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(discrepancy.isNull()).alias("null_totals"),
            F.count_if(discrepancy > 0).alias("over_rows"),
            F.count_if(discrepancy < 0).alias("under_rows"),
            F.coalesce(total(discrepancy), zero).alias("net_gap"),
            F.coalesce(total(F.abs(discrepancy)), zero).alias("absolute_gap"),
        )
    )
