"""Incrementally update the revenue mart without a full recomputation.

Sums and counts are additive and can be retracted. Each batch is aggregated into signed subtotals
per group, and each month of the mart is the sum of these subtotals across batches. Groups are keyed
by zone name, so each mart is tied to one version of the zone lookup. Start a new mart after
changing the lookup.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ridemill.functions.amounts import safe_divide
from ridemill.plans import layouts
from ridemill.plans.changes import (
    IS_NEW_COLUMN,
    MONTH_COLUMN,
    beaten_rows,
    build_trip_facts,
    deduplicate_trips,
    taxi_rows,
)
from ridemill.plans.revenue import MART_DETAILS, MART_KEY
from ridemill.schemas import BIGINT, DATE, TEXT, Service, build_schema
from ridemill.sources.journal import MonthlyFile, get_service_months
from ridemill.sources.partitions import in_partitions
from ridemill.sources.warehouse import Warehouse
from ridemill.storage import temporary_table

logger = logging.getLogger(__name__)

MART_TABLE = "monthly_revenue_by_month"

# 1 for an inserted row, -1 for a retracted row.
_SIGN_COLUMN = "sign"
_GROUP_FIELDS = {MONTH_COLUMN: DATE, "pickup_zone": TEXT, "service_type": TEXT}
# Non-null counts determine when a sum should be null and serve as the denominators for averages.
_MEASURE_FIELDS = {
    "trips": BIGINT,
    **{f"{name}_sum": DecimalType(38, 2) for name in MART_DETAILS},
    **{f"{name}_count": BIGINT for name in MART_DETAILS},
}
_SUBTOTALS_SCHEMA = build_schema(**_GROUP_FIELDS, **_MEASURE_FIELDS)


def read_mart(warehouse: Warehouse) -> DataFrame:
    """Read the incrementally maintained revenue mart."""
    return warehouse.read_or_empty(MART_TABLE, layouts.revenue_mart_schema())


def update_mart(
    warehouse: Warehouse,
    incoming: DataFrame,
    existing: DataFrame | None,
    batch_id: int,
    zones: DataFrame,
) -> None:
    """Apply a batch from ``deduplicate_trips`` to the mart built from ``existing`` rows, if any.

    Only months whose aggregates change are written, and replaying a batch id is idempotent.
    """

    def apply_deltas(deltas: DataFrame) -> None:
        warehouse.merge(
            MART_TABLE,
            _compute_subtotals(build_trip_facts(deltas, zones)),
            batch_id,
            MONTH_COLUMN,
            _merge_subtotals,
        )

    inserts = incoming.withColumn(_SIGN_COLUMN, F.lit(1))
    if existing is None:
        apply_deltas(inserts)
        return
    with beaten_rows(incoming, existing) as superseded:
        apply_deltas(
            inserts.unionByName(
                superseded.drop(IS_NEW_COLUMN).withColumn(_SIGN_COLUMN, F.lit(-1))
            )
        )


def refresh_mart(
    warehouse: Warehouse,
    raw_trips: Mapping[Service, DataFrame],
    files: Collection[MonthlyFile],
    zones: DataFrame,
) -> int:
    """Apply unprocessed monthly files from both taxi source tables to the mart.

    Returns the batch id for use with ``get_changed_groups``. The ledger is updated last and the
    batch id is its file count, so an interrupted refresh is retried with the same id.
    """

    def read_files(selected_files: Collection[MonthlyFile]) -> DataFrame:
        return taxi_rows(
            {
                service: trips.filter(
                    in_partitions(
                        "file_month", get_service_months(service, selected_files)
                    )
                )
                for service, trips in raw_trips.items()
            }
        )

    warehouse.claim(MART_TABLE, "refresh", zones)
    ledger = warehouse.ledger(MART_TABLE)
    applied = ledger.files()
    pending = set(files) - applied
    logger.info(
        "%s holds %d files; adding %d more", MART_TABLE, len(applied), len(pending)
    )
    if pending and not applied:
        update_mart(warehouse, deduplicate_trips(read_files(pending)), None, 0, zones)
    elif pending:
        with temporary_table(
            deduplicate_trips(read_files(pending)), "new-rows"
        ) as incoming:
            update_mart(warehouse, incoming, read_files(applied), len(applied), zones)
    ledger.add(pending)
    return len(applied)


def get_changed_groups(warehouse: Warehouse, batch_id: int) -> DataFrame:
    """Return the groups whose trip count or total changed in a batch, with old and new values."""
    subtotals = warehouse.journal(MART_TABLE, MONTH_COLUMN).read(
        _SUBTOTALS_SCHEMA, batch_id
    )
    agg_exprs = []
    for side, condition in (("old", f"batch_id < {batch_id}"), ("new", "true")):
        trips_sql, count_sql, total_sql = (
            f"sum({name}) FILTER (WHERE {condition})"
            for name in ("trips", "total_amount_count", "total_amount_sum")
        )
        agg_exprs.append(F.expr(f"coalesce({trips_sql}, 0) AS {side}_trips"))
        agg_exprs.append(
            F.expr(f"if({count_sql} > 0, {total_sql}, NULL) AS {side}_total")
        )
    change_type = F.expr(
        "CASE 0 WHEN old_trips THEN 'insert' WHEN new_trips THEN 'delete' END"
    )
    return (
        subtotals.groupBy(*_mart_key_columns())
        .agg(*agg_exprs)
        .filter("old_trips != new_trips OR NOT old_total <=> new_total")
        .withColumn("change_type", F.coalesce(change_type, F.lit("update")))
        .select(
            *MART_KEY, "change_type", "old_trips", "new_trips", "old_total", "new_total"
        )
    )


def _compute_subtotals(signed_facts: DataFrame) -> DataFrame:
    """Aggregate signed facts into subtotals per group, dropping groups with no net change."""
    delta_exprs = {"trips": _SIGN_COLUMN}
    for name in MART_DETAILS:
        # Sum passenger counts as decimals too: a double loses precision when retracting huge values.
        value = f"CAST({name} AS DECIMAL(19))" if name == "passenger_count" else name
        delta_exprs[f"{name}_sum"] = f"if({_SIGN_COLUMN} > 0, {value}, -{value})"
        delta_exprs[f"{name}_count"] = f"if({name} IS NULL, 0, {_SIGN_COLUMN})"
    sums = (
        F.expr(
            f"CAST(sum({delta_exprs[name]}) AS {data_type.simpleString()}) AS {name}"
        )
        for name, data_type in _MEASURE_FIELDS.items()
    )
    is_changed = " OR ".join(f"{name} != 0" for name in _MEASURE_FIELDS)
    return signed_facts.groupBy(*_GROUP_FIELDS).agg(*sums).filter(is_changed)


def _merge_subtotals(subtotals: DataFrame) -> DataFrame:
    """Aggregate the subtotals from all batches into mart rows."""
    sums = (
        F.expr(f"if(sum({charge}_count) > 0, sum({charge}_sum), NULL) AS {name}")
        for charge, name in layouts.REVENUE_SUMS.items()
    )
    means = (
        safe_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
            f"avg_monthly_{name}"
        )
        for name in ("passenger_count", "trip_distance")
    )
    return (
        subtotals.groupBy(MONTH_COLUMN, *_mart_key_columns())
        .agg(*sums, F.sum("trips").alias("total_monthly_trips"), *means)
        .filter("total_monthly_trips > 0")
    )


def _mart_key_columns() -> list[Column]:
    columns = (
        F.col("pickup_zone"),
        F.col(MONTH_COLUMN).cast("timestamp_ntz"),
        F.col("service_type"),
    )
    return [column.alias(name) for column, name in zip(columns, MART_KEY)]
