"""Warehouse models updated incrementally from the staging area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridemill.functions.clock import truncate_to_month
from ridemill.operators.prefilters import prefilter_by_keys
from ridemill.operators.unions import union_by_name
from ridemill.plans import layouts
from ridemill.plans.changes import MONTH_COLUMN, deduplicate_trips, taxi_rows
from ridemill.plans.incremental_mart import MART_TABLE, update_mart
from ridemill.plans.staging import distinct_trips, normalize_fhv_trips
from ridemill.schemas import DATE, FHV, TAXIS, build_schema
from ridemill.sources.parquet_files import read_if_present
from ridemill.sources.partitions import (
    append_partitions,
    rebalance_partitions,
    in_partitions,
    collect_partition_values,
)
from ridemill.sources.stage import Stage
from ridemill.sources.warehouse import Warehouse
from ridemill.storage import temporary_table
from ridemill.streaming.control import start

FHV_STAGING_TABLE = "stg_fhv_by_month"
TAXI_ROWS_TABLE = "taxi_rows"

_STORED_KEYS_SCHEMA = build_schema(
    *(FHV.schema[name] for name in FHV.business_key), **{MONTH_COLUMN: DATE}
)


def start_fhv_staging(
    warehouse: Warehouse, stage: Stage, every: str | None = None
) -> list[StreamingQuery]:
    """Write the first occurrence of each for-hire trip to an append-only staging table.

    Duplicates can arrive arbitrarily late, so keys can never expire. To avoid holding every key in
    the state store, each batch is deduplicated against candidate keys from the target table, with
    existing rows taking precedence. This also makes batch replays idempotent.
    """
    path = warehouse.path(FHV_STAGING_TABLE)
    month = truncate_to_month(FHV.pickup)

    def append_new_trips(batch: DataFrame, _batch_id: int) -> None:
        incoming = batch.select(
            F.lit(True).alias("is_new"), *FHV.schema.names, month.alias(MONTH_COLUMN)
        )
        stored_keys = read_if_present(batch.sparkSession, path, _STORED_KEYS_SCHEMA)
        with temporary_table(
            incoming.select(_STORED_KEYS_SCHEMA.names), "new-keys"
        ) as batch_keys:
            stored_keys = stored_keys.filter(
                in_partitions(
                    MONTH_COLUMN, collect_partition_values(batch_keys, MONTH_COLUMN)
                )
            )
            candidate_keys = prefilter_by_keys(
                stored_keys, batch_keys, FHV.business_key, FHV.pickup
            )
            combined = union_by_name(
                [incoming, candidate_keys.withColumn("is_new", F.lit(False))]
            )
            new_trips = rebalance_partitions(
                distinct_trips(combined, FHV).filter("is_new"), MONTH_COLUMN
            )
            append_partitions(
                normalize_fhv_trips(new_trips).withColumn(MONTH_COLUMN, month),
                path,
                MONTH_COLUMN,
            )

    writer = stage.stream(FHV).writeStream.foreachBatch(append_new_trips)
    return [start(writer, warehouse.root, FHV_STAGING_TABLE, every)]


def read_staged_fhv_trips(warehouse: Warehouse) -> DataFrame:
    """Read the for-hire trips currently in the staging table."""
    return warehouse.read_or_empty(FHV_STAGING_TABLE, layouts.STAGED_FHV_SCHEMA)


def start_revenue_mart(
    warehouse: Warehouse,
    stage: Stage,
    every: str | None = None,
    zones: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Keep ``incremental_mart.read_mart`` equal to a full rebuild from all taxi files received.

    A restated trip must be retracted from its previous group, which a streaming aggregation cannot
    do, and no watermark bounds how late it can arrive. Each batch's deduplicated rows are therefore
    recorded in a journal, where later batches look up their keys. ``zones`` overrides the
    warehouse's zone lookup table.
    """
    zones = warehouse.zones() if zones is None else zones
    warehouse.claim(MART_TABLE, "stream", zones)
    journal = warehouse.journal(TAXI_ROWS_TABLE, MONTH_COLUMN)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        entry = journal.record(deduplicate_trips(batch), batch_id)
        update_mart(warehouse, entry.rows(), entry.earlier_rows(), batch_id, zones)

    trips = taxi_rows({service: stage.stream(service) for service in TAXIS})
    return [
        start(
            trips.writeStream.foreachBatch(apply_batch),
            warehouse.root,
            MART_TABLE,
            every,
        )
    ]
