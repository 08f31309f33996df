"""Incrementally merge delivered files into the trip fact table.

Stored trips retain the zone names they were merged with, so each table is tied to one version of
the zone lookup. Start a new table after changing the lookup.
"""

from __future__ import annotations

import logging
from calendar import monthrange
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.clock import day_of
from ridemill.operators.joins import broadcast_if_small, join_null_safe
from ridemill.plans import layouts
from ridemill.plans.changes import (
    IS_NEW_COLUMN,
    MONTH_COLUMN,
    TRIP_KEY,
    beaten_rows,
    build_trip_facts,
    deduplicate_trips,
    exclude_trips_from_facts,
    taxi_rows,
)
from ridemill.schemas import DATE, TAXIS, build_schema
from ridemill.sources.journal import collect_monthly_files, get_service_months
from ridemill.sources.partitions import (
    append_partitions,
    rebalance_partitions,
    in_partitions,
    collect_partition_values,
    replace_partitions,
    unsorted_writes,
)
from ridemill.sources.stage import Stage
from ridemill.sources.warehouse import Warehouse
from ridemill.storage import temporary_table

logger = logging.getLogger(__name__)

FACTS_TABLE = "fact_trips_by_week"
# Partition by the Monday of the pickup week, so restating a trip rewrites only that week.
WEEK_COLUMN = "pickup_week"


def read_facts(warehouse: Warehouse) -> DataFrame:
    """Read the incrementally maintained fact table."""
    return warehouse.read_or_empty(FACTS_TABLE, layouts.taxi_facts_schema())


def merge_deliveries(
    warehouse: Warehouse, stage: Stage, deliveries: DataFrame, zones: DataFrame
) -> None:
    """Merge unprocessed taxi files from a delivery log into the fact table.

    The ledger is updated last and the batch id is its file count, so an interrupted run is retried
    with the same id. Redelivered files are skipped.
    """
    warehouse.claim(FACTS_TABLE, "merge", zones)
    ledger = warehouse.ledger(FACTS_TABLE)
    merged = ledger.files()
    delivered = collect_monthly_files(
        deliveries.filter(F.col("service").isin([service.name for service in TAXIS]))
    )
    pending = delivered - merged
    logger.info(
        "%s holds %d files; merging %d more", FACTS_TABLE, len(merged), len(pending)
    )
    if pending:
        raw_trips = {
            service: stage.read(service, get_service_months(service, pending))
            for service in TAXIS
        }
        merge_rows(warehouse, taxi_rows(raw_trips), len(merged), zones)
        ledger.add(pending)


def merge_rows(
    warehouse: Warehouse, batch: DataFrame, batch_id: int, zones: DataFrame
) -> None:
    """Apply a batch of ``taxi_rows`` to the fact table as inserts, updates and deletes.

    New trips are appended; a weekly partition is rewritten only when a stored row is superseded.
    The batch is compared with the journal rather than the facts, because a row with an unknown zone
    is excluded from the facts but still takes precedence over duplicates that sort after it.
    """
    journal = warehouse.journal(FACTS_TABLE, MONTH_COLUMN)
    path = warehouse.path(FACTS_TABLE)
    is_first_attempt = journal.is_first_attempt(batch_id)
    entry = journal.record(deduplicate_trips(batch), batch_id)
    if not is_first_attempt:
        # The interrupted attempt may have left partial writes, so rebuild the affected months.
        logger.warning(
            "batch %d was stopped; remaking %d months", batch_id, len(entry.partitions)
        )
        weeks = _get_overlapping_weeks(entry.partitions)
        history = _with_week(journal.read(batch.schema, batch_id).drop("batch_id"))
        deduped = deduplicate_trips(history.filter(in_partitions(WEEK_COLUMN, weeks)))
        replace_partitions(
            build_trip_facts(rebalance_partitions(deduped, WEEK_COLUMN), zones),
            path,
            WEEK_COLUMN,
            weeks,
        )
        return

    def append_facts(trips: DataFrame) -> None:
        append_partitions(
            build_trip_facts(
                rebalance_partitions(_with_week(trips), WEEK_COLUMN), zones
            ),
            path,
            WEEK_COLUMN,
        )

    incoming = entry.rows()
    existing = entry.earlier_rows()
    if existing is None:
        append_facts(incoming)
        return
    with (
        beaten_rows(incoming, existing) as superseded,
        temporary_table(
            superseded.select(*TRIP_KEY, IS_NEW_COLUMN), "beaten-rows"
        ) as superseded_keys,
    ):
        _delete_trips(warehouse, superseded_keys.filter(~F.col(IS_NEW_COLUMN)))
        append_facts(_exclude_trips(incoming, superseded_keys.filter(IS_NEW_COLUMN)))


def _delete_trips(warehouse: Warehouse, trips: DataFrame) -> None:
    """Delete the given trips by rewriting their weekly partitions."""
    weeks = collect_partition_values(_with_week(trips), WEEK_COLUMN)
    if not weeks:
        return
    existing = warehouse.read(
        FACTS_TABLE, build_schema(*layouts.taxi_facts_schema(), **{WEEK_COLUMN: DATE})
    )
    remaining = exclude_trips_from_facts(
        existing.filter(in_partitions(WEEK_COLUMN, weeks)), trips, WEEK_COLUMN
    )
    with unsorted_writes(warehouse.spark):
        replace_partitions(remaining, warehouse.path(FACTS_TABLE), WEEK_COLUMN, weeks)


def _with_week(df: DataFrame) -> DataFrame:
    return df.withColumn(WEEK_COLUMN, F.trunc(day_of("pickup_datetime"), "week")).drop(
        MONTH_COLUMN
    )


def _get_overlapping_weeks(months: Iterable[date | None]) -> set[date | None]:
    """Return the Monday of each week overlapping ``months``. None (no pickup time) maps to None."""
    weeks = set()
    for month in months:
        if month is None:
            weeks.add(None)
        else:
            first_weekday, num_days = monthrange(month.year, month.month)
            weeks.update(
                month + timedelta(offset)
                for offset in range(-first_weekday, num_days, 7)
            )
    return weeks


def _exclude_trips(df: DataFrame, trips: DataFrame) -> DataFrame:
    return join_null_safe(
        df, broadcast_if_small(trips).select(*TRIP_KEY), TRIP_KEY, "anti"
    )
