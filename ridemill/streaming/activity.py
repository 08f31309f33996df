"""Streaming aggregations of app rides: hourly demand per zone and activity sessions per base."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from ridemill.functions.amounts import to_amount, total
from ridemill.functions.clock import (
    MINUTE,
    day_of,
    seconds_interval,
    truncate_to_hour,
    truncate_to_month,
)
from ridemill.operators.intervals import merge_sessions, sessionize
from ridemill.operators.joins import broadcast_if_small
from ridemill.operators.prefilters import build_day_overlap_predicate
from ridemill.operators.unions import union_by_name
from ridemill.schemas import BIGINT, DATE, HVFHV, TEXT, TIME, build_schema
from ridemill.sources.partitions import rebalance_partitions
from ridemill.sources.stage import Stage
from ridemill.sources.warehouse import Warehouse
from ridemill.storage import temporary_table
from ridemill.streaming.control import start

HOURLY_DEMAND_TABLE = "hourly_zone_demand"
QUARANTINE_TABLE = "hourly_zone_demand_set_aside"
BASE_SESSIONS_TABLE = "base_sessions"

# A file may contain pickups from up to this many days before the start of its month.
MAX_LATE_DAYS = 35

SESSION_GAP_SECONDS = 30 * MINUTE

_BASE_COLUMN = "dispatching_base_num"
_DEMAND_SCHEMA = build_schema(
    pulocationid=BIGINT, hour_start=TIME, trips=BIGINT, fare_sum=DecimalType(38, 2)
)
_SESSION_SCHEMA = build_schema(
    dispatching_base_num=TEXT, session_start=TIME, session_end=TIME, trips=BIGINT
)
_SESSION_CHANGELOG_SCHEMA = build_schema(
    *_SESSION_SCHEMA[:3], events=BIGINT, end_month=DATE, sign=BIGINT
)


def start_hourly_demand(
    warehouse: Warehouse, stage: Stage, every: str | None = None
) -> list[StreamingQuery]:
    """Aggregate pickups and fares per zone and hour, regardless of file arrival order.

    Each micro-batch is reduced to hourly subtotals, and the affected month partitions are
    recomputed from the subtotals of all batches. The stream is therefore stateless and never drops
    late data. Rows with invalid timestamps are quarantined, which also limits each file to three
    month partitions.
    """
    rides = stage.stream(HVFHV)
    is_valid = _has_valid_timestamps()

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        by_hour = df.groupBy("pickup_month", "pulocationid", "hour_start")
        return by_hour.agg(
            F.sum("trips").alias("trips"), total("fare_sum").alias("fare_sum")
        )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        subtotals = rebalance_partitions(aggregate_hourly(batch), "pickup_month")
        warehouse.merge(
            HOURLY_DEMAND_TABLE, subtotals, batch_id, "pickup_month", aggregate_hourly
        )

    demand_writer = (
        rides.filter(is_valid)
        .select(
            truncate_to_month("pickup_datetime").alias("pickup_month"),
            "pulocationid",
            truncate_to_hour("pickup_datetime").alias("hour_start"),
            F.lit(1).alias("trips"),
            to_amount("base_passenger_fare").alias("fare_sum"),
        )
        .writeStream.foreachBatch(merge_batch)
    )
    quarantine_writer = rides.filter(~is_valid).writeStream.format("parquet")
    quarantine_writer = quarantine_writer.option(
        "path", warehouse.path(QUARANTINE_TABLE)
    )
    return [
        start(demand_writer, warehouse.root, HOURLY_DEMAND_TABLE, every),
        start(quarantine_writer, warehouse.root, QUARANTINE_TABLE, every),
    ]


def read_hourly_demand(warehouse: Warehouse) -> DataFrame:
    """Read the current hourly demand aggregates, including incomplete hours."""
    return warehouse.read_or_empty(HOURLY_DEMAND_TABLE, _DEMAND_SCHEMA)


def read_quarantined_rides(warehouse: Warehouse) -> DataFrame:
    """Read the rides excluded from hourly demand because of invalid timestamps."""
    return warehouse.read_or_empty(QUARANTINE_TABLE, HVFHV.table_schema)


def start_base_sessions(
    warehouse: Warehouse,
    stage: Stage,
    every: str | None = None,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> list[StreamingQuery]:
    """Sessionize each base's pickups, splitting on gaps longer than ``gap_seconds``.

    A pickup can arrive arbitrarily late and bridge two sessions, which rules out ``session_window``
    and its watermark. Instead, each micro-batch is sessionized and merged with the stored sessions
    for the same base and days. The resulting inserts and deletes are recorded in the journal, and
    only the affected ``end_month`` partitions are rewritten.
    """
    journal = warehouse.journal(BASE_SESSIONS_TABLE, "end_month")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        sessions = sessionize(batch, [_BASE_COLUMN], "pickup_datetime", gap_seconds)
        with temporary_table(sessions, "new-sessions") as incoming:
            changelog = journal.read(_SESSION_CHANGELOG_SCHEMA, batch_id - 1)
            with temporary_table(
                _find_nearby_sessions(incoming, changelog, gap_seconds), "sessions"
            ) as nearby:
                merged = merge_sessions(
                    union_by_name([incoming, nearby]), [_BASE_COLUMN], gap_seconds
                )
                deltas = [
                    merged.withColumn("sign", F.lit(1)),
                    nearby.withColumn("sign", F.lit(-1)),
                ]
                changes = rebalance_partitions(
                    _compute_net_changes(union_by_name(deltas)), "end_month"
                )
                warehouse.merge(
                    BASE_SESSIONS_TABLE,
                    changes,
                    batch_id,
                    "end_month",
                    _get_current_sessions,
                )

    pickups = stage.stream(HVFHV).select(_BASE_COLUMN, "pickup_datetime").dropna()
    return [
        start(
            pickups.writeStream.foreachBatch(merge_batch),
            warehouse.root,
            BASE_SESSIONS_TABLE,
            every,
        )
    ]


def read_base_sessions(warehouse: Warehouse) -> DataFrame:
    """Read all sessions to date, including the latest session for each base."""
    return warehouse.read_or_empty(BASE_SESSIONS_TABLE, _SESSION_SCHEMA)


def _find_nearby_sessions(
    incoming: DataFrame, changes: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return current sessions that share a base and day with a gap-padded incoming session."""

    def explode_days(sessions: DataFrame, padding_seconds: int) -> DataFrame:
        first_day = day_of(F.col("session_start") - seconds_interval(padding_seconds))
        last_day = day_of(F.col("session_end") + seconds_interval(padding_seconds))
        days = F.sequence(F.unix_date(first_day), F.unix_date(last_day))
        return sessions.withColumn("day", F.explode(days))

    affected_days = (
        explode_days(incoming, gap_seconds).select(_BASE_COLUMN, "day").distinct()
    )
    changes = changes.filter(
        build_day_overlap_predicate(affected_days, "session_start", "session_end")
    )
    nearby = explode_days(changes, 0).join(
        broadcast_if_small(affected_days), [_BASE_COLUMN, "day"], "semi"
    )
    return _compute_net_changes(nearby.drop("day").distinct())


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum ``sign`` (1 for insert, -1 for delete) per session and drop those that net to zero."""
    with_end_month = changes.withColumn("end_month", truncate_to_month("session_end"))
    by_session = with_end_month.groupBy(
        _BASE_COLUMN, "session_start", "session_end", "events", "end_month"
    )
    return by_session.agg(F.sum("sign").alias("sign")).filter("sign != 0")


def _get_current_sessions(changes: DataFrame) -> DataFrame:
    return (
        _compute_net_changes(changes).withColumnRenamed("events", "trips").drop("sign")
    )


def _has_valid_timestamps() -> Column:
    earliest = F.date_sub(truncate_to_month("file_month"), MAX_LATE_DAYS)
    in_range = day_of("pickup_datetime").between(earliest, F.last_day("file_month"))
    return F.coalesce(in_range, F.lit(False))
