"""Fact models: staged trips with known pickup and dropoff zones, enriched with zone names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ridemill.functions.amounts import CENTS
from ridemill.operators.joins import join_dimension_by_role
from ridemill.operators.unions import union_by_position
from ridemill.plans import layouts
from ridemill.plans.staging import stage_fhv_trips, stage_taxi_trips
from ridemill.plans.zones import filter_known_zones, zone_dimension
from ridemill.schemas import FHV, GREEN, YELLOW, Service
from ridemill.sources.warehouse import Warehouse

TAXI_FACTS_TABLE = "fact_trips"
FHV_FACTS_TABLE = "fact_fhv_trips"

# Maps each role of the zone dimension to its join key in the staged trips.
ZONE_ROLES = {"pickup": "pickup_locationid", "dropoff": "dropoff_locationid"}
ROUTE_KEY = tuple(ZONE_ROLES.values())


def taxi_facts(
    staged_green: DataFrame, staged_yellow: DataFrame, zones: DataFrame
) -> DataFrame:
    """Combine staged green and yellow trips into one fact table.

    The union is positional, so yellow's airport fee is reported under ``ehail_fee``;
    ``services.build_unified_trips`` keeps the fees separate. Each input is already deduplicated
    and gets its own service label, which avoids the shuffle of a distinct union.
    """
    trips = union_by_position(
        staged.withColumn("service_type", F.lit(service.label))
        for service, staged in ((GREEN, staged_green), (YELLOW, staged_yellow))
    )
    return join_taxi_zones(trips, zones)


def join_taxi_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Join staged trips to known zones and order columns by the fact schema, with extras last."""
    enriched = _join_known_zones(trips, zones)
    positions = {
        name: position
        for position, name in enumerate(layouts.taxi_facts_schema().names)
    }
    return enriched.select(
        sorted(enriched.columns, key=lambda name: positions.get(name, len(positions)))
    )


def fhv_facts(staged_fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Build for-hire trip facts with the pickup and dropoff borough and zone."""
    return _join_known_zones(staged_fhv, zones).select(layouts.FHV_FACTS_SCHEMA.names)


def build_taxi_facts_from_raw(
    green: DataFrame,
    yellow: DataFrame,
    zones: DataFrame,
    detail_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Build trip facts from raw rows as a single lazy plan.

    If ``detail_columns`` is given, the result contains only those columns plus the service, the
    pickup time and the pickup and dropoff zone columns.
    """
    columns = None
    if detail_columns is not None:
        columns = {"pickup_datetime", *ROUTE_KEY, *detail_columns}
        columns |= {"airport_fee"} if "ehail_fee" in columns else set()
    return taxi_facts(
        stage_taxi_trips(green, GREEN, columns=columns),
        stage_taxi_trips(yellow, YELLOW, columns=columns),
        zone_dimension(zones),
    )


def compute_current_taxi_facts(
    source: Warehouse, detail_columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute trip facts from the warehouse's current source tables."""
    return build_taxi_facts_from_raw(
        source.trips(GREEN), source.trips(YELLOW), source.zones(), detail_columns
    )


def serialize_build_settings(
    sample_rows: int | None = None, amount_type: DecimalType = CENTS
) -> str:
    """Serialize the build settings included in a table's fingerprint."""
    return f"sample_rows={sample_rows} amounts={amount_type.simpleString()}"


def get_taxi_facts(
    source: Warehouse, detail_columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the current trip facts, including at least ``detail_columns``.

    The materialized table is reused to avoid deduplicating again, but only if it is unsampled, has
    cent precision, and was built from the warehouse's current source files and zone lookup.
    """
    if _is_current(source, TAXI_FACTS_TABLE, GREEN, YELLOW):
        return source.read(TAXI_FACTS_TABLE)
    return compute_current_taxi_facts(source, detail_columns)


def get_fhv_facts(source: Warehouse) -> DataFrame:
    """Return the current for-hire facts, with the same table reuse rules as ``get_taxi_facts``."""
    if _is_current(source, FHV_FACTS_TABLE, FHV):
        return source.read(FHV_FACTS_TABLE)
    return fhv_facts(stage_fhv_trips(source.trips(FHV)), zone_dimension(source.zones()))


def _is_current(source: Warehouse, table: str, *services: Service) -> bool:
    source_tables = ["zone_lookup", *(service.table for service in services)]
    fingerprint = source.built_from(table)
    return fingerprint is not None and fingerprint == source.fingerprint(
        source_tables, serialize_build_settings()
    )


def _join_known_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    known_zones = filter_known_zones(zones).select("locationid", "borough", "zone")
    return join_dimension_by_role(trips, known_zones, "locationid", ZONE_ROLES)
