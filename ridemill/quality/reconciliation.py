"""Reconciliations between two stages or two copies of the same data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.functions.amounts import to_amount, total
from ridemill.functions.clock import truncate_to_month
from ridemill.operators.dedup import deduplicate_by_key
from ridemill.operators.joins import broadcast_if_small, join_null_safe
from ridemill.operators.unions import union_by_name
from ridemill.plans.staging import distinct_trips
from ridemill.plans.zones import filter_known_zones, with_boroughs
from ridemill.quality.profiles import unpivot_trip_zones
from ridemill.schemas import Service
from ridemill.sources.csv_lines import parse_zone_lines
from ridemill.storage import materialize, materialized

ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")


def reconcile_row_counts(
    trips: DataFrame, service: Service, zones: DataFrame
) -> DataFrame:
    """Reconcile each monthly file's source and fact row counts, with dropped rows by reason.

    The duplicate count is derived by subtracting the deduplicated count. Numbering the rows of each
    key with a window would send all duplicates of a hot key to one task.
    """
    source_counts = trips.groupBy("file_month").agg(
        F.count("*").alias("received"), F.count(service.provider).alias("keyed")
    )
    deduplicated_counts = (
        with_boroughs(distinct_trips(trips, service), filter_known_zones(zones))
        .groupBy("file_month")
        .agg(
            F.count("*").alias("kept"),
            F.count("pickup_borough").alias("picked_up"),
            F.expr("count(pickup_borough, dropoff_borough)").alias("located"),
        )
    )
    stage_counts = source_counts.join(deduplicated_counts, "file_month", "left").fillna(
        0
    )
    return stage_counts.withColumn("service_type", F.lit(service.name)).selectExpr(
        "service_type",
        "file_month",
        "received AS source_rows",
        "received - keyed AS null_key_rows",
        "keyed - kept AS duplicate_rows",
        "kept - picked_up AS bad_pickup_rows",
        "picked_up - located AS bad_dropoff_rows",
        "located AS fact_rows",
    )


@materialized("discarded-amounts")
def discarded_amounts(trips: DataFrame, service: Service) -> DataFrame:
    """Count and total the taxi rows discarded by deduplication, per pickup month and ``cause``.

    A discarded row is ``another_ride`` if its dropoff time differs from the retained row's.
    Otherwise it is a ``repeat`` if it has the same total, ``reversed`` if it has the negated total,
    or else ``restated``. Duplicate keys are found from the key columns alone, and only their rows
    are compared. Identical rows are aggregated before the join to avoid skew from hot keys.
    """
    key_cols = service.business_key
    keyed_trips = trips.filter(F.isnotnull(service.provider))
    duplicate_keys = materialize(
        keyed_trips.groupBy(*key_cols).count().filter("count > 1").select(*key_cols),
        "repeated-keys",
    )
    duplicates = join_null_safe(
        keyed_trips, broadcast_if_small(duplicate_keys), key_cols, "semi"
    )
    duplicates = materialize(duplicates, "repeated-rows")
    versions = duplicates.groupBy(
        *key_cols, service.dropoff, _total_amount_as("total")
    ).count()
    retained_trips = distinct_trips(
        duplicates, service, [service.dropoff, "total_amount"]
    ).select(
        *key_cols,
        F.col(service.dropoff).alias("kept_dropoff"),
        _total_amount_as("kept_total"),
    )
    same_dropoff = F.col(service.dropoff).eqNullSafe(F.col("kept_dropoff"))
    cause = (
        F.when(~same_dropoff, "another_ride")
        .when(F.expr("total <=> kept_total"), "repeat")
        .when(F.expr("total = -kept_total"), "reversed")
        .otherwise("restated")
    )
    return (
        join_null_safe(versions, retained_trips, key_cols)
        .withColumn("cause", cause)
        .withColumn("discarded", F.expr("if(cause = 'repeat', count - 1, count)"))
        .filter("discarded > 0")
        .groupBy(
            F.lit(service.name).alias("service_type"),
            truncate_to_month(service.pickup).alias("pickup_month"),
            "cause",
        )
        .agg(
            F.sum("discarded").alias("row_count"),
            F.coalesce(total(F.expr("total * discarded")), F.lit(0)).alias(
                "total_amount"
            ),
        )
    )


def compare_by_key(lake_trips: DataFrame, warehouse_trips: DataFrame) -> DataFrame:
    """Count each file's business keys by whether lake and warehouse row counts and totals match.

    Both sides are unioned and aggregated together, which takes one shuffle instead of two and an
    outer join. Rows with a null key are dropped only afterwards, since predicate pushdown would
    move a filter below the CSV parsing and parse each line again.
    """
    key_cols = ["service_type", "file_month", "vendorid", "pickup_datetime"]
    key_indicator = F.when(F.isnotnull("vendorid") & F.isnotnull("pickup_datetime"), 1)
    unioned = union_by_name(
        trips.select(
            *key_cols,
            key_indicator.alias(f"{side}_rows"),
            _total_amount_as(f"{side}_total"),
        )
        for side, trips in (("lake", lake_trips), ("warehouse", warehouse_trips))
    )
    sums = (F.sum(name).alias(name) for name in unioned.columns if name not in key_cols)
    key_totals = (
        unioned.groupBy(key_cols)
        .agg(*sums)
        .dropna("all", subset=["lake_rows", "warehouse_rows"])
    )
    in_both = F.expr("lake_rows IS NOT NULL AND warehouse_rows IS NOT NULL")
    is_match = F.expr("lake_rows = warehouse_rows AND lake_total <=> warehouse_total")
    return key_totals.groupBy("service_type", "file_month").agg(
        F.count_if(F.isnull("warehouse_rows")).alias("lake_only"),
        F.count_if(F.isnull("lake_rows")).alias("warehouse_only"),
        F.count_if(in_both & is_match).alias("matching"),
        F.count_if(in_both & ~is_match).alias("differing"),
    )


def get_latest_zone_snapshot(zone_lines: DataFrame) -> DataFrame:
    """Return the zones of the latest archived release, keeping the first line for each id."""
    latest_release = zone_lines.agg(F.max("release_no")).scalar()
    zones = parse_zone_lines(zone_lines).filter(F.col("release_no") == latest_release)
    return deduplicate_by_key(
        zones.dropna(subset="locationid"), ["locationid"], ZONE_ATTRIBUTES
    )


def diff_zones(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the added, removed and changed zones with their old and new attribute values."""

    def pack_attributes(zones: DataFrame, side: str) -> DataFrame:
        return zones.select("locationid", F.struct(*ZONE_ATTRIBUTES).alias(side))

    joined = pack_attributes(old, "old").join(
        pack_attributes(new, "new"), "locationid", "full"
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return joined.filter("NOT old <=> new").select(
        "locationid",
        change_type.alias("change_type"),
        *(
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in ZONE_ATTRIBUTES
            for side in ("old", "new")
        ),
    )


def with_affected_trips(changes: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the number of ``pickups`` and ``dropoffs`` that each zone change would restate."""

    def count_role(role: str) -> Column:
        return F.count_if(F.col("zone_role") == role).alias(f"{role}s")

    zone_usage = (
        unpivot_trip_zones(trips)
        .groupBy("locationid")
        .agg(count_role("pickup"), count_role("dropoff"))
    )
    return changes.join(zone_usage, "locationid", "left").fillna(
        0, ["pickups", "dropoffs"]
    )


def _total_amount_as(name: str) -> Column:
    return to_amount("total_amount").alias(name)
