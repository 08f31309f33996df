"""Compute incremental changes to the trip facts from a batch of new raw taxi rows.

Each batch is deduplicated once, in isolation. If one of its keys already exists, two rows remain
for that trip, and the one that sorts later is superseded. The delta is therefore the whole batch
minus the superseded rows. Finding them shuffles only the key columns of existing rows that may
match the batch, so the cost scales with the batch size rather than the full history.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.clock import month_index, truncate_to_month
from ridemill.operators.dedup import deduplicate_range_partitioned, get_nth_row_per_key
from ridemill.operators.joins import broadcast_if_small, is_small, join_null_safe
from ridemill.operators.prefilters import split_by_bloom_filter, prefilter_by_keys
from ridemill.operators.unions import union_by_name
from ridemill.plans.facts import join_taxi_zones
from ridemill.plans.services import standardize_trips
from ridemill.plans.staging import STREET_HAIL, normalize_taxi_trips
from ridemill.schemas import GREEN, YELLOW, Service
from ridemill.sources.partitions import rebalance_partitions, needs_rebalance
from ridemill.storage import temporary_table

# Business key of a trip in both raw rows and facts.
TRIP_KEY = ("pickup_datetime", "vendorid", "service_type")
# Incremental tables are partitioned by pickup month, which is the same for all rows of a trip.
MONTH_COLUMN = "pickup_month"
# Flags whether a superseded row belongs to the new batch.
IS_NEW_COLUMN = "is_new"


def taxi_rows(raw_dfs: Mapping[Service, DataFrame]) -> DataFrame:
    """Union both taxi services' raw rows, drop those with no vendor, and add the pickup month."""
    df = union_by_name(
        standardize_trips(trips, service, service.label)
        for service, trips in raw_dfs.items()
    )
    valid_df = df.filter("vendorid IS NOT NULL").drop("file_month")
    return valid_df.withColumn(MONTH_COLUMN, truncate_to_month("pickup_datetime"))


def deduplicate_trips(df: DataFrame) -> DataFrame:
    """Deduplicate ``taxi_rows`` as staging does, keeping each trip's first row in sort order."""
    return get_nth_row_per_key(df, TRIP_KEY, _dedup_sort_order())


def deduplicate_trips_by_month(df: DataFrame, *apart: str) -> DataFrame:
    """Like ``deduplicate_trips``, but sorted by time so writing by month needs no extra shuffle.

    Rows of the same trip that differ in the ``apart`` columns are not treated as duplicates.
    """
    return deduplicate_range_partitioned(
        df, [MONTH_COLUMN, *TRIP_KEY], _dedup_sort_order(), apart
    )


def build_trip_facts(deduplicated_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Build facts from ``deduplicate_trips`` output without a shuffle, preserving extra columns."""
    is_green = F.col("service_type") == GREEN.label
    green_schema_df = deduplicated_df.withColumns(
        {
            "ehail_fee": F.coalesce("ehail_fee", "airport_fee"),
            "trip_type": F.when(is_green, F.col("trip_type")).otherwise(STREET_HAIL),
        }
    ).drop("airport_fee", "congestion_surcharge")
    return join_taxi_zones(normalize_taxi_trips(green_schema_df, GREEN), zones)


def exclude_trips_from_facts(
    facts: DataFrame, trips: DataFrame, partition_by: str
) -> DataFrame:
    """Remove ``trips`` from the given fact partitions and prepare the result to be written back.

    Fact rows are wide, so shuffling them is avoided where possible. If ``trips`` is too large to
    broadcast, only the facts that may match it are shuffled. Partitions that are fragmented into
    many small files are compacted.
    """

    def exclude_trips(df: DataFrame) -> DataFrame:
        return join_null_safe(
            df, broadcast_if_small(trips).select(*TRIP_KEY), TRIP_KEY, "anti"
        )

    if needs_rebalance(facts, partition_by):
        return rebalance_partitions(exclude_trips(facts), partition_by)
    if is_small(trips):
        return exclude_trips(facts)
    month = month_index("pickup_datetime")
    candidate_df, unmatched_df = split_by_bloom_filter(
        facts, trips, F.xxhash64(*TRIP_KEY), month
    )
    return unmatched_df.unionByName(
        rebalance_partitions(exclude_trips(candidate_df), partition_by)
    )


@contextmanager
def beaten_rows(new: DataFrame, earlier: DataFrame) -> Iterator[DataFrame]:
    """Yield the superseded row for each trip present in both ``taxi_rows`` DataFrames.

    Each side is deduplicated first, and the row that sorts later is superseded. On a tie, the new
    row is superseded. The DataFrame is valid only until the context exits.
    """
    earlier = prefilter_by_keys(earlier, new, TRIP_KEY, "pickup_datetime")
    combined_df = union_by_name(
        [
            new.withColumn(IS_NEW_COLUMN, F.lit(True)),
            earlier.withColumn(IS_NEW_COLUMN, F.lit(False)),
        ]
    )
    # Aggregate instead of joining, so a hot key is reduced to one row per task before the shuffle.
    keys = combined_df.groupBy(*TRIP_KEY).agg(
        (F.min(IS_NEW_COLUMN) != F.max(IS_NEW_COLUMN)).alias("is_shared")
    )
    with temporary_table(
        keys.filter("is_shared").select(*TRIP_KEY), "shared-keys"
    ) as shared_keys:
        matched_df = join_null_safe(
            combined_df, broadcast_if_small(shared_keys), TRIP_KEY, "semi"
        )
        first_per_side = get_nth_row_per_key(
            matched_df, [*TRIP_KEY, IS_NEW_COLUMN], _dedup_sort_order()
        )
        yield get_nth_row_per_key(
            first_per_side, TRIP_KEY, [*_dedup_sort_order(), IS_NEW_COLUMN], place=2
        )


def _dedup_sort_order() -> list[str]:
    """Build a single sort order that compares each service's rows in its own column order.

    Uses green's column order, inserting yellow-only expressions for the few columns that yellow
    compares earlier.
    """

    def get_sort_columns(service: Service) -> list[str]:
        non_key_cols = (
            name for name in service.schema.names if name not in service.business_key
        )
        return [
            "dropoff_datetime" if name == service.dropoff else name
            for name in non_key_cols
        ]

    sort_order = []
    yellow_cols = get_sort_columns(YELLOW)
    for name in get_sort_columns(GREEN):
        while name in yellow_cols and (preceding_col := yellow_cols.pop(0)) != name:
            sort_order.append(
                f"if(service_type = '{YELLOW.label}', {preceding_col}, NULL)"
            )
        sort_order.append(name)
    return sort_order + yellow_cols
