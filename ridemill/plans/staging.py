"""Staging models: one typed and labelled row per trip.

The source files have no trip id, so the business key is the provider and pickup time.
Deduplication keeps the row that sorts first for each key.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ridemill.functions.amounts import CENTS, to_amount
from ridemill.functions.codes import (
    payment_description,
    shared_ride_label,
    surrogate_key,
)
from ridemill.operators.dedup import deduplicate_by_key
from ridemill.plans import layouts
from ridemill.schemas import FHV, Service
from ridemill.session import estimate_size_bytes

# Yellow taxis cannot be booked, so their files have no trip type.
STREET_HAIL = 1

_AMPLE_BYTES_PER_TRIP = 1_000


def distinct_trips(
    trips: DataFrame, service: Service, columns: Collection[str] | None = None
) -> DataFrame:
    """Drop null providers and deduplicate by business key, pruning to ``columns`` if given."""
    return deduplicate_by_key(
        trips.filter(F.isnotnull(service.provider)), service.business_key, columns
    )


def stage_taxi_trips(
    trips: DataFrame,
    service: Service,
    amount_type: DecimalType = CENTS,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Stage green or yellow trips, casting distances and monetary amounts to ``amount_type``.

    Pass the required staged ``columns`` to prune source columns during deduplication.
    """
    staged_columns = layouts.staged_taxi_schema(service, amount_type).names
    output_columns = [
        name for name in staged_columns if columns is None or name in columns
    ]
    required_columns = (
        {*output_columns, "payment_type"}
        if "payment_type_description" in output_columns
        else set(output_columns)
    )
    renames = get_staging_renames(service)
    source_columns = [
        name
        for name in service.schema.names
        if renames.get(name, name) in required_columns
    ]
    deduplicated = distinct_trips(trips, service, source_columns)
    return normalize_taxi_trips(deduplicated, service, amount_type).select(
        output_columns
    )


def normalize_taxi_trips(
    trips: DataFrame, service: Service, amount_type: DecimalType = CENTS
) -> DataFrame:
    """Apply staging renames, casts and labels to the available columns, and add the trip id."""
    double_columns = (name for name, dtype in trips.dtypes if dtype == "double")
    derived_columns = {name: to_amount(name, amount_type) for name in double_columns}
    derived_columns["tripid"] = surrogate_key(service.provider, "pickup_datetime")
    if "payment_type" in trips.columns:
        derived_columns["payment_type"] = F.coalesce("payment_type", F.lit(0))
        derived_columns["payment_type_description"] = payment_description(
            "payment_type"
        )
    if "trip_type" not in service.schema.names:
        derived_columns["trip_type"] = F.lit(STREET_HAIL).cast("bigint")
    return trips.withColumnsRenamed(get_staging_renames(service)).withColumns(
        derived_columns
    )


def stage_fhv_trips(trips: DataFrame) -> DataFrame:
    """Stage for-hire trips."""
    return normalize_fhv_trips(distinct_trips(trips, FHV, FHV.schema.names))


def normalize_fhv_trips(trips: DataFrame) -> DataFrame:
    """Apply staging renames to raw for-hire trips, and add the trip id and shared-ride label."""
    return (
        trips.withColumn("tripid", surrogate_key(FHV.provider, FHV.pickup))
        .withColumn("sr_flag_description", shared_ride_label("sr_flag"))
        .withColumnsRenamed(get_staging_renames(FHV))
        .select(layouts.STAGED_FHV_SCHEMA.names)
    )


def sample_rows_by_trip_id(trips: DataFrame, service: Service, count: int) -> DataFrame:
    """Return all raw rows for the ``count`` smallest trip ids.

    Ids are uniformly distributed hashes, so only those below a low threshold need to be shuffled.
    The threshold is estimated from the table size and raised if it matches too few ids.
    """
    valid_trips = trips.filter(F.isnotnull(service.provider))
    tripid = surrogate_key(service.provider, service.pickup)
    fraction = (count + 1) * _AMPLE_BYTES_PER_TRIP / (estimate_size_bytes(trips) + 1)
    while True:
        candidates = (
            valid_trips
            if fraction >= 1
            else valid_trips.filter(tripid < f"{int(fraction * 2**128):032x}")
        )
        smallest_ids = (
            candidates.select(tripid.alias("id")).distinct().orderBy("id").limit(count)
        )
        id_count, max_id = smallest_ids.agg(F.count("*"), F.max("id")).first()
        if id_count == count or fraction >= 1:
            return valid_trips.filter(tripid <= F.lit(max_id))
        fraction *= 1024


def get_staging_renames(service: Service) -> dict[str, str]:
    """Return the raw-to-staged name mapping for the columns that staging renames."""
    return {
        service.pickup: "pickup_datetime",
        service.dropoff: "dropoff_datetime",
        "pulocationid": "pickup_locationid",
        "dolocationid": "dropoff_locationid",
    }
