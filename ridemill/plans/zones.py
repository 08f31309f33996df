"""The zone dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.operators.joins import join_dimension_by_role

# Maps each zone role to its join key in the raw trips.
RAW_ZONE_ROLES = {"pickup": "pulocationid", "dropoff": "dolocationid"}


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Build the zone dimension, relabelling ``Boro`` zones ``Green`` as green taxis serve them."""
    service_zone = F.replace("service_zone", F.lit("Boro"), F.lit("Green"))
    return zones.withColumn("service_zone", service_zone)


def filter_known_zones(zones: DataFrame) -> DataFrame:
    """Return the zones whose borough is neither null nor ``Unknown``."""
    return zones.filter("borough != 'Unknown'")


def with_boroughs(trips: DataFrame, zones: DataFrame, how: str = "left") -> DataFrame:
    """Add ``pickup_borough`` and ``dropoff_borough`` to rows with raw zone ids."""
    return join_dimension_by_role(
        trips, zones.select("locationid", "borough"), "locationid", RAW_ZONE_ROLES, how
    )
