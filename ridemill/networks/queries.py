"""Network analyses of the source tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridemill.networks import bases, zones
from ridemill.plans.services import union_service_trips
from ridemill.schemas import FHV
from ridemill.sources.warehouse import Warehouse


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the trip graph, per service and month."""
    return zones.compute_monthly_pagerank(
        _load_interzone_trips(Warehouse(spark, data_dir))
    )


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time between zones, including pairs with no direct trips."""
    return zones.find_fastest_paths(_load_interzone_trips(Warehouse(spark, data_dir)))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect natural service areas: communities of zones with mostly internal trips."""
    source = Warehouse(spark, data_dir)
    return zones.detect_zone_communities(_load_interzone_trips(source), source.zones())


def fhv_route_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the full for-hire route matrix, imputing routes for trips the fact table drops."""
    source = Warehouse(spark, data_dir)
    return zones.impute_route_counts(source.trips(FHV), source.zones())


def base_affiliation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of for-hire bases that dispatch each other's cars."""
    return bases.find_affiliation_groups(Warehouse(spark, data_dir).trips(FHV))


def _load_interzone_trips(source: Warehouse) -> DataFrame:
    return zones.filter_interzone_trips(union_service_trips(source), source.zones())
