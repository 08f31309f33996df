"""Graph analyses of trips between zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.operators import graphs
from ridemill.operators.communities import refine_communities
from ridemill.operators.percentiles import exact_percentiles
from ridemill.plans.zones import filter_known_zones, with_boroughs
from ridemill.reports.terms import (
    VALID_DURATION_RANGE_SECONDS,
    drop_null_pickups,
    pickup_month,
    trip_seconds,
)
from ridemill.storage import materialize, temporary_table


def filter_interzone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep trips between two different known zones, renaming the zones to ``src`` and ``dst``."""
    interzone_trips = trips.filter("pulocationid != dolocationid")
    known_zone_trips = with_boroughs(
        interzone_trips, filter_known_zones(zones), "inner"
    )
    return known_zone_trips.withColumnsRenamed(
        {"pulocationid": "src", "dolocationid": "dst"}
    )


def compute_monthly_pagerank(trips: DataFrame) -> DataFrame:
    """Compute zone PageRank per service and month from ``filter_interzone_trips`` output."""
    monthly_routes = drop_null_pickups(trips).groupBy(
        "service_type", pickup_month(), "src", "dst"
    )
    edges = monthly_routes.agg(F.count("*").alias("weight"))
    scores = graphs.pagerank(edges, ["service_type", "pickup_month"])
    return scores.withColumnRenamed("node", "locationid")


def find_fastest_paths(trips: DataFrame, min_route_trips: int = 3) -> DataFrame:
    """Find the shortest paths between all connected zones, weighted by median trip duration.

    ``trips`` is the output of ``filter_interzone_trips``.
    """
    durations = trips.select("src", "dst", trip_seconds())
    durations = durations.filter(
        F.col("seconds").between(*VALID_DURATION_RANGE_SECONDS)
    )
    routes = exact_percentiles(
        durations, ["src", "dst"], "seconds", {"length": 50}, "trips"
    )
    edges = materialize(routes.filter(F.col("trips") >= min_route_trips), "route-times")
    direct_routes = edges.withColumnRenamed("length", "direct_seconds")
    paths = graphs.shortest_paths(edges).join(direct_routes, ["src", "dst"], "left")
    return paths.selectExpr(
        "src AS from_locationid",
        "dst AS to_locationid",
        "length AS path_seconds",
        "hops",
        "direct_seconds",
    )


def detect_zone_communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Detect communities in ``filter_interzone_trips`` output, labelled by their lowest zone ID.

    Boroughs seed the search, so the result's modularity is at least that of the boroughs.
    """
    directed_edges = trips.groupBy("src", "dst").count()
    edges = (
        graphs.add_reverse_edges(directed_edges)
        .groupBy("src", "dst")
        .agg(F.sum("count").alias("weight"))
    )
    boroughs = zones.selectExpr("locationid AS node", "borough AS community")
    with temporary_table(edges, "zone-links") as materialized_edges:
        nodes = refine_communities(materialized_edges, boroughs)
    return nodes.select(
        F.col("node").alias("locationid"),
        F.col("degree").alias("trips"),
        F.min("node").over(Window.partitionBy("community")).alias("community"),
    )


def impute_route_counts(
    trips: DataFrame, zones: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate route counts, allocating trips with one unknown zone to the known zone's routes.

    Uses expectation maximisation: each iteration allocates in proportion to the previous estimates.
    """
    origin_window, destination_window = map(
        Window.partitionBy, ("pulocationid", "dolocationid")
    )

    def count_trips_missing(column: str) -> Column:
        return F.sum(F.when(F.isnull(column), F.col("observed_trips")).otherwise(0))

    routes = (
        with_boroughs(trips, filter_known_zones(zones))
        .groupBy(
            F.expr("if(pickup_borough IS NULL, NULL, pulocationid) AS pulocationid"),
            F.expr("if(dropoff_borough IS NULL, NULL, dolocationid) AS dolocationid"),
        )
        .agg(F.count("*").alias("observed_trips"))
        .withColumn(
            "open_departures", count_trips_missing("dolocationid").over(origin_window)
        )
        .withColumn(
            "open_arrivals",
            count_trips_missing("pulocationid").over(destination_window),
        )
        .dropna()
        .withColumn("estimated_trips", F.col("observed_trips").cast("double"))
    )
    total_windows = [
        ("from_origin", origin_window),
        ("to_destination", destination_window),
    ]
    next_estimate = F.expr(
        "observed_trips"
        " + estimated_trips * (open_departures / from_origin + open_arrivals / to_destination)"
    )
    for _ in range(iterations):
        for name, window in total_windows:
            routes = routes.withColumn(name, F.sum("estimated_trips").over(window))
        routes = routes.withColumn("estimated_trips", next_estimate)
        # Start the next iteration on the current partitioning to avoid every other shuffle.
        total_windows.reverse()
    return routes.select(
        "pulocationid", "dolocationid", "observed_trips", "estimated_trips"
    )
