"""Graph analysis of for-hire base affiliations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.operators.graphs import connected_components
from ridemill.reports.terms import trip_count
from ridemill.storage import materialize


def find_affiliation_groups(fhv_trips: DataFrame) -> DataFrame:
    """Group bases into connected components, linking those that dispatch each other's cars."""
    trips_by_base_pair = fhv_trips.groupBy(
        _extract_base_number("dispatching_base_num").alias("src"),
        _extract_base_number("affiliated_base_number").alias("dst"),
    )
    edges = materialize(trips_by_base_pair.agg(trip_count()), "base-links")
    bases = (
        edges.selectExpr("stack(2, src, trips, dst, 0L) AS (node, trips)")
        .dropna()
        .groupBy("node")
        .agg(F.sum("trips").alias("trips"))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    group_stats = bases.groupBy("component").agg(
        F.count("*").alias("group_size"), F.sum("trips").alias("group_trips")
    )
    return bases.join(group_stats, "component").select(
        F.format_string("B%05d", "node").alias("base"),
        F.format_string("B%05d", "component").alias("group_base"),
        "group_size",
        "trips",
        "group_trips",
    )


def _extract_base_number(column: str) -> Column:
    """Parse the number from a base ID (B and five digits), ignoring case and surrounding spaces."""
    digits = F.regexp_extract(column, r"\A *+[Bb]([0-9]{5}) *+\z", 1)
    return F.nullif(digits, F.lit("")).cast("bigint")
