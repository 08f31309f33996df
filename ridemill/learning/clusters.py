"""Cluster zones by hourly demand profile, e.g. residential, business, nightlife and airport."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.operators.joins import broadcast_if_small
from ridemill.plans.zones import filter_known_zones
from ridemill.reports.terms import drop_null_pickups, trip_count
from ridemill.session import run_concurrently
from ridemill.storage import materialize

HOURS = range(24)
# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def hourly_profiles(
    trips: DataFrame, zones: DataFrame, min_trips: int = 24
) -> DataFrame:
    """Return each known zone's ``trips`` count and ``profile`` (share of trips per hour of day)."""
    known_zones = broadcast_if_small(filter_known_zones(zones).select("locationid"))
    shares_sql = ", ".join(f"count_if(hour = {hour}) / count(*)" for hour in HOURS)
    return (
        drop_null_pickups(trips)
        .selectExpr("pulocationid AS locationid", "hour(pickup_datetime) AS hour")
        .join(known_zones, "locationid")
        .groupBy("locationid")
        .agg(trip_count(), F.expr(f"array({shares_sql})").alias("profile"))
        .filter(F.col("trips") >= min_trips)
    )


def assign_clusters(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add ``cluster_id``, the minimum ``locationid`` in each zone's k-means cluster."""
    profiles = materialize(profiles, "zone-profiles")
    if profiles.select("profile").distinct().count() <= num_clusters:
        labelled_df = profiles.withColumn("label", F.col("profile"))
    else:
        features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
        labelled_df = (
            _fit_best_kmeans(features_df, num_clusters)
            .transform(features_df)
            .drop("features")
        )
    min_zone_id = F.min("locationid").over(Window.partitionBy("label"))
    return labelled_df.withColumn("cluster_id", min_zone_id).drop("label")


def mean_profiles(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size (``zones``) and centroid (``mean_profile``)."""
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
    return assignments.groupBy("cluster_id").agg(
        F.count("*").alias("zones"), F.expr(f"array({means_sql})").alias("mean_profile")
    )


def distances_to_mean(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each zone's cluster and its squared distance to the cluster centroid."""
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) ** 2
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return assignments.join(broadcast_if_small(centroids), "cluster_id").select(
        "locationid", "trips", "cluster_id", squared_distance.alias("squared_distance")
    )


def _fit_best_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            predictionCol="label", k=num_clusters, seed=seed, maxIter=200, tol=0
        ).fit(features_df)

    def get_selection_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    return min(
        run_concurrently(features_df.sparkSession, fit, _SEEDS), key=get_selection_key
    )
