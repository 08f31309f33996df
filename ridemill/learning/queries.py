"""Machine learning jobs over the tables in ``data_dir``, using its fact table if one exists.

Models, scores and metrics are written to ``output_dir``, by default in the shared scratch space.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.learning import anomalies, clusters, metrics, predictions
from ridemill.learning.forecast import forecast_pickups
from ridemill.plans.facts import get_taxi_facts
from ridemill.plans.services import union_service_trips
from ridemill.sources.warehouse import Warehouse
from ridemill.storage import temporary_table


def trip_duration_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a duration model on pre-2020 trips and score later trips."""
    facts = _load_facts(spark, data_dir, "tripid", "dropoff_datetime", "trip_distance")
    return predictions.predict_durations(facts, Warehouse.for_output(spark, output_dir))


def upfront_fare_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a fare model on the zones and pickup times of pre-2020 trips and score later trips."""
    facts = _load_facts(spark, data_dir, "tripid", "fare_amount")
    return predictions.predict_fares(facts, Warehouse.for_output(spark, output_dir))


def generous_tip_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a generous-tip classifier on pre-2020 card-paid trips and score later ones."""
    facts = _load_facts(
        spark, data_dir, "tripid", "payment_type", "fare_amount", "tip_amount"
    )
    return predictions.predict_generous_tips(
        facts, Warehouse.for_output(spark, output_dir)
    )


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2021, 1, 1),
) -> DataFrame:
    """Forecast each zone's daily taxi pickups for four weeks and compare them with actuals."""
    name = "zone_demand_forecast"
    output = Warehouse.for_output(spark, output_dir)
    forecast = output.replace(
        name, forecast_pickups(_load_facts(spark, data_dir), first_day)
    )
    errors = metrics.root_mean_squared_errors(
        forecast, "actual_trips", "predicted_trips", F.col("baseline_trips")
    )
    metrics.save_metrics(output, name, errors)
    return forecast


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster zones by hourly pickup profile and save the cluster centroids."""
    source = Warehouse(spark, data_dir)
    output = Warehouse.for_output(spark, output_dir)
    profiles = clusters.hourly_profiles(union_service_trips(source), source.zones())
    assignments = clusters.assign_clusters(profiles)
    centroids = output.replace(
        "zone_cluster_profiles", clusters.mean_profiles(assignments)
    )
    return clusters.distances_to_mean(assignments, centroids)


def trip_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each taxi trip against its peer groups and rank each service's trips for review."""
    output = Warehouse.for_output(spark, output_dir)
    facts = _load_facts(spark, data_dir, *anomalies.FACT_DETAILS)
    with temporary_table(
        anomalies.extract_features(facts), "trip-readings"
    ) as features_df:
        peer_stats = output.replace(
            "trip_norms", anomalies.fit_peer_statistics(features_df)
        )
        scores = output.replace(
            "trip_anomaly_scores", anomalies.score_trips(features_df, peer_stats)
        )
    return anomalies.with_review_ranks(scores)


def _load_facts(spark: SparkSession, data_dir: str, *details: str) -> DataFrame:
    return get_taxi_facts(Warehouse(spark, data_dir), details)
