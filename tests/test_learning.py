"""Tests for ML models: holdout accuracy, data leakage, and valid output on edge-case rows."""

import math
import random
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridemill.learning import linear, metrics, predictions, queries
from ridemill.learning.forecast import forecast_pickups
from ridemill.plans.facts import compute_current_taxi_facts
from ridemill.plans.sql import TAXI_FACTS_SQL
from ridemill.schemas import YELLOW
from ridemill.sources.warehouse import Warehouse
from tests.support.compare import assert_same_frames, fetch_sql_rows
from tests.support.tables import (
    JANUARY,
    parse_timestamp,
    create_df,
    make_trip,
    write_tables,
)


@pytest.fixture
def history(sample_data):
    return str(sample_data / "sf0.01")


def pairwise_auc(labels, probabilities):
    labels = np.array(labels)
    probabilities = np.array(probabilities)
    margins = probabilities[labels][:, None] - probabilities[~labels]
    return np.mean(np.sign(margins) + 1) / 2


@pytest.mark.parametrize(
    ("query", "name", "actual", "kept", "bound"),
    [
        (
            queries.trip_duration_model,
            "trip_duration",
            "floor(epoch(dropoff_datetime - pickup_datetime))",
            "actual BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100",
            0.65,
        ),
        (
            queries.upfront_fare_model,
            "upfront_fare",
            "fare_amount",
            "actual BETWEEN 0.01 AND 500",
            0.75,
        ),
    ],
    ids=["duration", "fare"],
)
def test_regression_beats_training_median_baseline(
    spark, history, warehouse, query, name, actual, kept, bound
):
    trips_sql = (
        f"(SELECT *, {actual}::DOUBLE AS actual FROM ({TAXI_FACTS_SQL}) WHERE {kept})"
    )
    ((median,),) = fetch_sql_rows(
        history,
        f"SELECT median(actual) FROM {trips_sql} WHERE year(pickup_datetime) < 2020",
    )
    holdout_sql = f"SELECT service_type, tripid, actual FROM {trips_sql} WHERE year(pickup_datetime) >= 2020"

    rows = query(spark, history, warehouse.root).collect()

    assert sorted((*row[:2], float(row[2])) for row in rows) == sorted(
        fetch_sql_rows(history, holdout_sql)
    )
    labels, predicted = np.array([row[2:] for row in rows], dtype=float).T
    model_mae = np.abs(labels - predicted).mean()
    baseline_mae = np.abs(labels - median).mean()
    assert predicted.min() > 0
    assert model_mae <= bound * baseline_mae
    reported_metrics = warehouse.read(f"{name}_metrics").first()
    assert tuple(reported_metrics) == pytest.approx((model_mae, baseline_mae), rel=0.01)
    assert Path(warehouse.root, "models", name, "metadata").exists()


def test_generous_tip_model_meets_auc_threshold(spark, history, warehouse):
    rows = queries.generous_tip_model(spark, history, warehouse.root).collect()
    auc = pairwise_auc(
        [row.generous for row in rows], [row.probability for row in rows]
    )
    assert auc >= 0.68
    assert all(0 <= row.probability <= 1 for row in rows)
    assert warehouse.read("generous_tip_metrics").first().model_auc == pytest.approx(
        auc, abs=1e-3
    )


def test_auc_gives_ties_half_credit(spark):
    rng = random.Random(6)
    probabilities = rng.choices([0.0, 0.25, 0.5, 1.0], k=200)
    rows = [(rng.random() < probability, probability) for probability in probabilities]
    auc_df = metrics.area_under_roc(
        create_df(spark, "outcome boolean, p double", rows), "outcome", "p"
    )
    assert auc_df.first().model_auc == pytest.approx(pairwise_auc(*zip(*rows)))


def test_holdout_fares_do_not_leak_into_predictions_on_edge_cases(
    spark, odd_dir, warehouse
):
    facts_df = compute_current_taxi_facts(
        Warehouse(spark, odd_dir), ["tripid", "fare_amount"]
    )
    is_scored = F.expr(
        "year(pickup_datetime) >= 2020 AND fare_amount BETWEEN 0.01 AND 500"
    )
    perturbed_fare = F.when(is_scored, 499).otherwise(F.col("fare_amount"))
    perturbed_df = facts_df.withColumn("fare_amount", perturbed_fare)
    original_predictions, perturbed_predictions = (
        {
            row[:2]: row.predicted_fare
            for row in predictions.predict_fares(df, warehouse).collect()
        }
        for df in (facts_df, perturbed_df)
    )
    assert original_predictions and original_predictions == pytest.approx(
        perturbed_predictions
    )
    assert all(0 < fare < math.inf for fare in original_predictions.values())


def test_tip_model_returns_probabilities_with_empty_training_set(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, yellow=[make_trip(YELLOW, "2020-05-01", tip_amount=2.0)]
    )
    (row,) = queries.generous_tip_model(spark, data_dir).collect()
    assert row.generous
    assert 0 < row.probability < 1


def test_forecast_beats_seasonal_naive_and_zero_baselines(spark, history):
    rows = queries.zone_demand_forecast(spark, history).collect()
    actual, baseline, predicted = np.array([row[2:] for row in rows], dtype=float).T
    assert len(rows) == 28 * len({row.pickup_locationid for row in rows})
    assert predicted.min() >= 0
    model_mse, *baseline_mses = (
        np.mean((actual - forecast) ** 2) for forecast in (predicted, baseline, 0)
    )
    assert model_mse < min(baseline_mses)


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    def run_forecast(pickups):
        facts_df = create_df(
            spark, "pickup_locationid bigint, pickup_datetime timestamp_ntz", pickups
        )
        return forecast_pickups(facts_df, JANUARY, days=8).drop("actual_trips")

    tuesdays = [
        (1, parse_timestamp("2019-01-01") - timedelta(weeks=weeks))
        for weeks in range(1, 9)
    ] * 5
    forecast_df = run_forecast(tuesdays)
    assert_same_frames(
        run_forecast([*tuesdays, (1, None), (2, parse_timestamp("2019-01-02"))]),
        forecast_df,
    )
    daily_rows = forecast_df.orderBy("forecast_date").collect()
    assert [row.predicted_trips for row in daily_rows] == pytest.approx(
        [5, 0, 0, 0, 0, 0, 0, 5]
    )


def test_fit_raises_convergence_error_at_max_iterations(spark, monkeypatch):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 2)
    train_df = spark.range(200).selectExpr(
        "string(int(sqrt(id))) AS band", "double(id) AS label"
    )
    with pytest.raises(linear.ConvergenceError):
        linear.fit_regression(train_df, ["band"], shrinkage=1)


def test_zones_are_assigned_to_nearest_centroid(spark, history, warehouse):
    rows = queries.zone_demand_clusters(spark, history, warehouse.root).collect()
    counts_sql = """
        SELECT pulocationid, hour(pickup_datetime), count(*)
        FROM (
            SELECT pulocationid, tpep_pickup_datetime AS pickup_datetime FROM yellow_trips
            UNION ALL SELECT pulocationid, lpep_pickup_datetime FROM green_trips
            UNION ALL SELECT pulocationid, pickup_datetime FROM fhv_trips
            UNION ALL SELECT pulocationid, pickup_datetime FROM hvfhv_trips
        ) GROUP BY ALL"""
    pickups = {
        (zone, hour): count for zone, hour, count in fetch_sql_rows(history, counts_sql)
    }
    profiles = np.array(
        [
            [pickups.get((row.locationid, hour), 0) / row.trips for hour in range(24)]
            for row in rows
        ]
    )
    labels = np.array([row.cluster_id for row in rows])
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    distances = np.array([row.squared_distance for row in rows])

    assert len(centroids) == warehouse.read("zone_cluster_profiles").count() == 4
    min_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    assert distances == pytest.approx(min_distances, abs=1e-9)
    assert len(rows) >= 100
    assert distances.sum() <= 0.65 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_injected_anomalies_rank_highest_with_expected_reasons(spark, tmp_path):
    rng = random.Random(8)

    def make_random_trip(vendor, fare=None, minutes=10):
        pickup = parse_timestamp("2019-01-10 08:00")
        dropoff = pickup + timedelta(minutes=minutes * rng.uniform(0.9, 1.1))
        fare = fare or round(rng.uniform(9, 11), 2)
        return make_trip(
            YELLOW, vendorid=vendor, tpep_dropoff_datetime=dropoff, fare_amount=fare
        )

    anomalies = [
        make_random_trip(-1, fare=400.0),
        make_random_trip(-2, minutes=1400),
        make_trip(YELLOW, None, fare_amount=None),
    ]
    data_dir = write_tables(
        tmp_path, yellow=[*map(make_random_trip, range(2, 200)), *anomalies]
    )
    scores = (
        queries.trip_anomaly_scores(spark, data_dir).orderBy("review_rank").collect()
    )
    assert len(scores) == 201
    assert [(row.review_rank, row.vendorid, row.main_reason) for row in scores[:2]] == [
        (1, -2, "high_duration"),
        (2, -1, "high_fare"),
    ]
    assert scores[2].anomaly_score < 3


def test_histogram_ranks_match_window_ranks(spark, odd_dir):
    scores_df = queries.trip_anomaly_scores(spark, odd_dir)
    expected_df = scores_df.selectExpr(
        "* EXCEPT (review_rank, reason_rank)",
        *(
            f"bigint(rank() OVER (PARTITION BY {partition_cols} ORDER BY anomaly_score DESC)) AS {name}_rank"
            for name, partition_cols in (
                ("review", "service_type"),
                ("reason", "service_type, main_reason"),
            )
        ),
    )
    assert_same_frames(scores_df, expected_df)
