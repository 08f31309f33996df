"""Trip-level prediction models for taxis.

Each job trains on the facts before ``cutoff``, saves its model to ``<root>/models/<name>``, and
scores the remaining trips with the saved model. It writes the ``<name>_metrics`` and
``<name>_scores`` tables and returns the latter. Scored trips are never used for training.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.functions.codes import CARD
from ridemill.learning import linear, metrics
from ridemill.operators.percentiles import exact_percentiles
from ridemill.reports.terms import (
    VALID_DURATION_RANGE_SECONDS,
    drop_null_pickups,
    trip_seconds,
)
from ridemill.sources.warehouse import Warehouse
from ridemill.storage import temporary_table

# The names under which the models are saved.
DURATION = "trip_duration"
FARE = "upfront_fare"
TIP = "generous_tip"

CUTOFF = date(2020, 1, 1)
MAX_MILES = 100
MAX_FARE = 500

# SQL expression for each feature. Strings are categorical, and numbers are linear terms.
FEATURES = {
    "service": "service_type",
    "hour": "string(hour(pickup_datetime))",
    "day_part": "concat_ws(' ', weekday(pickup_datetime) >= 5, hour(pickup_datetime))",
    "boroughs": "concat_ws(' ', pickup_borough, dropoff_borough)",
    "origin": "string(pickup_locationid)",
    "origin_to_borough": "concat_ws(' ', pickup_locationid, dropoff_borough)",
    "borough_to_destination": "concat_ws(' ', pickup_borough, dropoff_locationid)",
    "zone_pair": "string(sort_array(array(pickup_locationid, dropoff_locationid)))",
    "same_zone": "string(pickup_locationid = dropoff_locationid)",
    "log_miles": "rint(10 * ln(trip_distance + 0.25)) / 10",
    "fare_band": "string(floor(3 * ln(fare_amount)))",
}


def predict_durations(
    facts: DataFrame, output: Warehouse, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict trip duration from distance, boroughs and pickup time."""
    trips = facts.withColumn("actual_seconds", trip_seconds()).filter(
        F.col("actual_seconds").between(*VALID_DURATION_RANGE_SECONDS)
        & _is_positive_up_to("trip_distance", MAX_MILES)
    )
    features = ["log_miles", "day_part", "boroughs"]
    return _fit_and_predict_log_target(
        DURATION, trips, features, "actual_seconds", "predicted_seconds", output, cutoff
    )


def predict_fares(
    facts: DataFrame, output: Warehouse, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict upfront fares. Rare routes shrink toward zone-level, then borough-level estimates."""
    trips = facts.filter(_is_positive_up_to("fare_amount", MAX_FARE))
    features = [
        "boroughs",
        "origin_to_borough",
        "borough_to_destination",
        "zone_pair",
        "same_zone",
    ]
    return _fit_and_predict_log_target(
        FARE,
        trips,
        [*features, "hour"],
        "fare_amount",
        "predicted_fare",
        output,
        cutoff,
    )


def predict_generous_tips(
    facts: DataFrame, output: Warehouse, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that a card payer tips at least 20% of the fare."""
    name = TIP
    features = ["service", "origin", "hour", "fare_band"]
    trips = facts.filter(
        f"payment_type = {CARD} AND fare_amount > 0 AND tip_amount IS NOT NULL"
    )
    trips = trips.withColumn("generous", F.expr("5 * tip_amount >= fare_amount"))
    with _train_test_split(trips, features, "generous", cutoff) as (train_df, test_df):
        labelled_df = train_df.withColumn("label", F.col("generous").cast("double"))
        model = _save_and_reload(
            linear.fit_classifier(labelled_df, features, shrinkage=2), output, name
        )
        scored_df = _score_examples(
            model, test_df, ["service_type", "tripid", "generous"], "probability"
        )
        scores = output.replace(f"{name}_scores", scored_df)
    metrics.save_metrics(
        output, name, metrics.area_under_roc(scores, "generous", "probability")
    )
    return scores


def predict_with_saved_model(
    trips: DataFrame, warehouse: Warehouse, name: str
) -> DataFrame:
    """Add a ``prediction`` column using a saved model, without retraining.

    ``trips`` only needs the fact columns that the model's features are derived from.
    """
    model = PipelineModel.load(_model_path(warehouse, name))
    features = {
        feature: F.expr(FEATURES[feature]) for feature in model.stages[0].getInputCols()
    }
    return _score_examples(
        model, trips.withColumns(features), trips.columns, "prediction"
    )


def _fit_and_predict_log_target(
    name: str,
    trips: DataFrame,
    features: Sequence[str],
    target_col: str,
    prediction_col: str,
    output: Warehouse,
    cutoff: date,
) -> DataFrame:
    """Fit and score a log-target regression, so predictions stay positive and near the median."""
    with _train_test_split(trips, features, target_col, cutoff) as (train_df, test_df):
        labelled_df = train_df.withColumn("label", F.ln(target_col))
        model = _save_and_reload(
            linear.fit_regression(labelled_df, features, shrinkage=1), output, name
        )
        scored_df = _score_examples(
            model, test_df, ["service_type", "tripid", target_col], prediction_col
        )
        scores = output.replace(f"{name}_scores", scored_df)

        median_df = exact_percentiles(train_df, [], target_col, {"median": 50}, "trips")
        median = median_df.selectExpr("double(median)").scalar()
        errors = metrics.mean_absolute_errors(
            scores, target_col, prediction_col, median
        )
        metrics.save_metrics(output, name, errors)
    return scores


@contextmanager
def _train_test_split(
    trips: DataFrame, features: Sequence[str], outcome: str, cutoff: date
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield training and test sets split at ``cutoff``. Only test rows keep their trip IDs."""
    is_train = F.col("pickup_datetime").cast("date") < cutoff
    examples = drop_null_pickups(trips).select(
        "service_type",
        F.when(~is_train, F.col("tripid")).alias("tripid"),
        outcome,
        is_train.alias("is_past"),
        *(F.expr(FEATURES[name]).alias(name) for name in features),
    )
    with temporary_table(examples, "examples") as materialized_df:
        yield materialized_df.filter("is_past"), materialized_df.filter("NOT is_past")


def _save_and_reload(
    model: PipelineModel, output: Warehouse, name: str
) -> PipelineModel:
    model.write().overwrite().save(_model_path(output, name))
    return PipelineModel.load(_model_path(output, name))


def _model_path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/models/{name}"


def _score_examples(
    model: PipelineModel, examples: DataFrame, keep_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Return ``keep_cols`` plus the positive-class probability or exponentiated prediction."""
    scored_df = model.transform(examples)
    is_classifier = "probability" in scored_df.columns
    score = (
        vector_to_array(F.col("probability"))[1]
        if is_classifier
        else F.exp("prediction")
    )
    return scored_df.select(*keep_cols, score.alias(output_col))


def _is_positive_up_to(column: str, limit: int) -> Column:
    return (F.col(column) > 0) & (F.col(column) <= limit)
