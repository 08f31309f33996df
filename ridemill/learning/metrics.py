"""Model evaluation metrics. Each is a single-row DataFrame, with null for undefined values."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.functions.amounts import safe_divide
from ridemill.operators.running import add_running_totals
from ridemill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Number of buckets used to rank probabilities in parallel.
_PROBABILITY_BINS = 1_000


def mean_absolute_errors(
    scores: DataFrame, label_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Compute the mean absolute error (MAE) of the model and of a baseline."""
    errors = _residuals(scores, label_col, prediction_col, baseline)
    return errors.agg(
        *(F.avg(F.abs(name)).alias(f"{name}_mae") for name in errors.columns)
    )


def root_mean_squared_errors(
    scores: DataFrame, label_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Compute the root mean squared error (RMSE) of the model and of a baseline."""
    errors = _residuals(scores, label_col, prediction_col, baseline)
    return errors.agg(
        *(
            F.sqrt(F.avg(F.pow(name, 2))).alias(f"{name}_rmse")
            for name in errors.columns
        )
    )


def area_under_roc(
    scores: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute ROC AUC: the probability that a positive outscores a negative, with ties as half."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    class_counts = scores.groupBy(probability_col).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    bucket = F.floor(F.col(probability_col) * _PROBABILITY_BINS)
    cumulative_counts = add_running_totals(
        class_counts, [], [probability_col], bucket, {"passed": negatives}
    )
    u_statistic = F.sum(positives * (F.col("passed") - negatives / 2))
    return cumulative_counts.agg(
        safe_divide(safe_divide(u_statistic, F.sum(positives)), F.sum(negatives)).alias(
            "model_auc"
        )
    )


def save_metrics(output: Warehouse, name: str, metrics_df: DataFrame) -> None:
    """Write a model's metrics to the ``<name>_metrics`` table and log them."""
    saved_df = output.replace(f"{name}_metrics", metrics_df)
    logger.info("%s: %s", name, saved_df.first().asDict())


def _residuals(
    scores: DataFrame, label_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    actual = F.col(label_col).cast("double")
    return scores.select(
        (F.col(prediction_col) - actual).alias("model"),
        (baseline - actual).alias("baseline"),
    )
