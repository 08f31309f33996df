"""Ridge-penalised linear models on hashed features, trained on pre-aggregated data.

All features are categorical or coarsely binned, so examples with identical features are aggregated
into one weighted row with the same gradient. The trips are scanned once, and the cost of each
solver iteration depends on the number of aggregated rows rather than the number of trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.operators.unions import union_by_name
from ridemill.schemas import DOUBLE, build_schema
from ridemill.session import create_local_df
from ridemill.storage import temporary_table

_HASH_SLOTS = 1 << 16
# The solver should converge to its tolerance first. Reaching this limit raises ConvergenceError.
MAX_ITERATIONS = 2_000
_SOLVER_PARAMS = {"weightCol": "weight", "standardization": False, "tol": 1e-4}
# Two rows with negligible weight keep the fit well defined for empty input or a constant label.
_PSEUDO_OBSERVATIONS = [(0.0, 1e-3), (1.0, 1e-3)]


class ConvergenceError(RuntimeError):
    """Raised when the solver does not converge within the iteration limit."""


def fit_regression(
    train_df: DataFrame, features: Sequence[str], shrinkage: float
) -> PipelineModel:
    """Fit a ridge regression on ``label``. A category with ``shrinkage`` examples shrinks by half."""
    weighted_df = train_df.groupBy(*features).agg(
        F.avg("label").alias("label"), _weight()
    )
    return _fit(
        weighted_df,
        features,
        LinearRegression(solver="l-bfgs", **_SOLVER_PARAMS),
        shrinkage,
    )


def fit_classifier(
    train_df: DataFrame, features: Sequence[str], shrinkage: float
) -> PipelineModel:
    """Fit a logistic regression that outputs a ``probability`` vector for a 0/1 ``label``."""
    weighted_df = train_df.groupBy(*features, "label").agg(_weight())
    return _fit(
        weighted_df,
        features,
        LogisticRegression(family="binomial", **_SOLVER_PARAMS),
        shrinkage,
    )


def _weight() -> Column:
    return F.count("*").alias("weight")


def _fit(
    weighted_df: DataFrame,
    features: Sequence[str],
    estimator: Estimator,
    shrinkage: float,
) -> PipelineModel:
    pseudo_rows = create_local_df(
        weighted_df.sparkSession,
        _PSEUDO_OBSERVATIONS,
        build_schema(label=DOUBLE, weight=DOUBLE),
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_HASH_SLOTS
    )
    with temporary_table(
        union_by_name([weighted_df, pseudo_rows]), "training-cells"
    ) as train_df:
        (total_weight,) = train_df.agg(F.sum("weight")).first()
        estimator.setRegParam(shrinkage / total_weight).setMaxIter(MAX_ITERATIONS)
        model = Pipeline(stages=[hasher, estimator]).fit(train_df)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(f"no convergence within {MAX_ITERATIONS} iterations")
    return model
