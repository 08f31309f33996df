"""Score and rank trips for meter-fault and fraud review.

Three features of each trip are compared against peer groups: distance by route, duration by
distance bin and hour, and fare by rate code, distance bin and duration bin. Peer statistics are
based on quartiles, so they are robust to the outliers being detected. Each score is reported with
the feature that contributes most to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    join_dimension_by_role,
)
from ridemill.operators.percentiles import exact_percentiles
from ridemill.plans.facts import ROUTE_KEY
from ridemill.reports.terms import trip_seconds
from ridemill.storage import materialize

# Fact columns required in addition to the service, pickup time and zones.
FACT_DETAILS = (
    "tripid",
    "vendorid",
    "ratecodeid",
    "dropoff_datetime",
    "trip_distance",
    "fare_amount",
)

# Maps each feature to its column and peer group keys, ordered from most to least specific.
ANOMALY_FEATURES = {
    "distance": (
        "trip_distance",
        [ROUTE_KEY, ("pickup_borough", "dropoff_borough"), ()],
    ),
    "duration": ("seconds", [("miles_band", "hour"), ("miles_band",), ()]),
    "fare": (
        "fare_amount",
        [("ratecodeid", "miles_band", "time_band"), ("ratecodeid",), ()],
    ),
}
# Groups below this size fall back to the next broader group.
MIN_PEER_GROUP_SIZE = 20

# Features are compared on a log scale, in bins about one percent wide.
_BINS_PER_UNIT = 100
# Lower bound on a group's spread, in bins, because flat fares have zero spread.
_MIN_SPREAD = 10
_IQR_PER_STDDEV = 1.349


def extract_features(facts: DataFrame) -> DataFrame:
    """Select the trip columns needed for fitting, scoring and reporting."""
    return facts.withColumn("seconds", trip_seconds()).select(
        "service_type",
        "tripid",
        "vendorid",
        "pickup_datetime",
        *ROUTE_KEY,
        "pickup_borough",
        "dropoff_borough",
        "ratecodeid",
        *(column for column, _ in ANOMALY_FEATURES.values()),
        F.hour("pickup_datetime").alias("hour"),
        F.floor(5 * _signed_log("trip_distance")).alias("miles_band"),
        F.floor(2 * _signed_log("seconds")).alias("time_band"),
    )


def fit_peer_statistics(features_df: DataFrame) -> DataFrame:
    """Compute ``centre`` (median) and ``spread`` (scaled IQR) for sufficiently large peer groups."""
    memberships = [
        F.struct(
            group_id.alias("peer_group"),
            _log_bin(ANOMALY_FEATURES[feature][0]).alias("level"),
        )
        for feature in ANOMALY_FEATURES
        for group_id in _peer_groups(feature).values()
    ]
    binned_df = features_df.select(F.inline(F.array(*memberships)))
    percentiles = {"lower": 25, "centre": 50, "upper": 75}
    quartiles = exact_percentiles(
        binned_df, ["peer_group"], "level", percentiles, "peers"
    )
    spread = F.greatest(
        (F.col("upper") - F.col("lower")) / _IQR_PER_STDDEV, F.lit(_MIN_SPREAD)
    )
    eligible_groups = quartiles.filter(F.col("peers") >= MIN_PEER_GROUP_SIZE)
    return eligible_groups.select("peer_group", "centre", spread.alias("spread"))


def score_trips(features_df: DataFrame, peer_stats: DataFrame) -> DataFrame:
    """Compute each trip's robust z-scores, ``anomaly_score`` and ``main_reason``.

    The anomaly score is the Euclidean norm of the z-scores; null features contribute zero.
    """
    group_ids = {
        role: group_id
        for feature in ANOMALY_FEATURES
        for role, group_id in _peer_groups(feature).items()
    }
    joined_df = join_dimension_by_role(
        features_df.withColumns(group_ids),
        peer_stats,
        "peer_group",
        {role: role for role in group_ids},
        "left",
    )
    z_scores = {
        f"{feature}_deviation": _robust_z_score(feature) for feature in ANOMALY_FEATURES
    }
    sum_of_squares = sum(F.coalesce(name, F.lit(0.0)) ** 2 for name in z_scores)
    max_deviation = F.greatest(*map(_anomaly_reason, ANOMALY_FEATURES))
    return joined_df.withColumns(z_scores).select(
        "service_type",
        "tripid",
        "vendorid",
        "pickup_datetime",
        *ROUTE_KEY,
        *(column for column, _ in ANOMALY_FEATURES.values()),
        *z_scores,
        F.round(F.sqrt(sum_of_squares), 2).alias("anomaly_score"),
        max_deviation["reason"].alias("main_reason"),
    )


def with_review_ranks(scores: DataFrame) -> DataFrame:
    """Add ``review_rank`` within each service and ``reason_rank`` within each service and reason.

    Ranking by reason keeps overcharges from being hidden by reversals and timestamp errors. Ranks
    are computed from a histogram of the scores to avoid sorting the trips.
    """
    key_cols = ["service_type", "main_reason", "anomaly_score"]

    def rank_within(*partition_cols: str) -> Column:
        cumulative_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("anomaly_score")
        )
        ties_window = cumulative_window.rangeBetween(
            Window.currentRow, Window.currentRow
        )
        return (
            F.sum("count").over(cumulative_window)
            - F.sum("count").over(ties_window)
            + 1
        )

    ranks = {
        "review_rank": rank_within("service_type"),
        "reason_rank": rank_within(*key_cols[:2]),
    }
    rank_lookup = materialize(
        scores.groupBy(key_cols).count().withColumns(ranks), "score-ranks"
    )
    return join_null_safe(scores, broadcast_if_small(rank_lookup), key_cols).select(
        *scores.columns, *ranks
    )


def _signed_log(column: str) -> Column:
    """Apply a sign-preserving ``log1p``, which is defined for zero and negative values."""
    return F.signum(column) * F.log1p(F.abs(column))


def _log_bin(column: str) -> Column:
    return F.rint(_BINS_PER_UNIT * _signed_log(column)).cast("int")


def _peer_groups(reading: str) -> dict[str, Column]:
    """Return a feature's hashed peer group IDs, keyed by join role."""
    keys_by_role = {
        f"{reading}_peers{level}": keys
        for level, keys in enumerate(ANOMALY_FEATURES[reading][1])
    }
    return {role: F.xxhash64(F.lit(role), *keys) for role, keys in keys_by_role.items()}


def _robust_z_score(reading: str) -> Column:
    centre, spread = (
        F.coalesce(*(f"{role}_{statistic}" for role in _peer_groups(reading)))
        for statistic in ("centre", "spread")
    )
    return (_log_bin(ANOMALY_FEATURES[reading][0]) - centre) / spread


def _anomaly_reason(reading: str) -> Column:
    deviation = F.col(f"{reading}_deviation")
    reason = (
        F.when(F.col(ANOMALY_FEATURES[reading][0]) < 0, f"negative_{reading}")
        .when(deviation > 0, f"high_{reading}")
        .when(deviation < 0, f"low_{reading}")
    )
    return F.struct(F.abs(deviation).alias("size"), reason.alias("reason"))
