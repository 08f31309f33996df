"""Fast estimates with known error, on rows from ``plans.services.union_service_trips``."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.functions.amounts import is_finite, to_amount
from ridemill.operators.sampling import sample_by_value
from ridemill.reports.terms import trip_count

# 2**14 registers: 8 KB per sketch, and a standard error below 1%.
_HLL_PRECISION = 14
_FILE_KEY = ["service_type", "file_month"]


def estimate_fare_quantiles(raw_trips: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate quantiles of positive fares per service and pickup zone.

    The relative rank error is at most ``1/accuracy``.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    fare_quantiles = F.percentile_approx(
        "fare_amount", list(quantiles.values()), accuracy
    )
    return (
        raw_trips.filter((F.col("fare_amount") > 0) & is_finite("fare_amount"))
        .groupBy("service_type", "pulocationid")
        .agg(
            trip_count(),
            *(
                fare_quantiles[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def build_key_sketches(raw_trips: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of the business keys per service and file."""
    key_hash = F.xxhash64("provider", "pickup_datetime")
    return (
        raw_trips.filter("provider IS NOT NULL")
        .groupBy(_FILE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(key_hash, _HLL_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips from the sketches, per file and per service (null ``file_month``)."""
    return sketches.groupingSets([_FILE_KEY, ["service_type"]], *_FILE_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_trips"),
    )


def estimate_frequent_routes(raw_trips: DataFrame, error: float = 0.001) -> DataFrame:
    """Estimate each service's most frequent routes with a fixed-size frequent-items sketch.

    For a service with N trips, counts are off by less than ``error * N``. Every route with at least
    ``2 * error * N`` trips is returned, and none with fewer than ``error * N``. The sketch's own
    error is below ``error * N / 4``, so a cutoff midway between the thresholds guarantees both.
    """
    max_routes = math.ceil(1 / error)
    route = F.concat_ws(" ", "pulocationid", "dolocationid")
    top_routes = F.call_function(
        "approx_top_k", route, F.lit(max_routes), F.lit(11 * max_routes)
    )
    zone_ids = F.split("item", " ").cast("array<bigint>")
    return (
        raw_trips.dropna(subset=["pulocationid", "dolocationid"])
        .groupBy("service_type")
        .agg(F.count("*").alias("service_trips"), top_routes.alias("routes"))
        .select("service_type", "service_trips", F.inline("routes"))
        .filter(F.col("count") >= 1.5 * error * F.col("service_trips"))
        .select(
            "service_type",
            zone_ids[0].alias("pulocationid"),
            zone_ids[1].alias("dolocationid"),
            F.col("count").alias("estimated_trips"),
            "service_trips",
        )
    )


def sample_by_file(
    raw_trips: DataFrame,
    downsample_factor: int = 100,
    min_sample_size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Draw a weighted sample of rows with a valid ``total_amount``, stratified by file."""

    def compute_sample_size(row_count: Column) -> Column:
        return F.greatest(F.ceil(row_count / downsample_factor), F.lit(min_sample_size))

    trips_with_total = raw_trips.filter(to_amount("total_amount").isNotNull())
    return sample_by_value(trips_with_total, _FILE_KEY, compute_sample_size, seed)


def estimate_revenue_from_sample(sample: DataFrame) -> DataFrame:
    """Estimate each file's revenue by scaling its sample total by the sampling weight."""
    return sample.groupBy(_FILE_KEY).agg(
        F.max("stratum_rows").alias("row_count"),
        F.count("*").alias("sample_size"),
        (F.sum(to_amount("total_amount")) * F.max("weight")).alias("estimated_revenue"),
    )
