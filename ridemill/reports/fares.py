"""Reports on individual fares in the trip fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.amounts import CENTS, to_amount
from ridemill.functions.clock import DAY
from ridemill.functions.codes import CARD, CASH
from ridemill.operators.asof import asof_join
from ridemill.operators.joins import broadcast_if_small
from ridemill.operators.percentiles import exact_percentiles
from ridemill.plans.facts import ROUTE_KEY
from ridemill.reports.terms import drop_null_pickups, pickup_month
from ridemill.storage import materialize, materialized


def compute_monthly_percentiles(facts: DataFrame) -> DataFrame:
    """Compute exact fare percentiles per service and month.

    Only card and cash trips with a positive fare and distance are included.
    """
    paid_trips = drop_null_pickups(facts).filter(F.col("payment_type").isin(CARD, CASH))
    fares = paid_trips.filter("fare_amount > 0 AND trip_distance > 0").select(
        "*", pickup_month()
    )
    keys = ["service_type", "pickup_month"]
    percentiles = {"p50": 50, "p90": 90, "p95": 95, "p99": 99}
    return exact_percentiles(fares, keys, "fare_amount", percentiles, "trips")


@materialized("overcharges")
def overcharges(
    facts: DataFrame, min_route_trips: int = 10, fence: int = 3
) -> DataFrame:
    """Return fares more than ``fence`` interquartile ranges above their route's upper quartile.

    The fares are used twice, so a narrow projection is materialized to avoid repeating the
    deduplication. The quartiles are also materialized so that their size is known and they can be
    broadcast, which avoids shuffling high-volume routes.
    """
    columns = ["service_type", "tripid", *ROUTE_KEY, "fare_amount"]
    fares = materialize(facts.filter("fare_amount > 0").select(columns), "fares")
    percentiles = {"lower_quartile": 25, "upper_quartile": 75}
    route_quartiles = exact_percentiles(
        fares, ROUTE_KEY, "fare_amount", percentiles, "route_trips"
    )
    route_quartiles = materialize(
        route_quartiles.filter(F.col("route_trips") >= min_route_trips),
        "route-quartiles",
    )
    q1, q3 = map(F.col, percentiles)
    return (
        fares.join(broadcast_if_small(route_quartiles), list(ROUTE_KEY))
        .filter(F.col("fare_amount") > q3 + fence * (q3 - q1))
        .select(*columns, "route_trips", *percentiles)
    )


def compare_with_app_fares(
    facts: DataFrame, app_rides: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Compare each taxi fare with the latest app fare on the same route as of its pickup time.

    If several app rides share a pickup time, the lowest fare is used.
    """
    app_fares = (
        app_rides.select(
            "pulocationid",
            "dolocationid",
            "pickup_datetime",
            to_amount("base_passenger_fare"),
        )
        .toDF(*ROUTE_KEY, "app_pickup_datetime", "app_fare")
        .filter("app_fare > 0")
        .groupBy(*ROUTE_KEY, "app_pickup_datetime")
        .agg(F.min("app_fare").alias("app_fare"))
    )
    matched = asof_join(
        facts,
        app_fares,
        ROUTE_KEY,
        left_time="pickup_datetime",
        right_time="app_pickup_datetime",
        tolerance_seconds=max_age_days * DAY,
    )
    difference = (
        (F.col("fare_amount") - F.col("app_fare"))
        .try_cast(CENTS)
        .alias("fare_difference")
    )
    return matched.select(
        "service_type",
        "tripid",
        "fare_amount",
        "app_pickup_datetime",
        "app_fare",
        difference,
    )
