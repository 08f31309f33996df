"""Aggregated trip counts for external publication.

A single trip between two zones on a known day can re-identify its rider. Suppressing all such cells
would drop most data for outlying zones, so they are rolled up to coarser levels until each meets a
minimum trip count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.plans.facts import ROUTE_KEY
from ridemill.reports.terms import (
    drop_null_pickups,
    pickup_date,
    pickup_month,
    trip_count,
)

MIN_TRIPS = 5

_BOROUGH_COLUMNS = ("pickup_borough", "dropoff_borough")
_FINEST_LEVEL = "day and zones"
# Rollup levels from finest to coarsest, mapped to the columns set to null at each level.
_ROLLUP_LEVELS = {
    "month and zones": ("pickup_date",),
    "month and boroughs": ROUTE_KEY,
    "month": _BOROUGH_COLUMNS,
    "none": ("pickup_month",),
}


def roll_up_small_cells(facts: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Count trips per day and route, rolling up cells below ``min_trips`` to coarser levels.

    ``detail`` holds a cell's aggregation level, and its rolled-up columns are null. A coarse cell
    counts only trips not reported at a finer level, so no cell is a subtotal of others. Every trip
    with a pickup time is counted in exactly one cell, except that a final remainder below
    ``min_trips`` is suppressed.

    A minimum cell size is not a formal privacy guarantee: small cells may still be inferred by
    differencing against exact totals or another release covering the same months.
    """
    cells = (
        drop_null_pickups(facts)
        .groupBy(
            F.lit(_FINEST_LEVEL).alias("detail"),
            pickup_month(),
            pickup_date(),
            *_BOROUGH_COLUMNS,
            *ROUTE_KEY,
        )
        .agg(trip_count())
    )
    keys = cells.drop("trips").columns
    meets_threshold = F.col("trips") >= min_trips
    for level, columns_to_null in _ROLLUP_LEVELS.items():
        rollup_exprs = {
            name: F.when(meets_threshold, F.col(name)) for name in columns_to_null
        }
        rollup_exprs["detail"] = F.when(meets_threshold, F.col("detail")).otherwise(
            level
        )
        cells = (
            cells.withColumns(rollup_exprs)
            .groupBy(keys)
            .agg(F.sum("trips").alias("trips"))
        )
    return cells.filter(meets_threshold)
