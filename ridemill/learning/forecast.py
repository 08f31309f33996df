"""Forecast daily demand for each zone.

The forecast is the zone's weekly level multiplied by its day-of-week share. Most zones have too few
trips to estimate either reliably, so both are shrunk toward a citywide prior: the level toward the
city's recent trend, and the shares toward its weekly seasonality. The more trips a zone has, the
less it is shrunk.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.amounts import safe_divide
from ridemill.reports.terms import drop_null_pickups, pickup_date, trip_count
from ridemill.storage import materialize

RECENT_WEEKS = 4
# Half-life of the exponential decay used to weight long-term history.
HALF_LIFE_WEEKS = 26
# Prior strength: the trip count at which a zone's data and the citywide prior have equal weight.
PRIOR_TRIPS = 100

_ZONE = "pickup_locationid"


def forecast_pickups(facts: DataFrame, first_day: date, days: int = 28) -> DataFrame:
    """Forecast daily pickups from data before ``first_day``, with actual and baseline counts.

    The seasonal naive baseline repeats the last week. Every zone with history gets a row per day.
    """
    daily_counts = materialize(
        drop_null_pickups(facts).groupBy(_ZONE, pickup_date()).agg(trip_count()),
        "daily-trips",
    )
    history = daily_counts.filter(F.col("pickup_date") < first_day)
    day_number = F.explode(F.sequence("day_of_week", F.lit(days - 1), F.lit(7)))
    forecast = (
        _weekly_pattern(history, first_day)
        .filter(F.col("day_of_week") < days)
        .withColumn("day_number", day_number)
        .withColumn("forecast_date", F.date_add(F.lit(first_day), "day_number"))
    )
    actuals = daily_counts.toDF(_ZONE, "forecast_date", "actual_trips")
    return (
        forecast.join(actuals, [_ZONE, "forecast_date"], "left")
        .select(*actuals.columns, "baseline_trips", "predicted_trips")
        .fillna(0, ["actual_trips", "predicted_trips"])
    )


def _weekly_pattern(history: DataFrame, first_day: date) -> DataFrame:
    """Return predicted and baseline trips per zone and ``day_of_week`` (0 is ``first_day``)."""
    days_ago = F.datediff(F.lit(first_day), "pickup_date")
    trips = F.col("trips")
    weeks_ago = F.ceil(days_ago / 7)
    observed_counts = history.groupBy(
        _ZONE, F.pmod(-days_ago, 7).alias("day_of_week")
    ).agg(
        F.sum(F.when(weeks_ago == 1, trips)).alias("baseline_trips"),
        F.sum(F.when(weeks_ago <= RECENT_WEEKS, trips)).alias("recent"),
        F.sum(trips * F.pow(0.5, weeks_ago / HALF_LIFE_WEEKS)).alias("usual"),
    )
    zones = history.select(_ZONE).distinct()
    zone_weekdays = zones.withColumn("day_of_week", F.expr("explode(sequence(0, 6))"))
    counts = zone_weekdays.join(observed_counts, zone_weekdays.columns, "left").fillna(
        0
    )

    zone_window = Window.partitionBy(_ZONE)
    weekday_window = Window.partitionBy("day_of_week")
    counts = counts.withColumns(
        {
            f"weekday_{name}": F.sum(name).over(weekday_window)
            for name in ("recent", "usual")
        }
    )
    # Every zone has all seven weekdays, so summing their citywide totals gives the city total.
    zone_recent, zone_long_term, city_recent, city_long_term = (
        F.sum(name).over(zone_window)
        for name in ("recent", "usual", "weekday_recent", "weekday_usual")
    )
    expected_trips = city_recent * safe_divide(zone_long_term, city_long_term)
    weekly_level = (
        expected_trips
        * (zone_recent + PRIOR_TRIPS)
        / (expected_trips + PRIOR_TRIPS)
        / RECENT_WEEKS
    )
    city_share = safe_divide("weekday_usual", city_long_term)
    weekday_share = (F.col("usual") + PRIOR_TRIPS * city_share) / (
        zone_long_term + PRIOR_TRIPS
    )
    return counts.withColumn("predicted_trips", weekly_level * weekday_share)
