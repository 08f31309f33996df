"""Timeliness, completeness and distribution drift checks for the monthly files.

``trips`` refers to the output of ``plans.services.union_service_trips``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.amounts import is_finite, safe_divide
from ridemill.functions.clock import day_of, truncate_to_month, seconds_between
from ridemill.operators.unions import union_by_name
from ridemill.schedule import Schedule, list_scheduled_files
from ridemill.schemas import ALL_SERVICES
from ridemill.session import create_local_df
from ridemill.sources.journal import FILE_SCHEMA

# A month's file is fetched on this day of the following month.
DUE_DAY = 2


def check_timeliness(
    deliveries: DataFrame, trips: DataFrame, schedule: Schedule
) -> DataFrame:
    """Report each file's delivery status, first delivery time, delivery count and row count.

    Covers every file that is scheduled, delivered or has rows. The status is ``on_time``, ``late``,
    ``missing`` (scheduled but never delivered) or ``unscheduled``. For a missing file, the row
    count is the number of rows that a scheduled load would miss.
    """
    key_cols = FILE_SCHEMA.names
    scheduled = create_local_df(
        deliveries.sparkSession, list_scheduled_files(schedule), FILE_SCHEMA
    )
    file_records = union_by_name(
        [
            scheduled.withColumn("is_scheduled", F.lit(True)),
            deliveries.filter(
                F.col("service").isin([service.name for service in schedule])
            ),
            trips.selectExpr(
                "service_type AS service", "file_month", "true AS is_trip"
            ),
        ]
    )
    file_stats = file_records.groupBy(key_cols).agg(
        F.count("is_scheduled").alias("times_scheduled"),
        F.count("delivery_id").alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.count("is_trip").alias("row_count"),
    )
    due_date = F.date_add(F.last_day("file_month"), DUE_DAY)
    days_late = F.datediff(day_of("first_delivered_at"), due_date)
    status = (
        F.when(F.col("times_scheduled") == 0, "unscheduled")
        .when(F.col("deliveries") == 0, "missing")
        .when(days_late > 0, "late")
        .otherwise("on_time")
    )
    return file_stats.select(
        *key_cols,
        status.alias("status"),
        due_date.alias("due_date"),
        "first_delivered_at",
        days_late.alias("days_late"),
        "deliveries",
        "row_count",
    )


def compute_daily_coverage(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each file's row count for every day of its month with a weekday baseline.

    A file's ``level`` for a weekday is its second-highest daily count, which is robust to one spike
    or two missing weeks. The baseline, ``usual_rows``, is the greater of that level and the lower
    median of the levels of up to two files on either side, so a file truncated in its first days is
    compared with its neighbours. A day ``is_thin`` if its count is under half the baseline and more
    than four Poisson standard deviations below it. A truncated file ends in a run of such days, and
    a file that is listed in ``deliveries`` but has no rows consists entirely of them.
    """
    service_names = [service.name for service in ALL_SERVICES]
    delivered = deliveries.filter(F.col("service").isin(service_names))
    trips = union_by_name(
        [trips, delivered.selectExpr("service AS service_type", "file_month")]
    )
    file_key = ["service_type", "file_month"]
    month_start = truncate_to_month("file_month")
    pickup_day = F.when(
        truncate_to_month("pickup_datetime") == month_start, F.day("pickup_datetime")
    )
    daily_sql = ", ".join(f"sum(if(day = {day}, count, 0))" for day in range(1, 32))
    daily_counts = (
        trips.groupBy(*file_key, pickup_day.alias("day"))
        .count()
        .groupBy(file_key)
        .agg(F.expr(f"slice(array({daily_sql}), 1, day(last_day(file_month))) AS days"))
    )
    level = F.expr(
        "sort_array(filter(days, (rows, other) -> other % 7 = offset % 7), false)[1]"
    )
    weekdays = daily_counts.withColumn(
        "offset", F.explode(F.lit(list(range(7))))
    ).withColumns(
        {"level": level, "weekday": F.weekday(F.date_add(month_start, "offset"))}
    )
    weekday_window = Window.partitionBy("service_type", "weekday").orderBy("file_month")
    nearby_levels = F.array(
        *(F.lead("level", step).over(weekday_window) for step in (-2, -1, 1, 2))
    )
    baseline = F.expr("greatest(level, get(around, int((size(around) - 1) / 2)))")
    is_low_volume = F.expr(
        "row_count < least(usual_rows / 2, usual_rows - 4 * sqrt(usual_rows))"
    )
    return (
        weekdays.withColumn("around", F.sort_array(F.array_compact(nearby_levels)))
        .withColumn("usual_rows", baseline)
        .withColumn("day", F.expr("explode(sequence(offset, size(days) - 1, 7))"))
        .select(
            *file_key,
            F.date_add(month_start, "day").alias("pickup_date"),
            F.expr("days[day] AS row_count"),
            "usual_rows",
        )
        .withColumn("is_thin", is_low_volume)
    )


def compute_distribution_drift(trips: DataFrame) -> DataFrame:
    """Measure drift in fare, distance, duration and pickup hour between consecutive files.

    ``drift`` is the total variation distance between the two histograms: the share of rows, from 0
    to 1, that would have to change bucket for them to match. Buckets double in width, with one each
    for missing and non-positive values, so unit changes, clock shifts and missing columns are all
    detected. It is null for a service's first file.
    """
    with_duration = trips.withColumn(
        "seconds", seconds_between("pickup_datetime", "dropoff_datetime")
    )
    measure_cols = {
        "fare": "fare_amount",
        "distance": "trip_distance",
        "duration": "seconds",
    }
    buckets = [
        F.when(
            is_finite(column), F.coalesce(F.floor(F.log2(column)), F.lit(-9999))
        ).alias(measure)
        for measure, column in measure_cols.items()
    ]
    buckets.append(F.hour("pickup_datetime").alias("pickup_hour"))
    bucket_counts = (
        with_duration.unpivot(
            ["service_type", "file_month"], buckets, "measure", "band"
        )
        .groupBy("service_type", "measure", "file_month", "band")
        .count()
    )

    series_key = ["service_type", "measure"]
    file_number = F.dense_rank().over(
        Window.partitionBy(series_key).orderBy("file_month")
    )
    share = safe_divide(
        "count", F.sum("count").over(Window.partitionBy(*series_key, "file_month"))
    )
    prev_file_window = (
        Window.partitionBy(*series_key, "band")
        .orderBy("file_number")
        .rangeBetween(-1, -1)
    )
    overlap = F.least(
        "share", F.coalesce(F.max("share").over(prev_file_window), F.lit(0.0))
    )
    drift = F.when(F.max("file_number") > 1, F.round(1 - F.sum("shared"), 9))
    return (
        bucket_counts.withColumns({"file_number": file_number, "share": share})
        .withColumn("shared", overlap)
        .groupBy("service_type", "file_month", "measure")
        .agg(F.sum("count").alias("row_count"), drift.alias("drift"))
    )
