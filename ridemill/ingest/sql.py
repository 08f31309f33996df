"""DuckDB reference queries that compute the ingest jobs' expected results for tests."""

from ridemill.functions.sql import to_amount_sql, month, short_base_id
from ridemill.plans.sql import RAW_TAXI_TRIPS_SQL

DATED_APP_RIDES_SQL = f"""
SELECT pickup_datetime::DATE AS pickup_date, dropoff_datetime::DATE AS dropoff_date,
    pulocationid, dolocationid, hvfhs_license_num,
    {short_base_id("dispatching_base_num")} AS base_id
FROM hvfhv_trips
"""

TRIPS_PER_SERVICE_SQL = f"""
SELECT service_type, count(*) AS total FROM ({RAW_TAXI_TRIPS_SQL}) GROUP BY ALL
"""

MONTH_TOTALS_SQL = f"""
WITH calendar AS (
    SELECT service_type,
        unnest(range(DATE '2020-10-01', DATE '2021-03-01', INTERVAL 1 MONTH))::DATE AS file_month
    FROM unnest(['green', 'yellow']) AS services(service_type)
), trips AS (
    SELECT service_type, {month("file_month")} AS file_month, {to_amount_sql("total_amount")} AS total
    FROM ({RAW_TAXI_TRIPS_SQL})
)
SELECT calendar.*, count(trips.file_month) AS row_count, sum(total) AS total_amount
FROM calendar LEFT JOIN trips USING (service_type, file_month)
GROUP BY ALL
"""

LOAD_FIGURES_SQL = f"""
SELECT file_month, count(*) AS row_count, count(vendorid) AS vendor_rows,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
    sum({to_amount_sql("total_amount")}) AS total_amount
FROM yellow_trips
GROUP BY file_month
"""
