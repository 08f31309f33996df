"""DuckDB SQL reference implementations of the exact reports, used to cross-check results in tests.

These queries favor clarity over performance, using pairwise joins and collecting whole groups into
lists, so they are only suitable for small datasets.
"""

from ridemill.functions.sql import (
    to_amount_sql,
    month,
    percentile,
    seconds_between_sql,
    short_base_id,
)
from ridemill.plans.sql import (
    FHV_FACTS_SQL,
    KNOWN_ZONES_SQL,
    RAW_TRIPS_SQL,
    TAXI_FACTS_SQL,
    ZONE_DIMENSION_SQL,
)

_PICKUP_MONTH_SQL = f"{month('pickup_datetime')} AS pickup_month"

QUARTERLY_GROWTH_SQL = f"""
WITH quarters AS (
    SELECT service_type, year(pickup_datetime)::INTEGER AS pickup_year,
        quarter(pickup_datetime)::INTEGER AS pickup_quarter,
        count(*) AS trips, sum(total_amount) AS revenue
    FROM ({TAXI_FACTS_SQL}) WHERE pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT this.*, earlier.revenue AS prior_revenue,
    (this.revenue - earlier.revenue)::DOUBLE / nullif(earlier.revenue, 0) AS growth
FROM quarters AS this
LEFT JOIN quarters AS earlier ON earlier.service_type = this.service_type
    AND earlier.pickup_quarter = this.pickup_quarter AND earlier.pickup_year = this.pickup_year - 1
"""

REVENUE_ROLLUP_SQL = f"""
SELECT (4 - bit_count(grouping(service_type, pickup_month, pickup_borough, pickup_zone)))::INTEGER
        AS depth,
    service_type, pickup_month, pickup_borough, pickup_zone,
    count(*) AS trips, sum(total_amount) AS revenue, sum(tip_amount) AS tips
FROM (SELECT *, {_PICKUP_MONTH_SQL} FROM ({TAXI_FACTS_SQL}))
GROUP BY ROLLUP (service_type, pickup_month, pickup_borough, pickup_zone)
HAVING count(*) > 0
"""

TOP_ZONES_SQL = f"""
WITH zones AS (
    SELECT service_type, {_PICKUP_MONTH_SQL}, pickup_zone, sum(total_amount) AS revenue
    FROM ({TAXI_FACTS_SQL}) WHERE pickup_datetime IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT service_type, pickup_month,
    row_number() OVER (market ORDER BY revenue DESC, pickup_zone NULLS LAST)::INTEGER AS zone_rank,
    pickup_zone, revenue, revenue::DOUBLE / nullif(sum(revenue) OVER market, 0) AS revenue_share
FROM zones
WINDOW market AS (PARTITION BY service_type, pickup_month)
QUALIFY zone_rank <= 10
"""

HOURLY_REVENUE_SQL = f"""
SELECT pickup_locationid, date_trunc('hour', pickup_datetime) AS hour_start, pickup_zone,
    count(*) FILTER (service_type = 'Green') AS green_trips,
    sum(total_amount) FILTER (service_type = 'Green') AS green_revenue,
    count(*) FILTER (service_type = 'Yellow') AS yellow_trips,
    sum(total_amount) FILTER (service_type = 'Yellow') AS yellow_revenue
FROM ({TAXI_FACTS_SQL}) WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
"""

DAILY_TREND_SQL = f"""
WITH days AS (
    SELECT service_type, pickup_borough, pickup_datetime::DATE AS pickup_date,
        count(*) AS trips, coalesce(sum(total_amount), 0) AS revenue
    FROM ({TAXI_FACTS_SQL}) WHERE pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT *,
    sum(revenue) OVER (
        PARTITION BY service_type, pickup_borough ORDER BY pickup_date
        RANGE INTERVAL 6 DAY PRECEDING
    )::DOUBLE / 7 AS week_mean,
    sum(revenue) OVER (
        PARTITION BY service_type, pickup_borough, year(pickup_date) ORDER BY pickup_date
    ) AS year_to_date
FROM days
"""

PAYMENT_MIX_SQL = f"""
SELECT service_type, pickup_month, pickup_borough, payment_type_description, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY service_type, pickup_month, pickup_borough)
        AS trip_share,
    (sum(tip_amount) FILTER (tippable))::DOUBLE / sum(fare_amount) FILTER (tippable) AS tip_rate
FROM (
    SELECT *, {_PICKUP_MONTH_SQL}, fare_amount > 0 AND tip_amount IS NOT NULL AS tippable
    FROM ({TAXI_FACTS_SQL})
)
GROUP BY 1, 2, 3, 4
"""

SERVICE_ZONE_REVENUE_SQL = f"""
WITH zones AS ({ZONE_DIMENSION_SQL})
SELECT service_type, {_PICKUP_MONTH_SQL}, origin.service_zone AS pickup_service_zone,
    destination.service_zone AS dropoff_service_zone,
    count(*) AS trips, sum(total_amount) AS revenue, sum(tolls_amount) AS tolls,
    avg(fare_amount)::DOUBLE AS avg_fare, avg(trip_distance)::DOUBLE AS avg_distance
FROM ({TAXI_FACTS_SQL})
JOIN zones AS origin ON origin.locationid = pickup_locationid
JOIN zones AS destination ON destination.locationid = dropoff_locationid
GROUP BY ALL
"""

MONTHLY_ROUTES_SQL = f"""
SELECT {_PICKUP_MONTH_SQL}, pickup_locationid, dropoff_locationid,
    count(*) AS trips, sum(total_amount) AS revenue, avg(trip_distance)::DOUBLE AS avg_distance,
    (sum(trip_distance) FILTER (is_timed))::DOUBLE / sum(hours) FILTER (is_timed) AS mph
FROM (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 3.6e9 AS hours,
        trip_distance > 0 AND hours > 0 AND hours <= 3 AS is_timed
    FROM ({TAXI_FACTS_SQL})
)
GROUP BY ALL
"""

FARE_PERCENTILES_SQL = f"""
SELECT service_type, {_PICKUP_MONTH_SQL}, count(*) AS trips,
    {", ".join(f"{percentile('fare_amount', percent)} AS p{percent}" for percent in (50, 90, 95, 99))}
FROM ({TAXI_FACTS_SQL})
WHERE pickup_datetime IS NOT NULL AND fare_amount > 0 AND trip_distance > 0
    AND payment_type IN (1, 2)
GROUP BY ALL
"""

OVERCHARGES_SQL = f"""
WITH fares AS (SELECT * FROM ({TAXI_FACTS_SQL}) WHERE fare_amount > 0), routes AS (
    SELECT pickup_locationid, dropoff_locationid, count(*) AS route_trips,
        {percentile("fare_amount", 25)} AS lower_quartile,
        {percentile("fare_amount", 75)} AS upper_quartile
    FROM fares GROUP BY ALL HAVING count(*) >= 10
)
SELECT service_type, tripid, pickup_locationid, dropoff_locationid, fare_amount,
    route_trips, lower_quartile, upper_quartile
FROM fares JOIN routes USING (pickup_locationid, dropoff_locationid)
WHERE fare_amount > upper_quartile + 3 * (upper_quartile - lower_quartile)::DECIMAL(25,2)
"""

APP_FARE_COMPARISON_SQL = f"""
WITH app AS (
    SELECT pulocationid, dolocationid, pickup_datetime AS app_pickup_datetime,
        {to_amount_sql("base_passenger_fare")} AS app_fare
    FROM hvfhv_trips
)
SELECT service_type, tripid, fare_amount, app_pickup_datetime, app_fare,
    TRY_CAST(fare_amount::DECIMAL(20,2) - app_fare AS DECIMAL(18,2)) AS fare_difference
FROM ({TAXI_FACTS_SQL})
LEFT JOIN app ON pulocationid = pickup_locationid AND dolocationid = dropoff_locationid
    AND app_fare > 0
    AND app_pickup_datetime BETWEEN pickup_datetime - INTERVAL 7 DAY AND pickup_datetime
QUALIFY row_number() OVER (
    PARTITION BY service_type, tripid ORDER BY app_pickup_datetime DESC, app_fare
) = 1
"""

DAILY_LONGEST_SQL = f"""
SELECT service_type, pickup_datetime::DATE AS pickup_date, count(*) OVER same_day AS trips,
    {seconds_between_sql()} AS longest_seconds, pickup_datetime, pulocationid, dolocationid
FROM ({RAW_TRIPS_SQL}) WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
WINDOW same_day AS (PARTITION BY service_type, pickup_datetime::DATE)
QUALIFY row_number() OVER (
    same_day ORDER BY epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) DESC,
        pickup_datetime, pulocationid NULLS LAST, dolocationid NULLS LAST
) = 1
"""

MARKET_SHARES_SQL = f"""
WITH counts AS (
    SELECT {_PICKUP_MONTH_SQL}, borough, service_type, count(*) AS trips
    FROM ({RAW_TRIPS_SQL}) JOIN ({KNOWN_ZONES_SQL}) ON locationid = pulocationid
    WHERE pickup_datetime IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_month, borough) AS share FROM counts
)
SELECT *, (
    SELECT sum(if(earlier.service_type = shares.service_type, earlier.share, 0))
    FROM shares AS earlier
    WHERE earlier.borough = shares.borough
        AND earlier.pickup_month = shares.pickup_month - INTERVAL 1 MONTH
) AS prior_share
FROM shares
"""

WEEKLY_PROFILES_SQL = f"""
WITH slots AS (
    SELECT locationid, (slot // 24 + 1)::INTEGER AS iso_weekday, (slot % 24)::INTEGER AS hour_of_day
    FROM (SELECT locationid, unnest(range(168)) AS slot FROM zone_lookup)
), counts AS (
    SELECT slots.*, count(pulocationid) AS trips
    FROM slots LEFT JOIN ({RAW_TRIPS_SQL}) ON pulocationid = locationid
        AND isodow(pickup_datetime) = iso_weekday AND hour(pickup_datetime) = hour_of_day
    GROUP BY ALL
)
SELECT *, trips / nullif(sum(trips) OVER (PARTITION BY locationid), 0) AS zone_share FROM counts
"""

NET_FLOWS_SQL = f"""
WITH moves(locationid, moment, change) AS (
    SELECT pulocationid, pickup_datetime, -1 FROM ({RAW_TRIPS_SQL})
    UNION ALL SELECT dolocationid, dropoff_datetime, 1 FROM ({RAW_TRIPS_SQL})
), hours AS (
    SELECT locationid, date_trunc('hour', moment) AS hour_start,
        count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
        sum(change)::BIGINT AS net_flow
    FROM moves WHERE locationid IS NOT NULL AND moment IS NOT NULL GROUP BY ALL
)
SELECT *, sum(net_flow) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start)::BIGINT
    AS day_balance
FROM hours
"""

DAILY_PEAKS_SQL = f"""
WITH rides AS (
    SELECT service_type, pickup_datetime, dropoff_datetime FROM ({RAW_TRIPS_SQL})
    WHERE dropoff_datetime > pickup_datetime
        AND dropoff_datetime <= pickup_datetime + INTERVAL 1 DAY
), ride_days AS (
    SELECT *, pickup_datetime::DATE + unnest([0, 1]) AS pickup_date FROM rides
), instants AS (
    SELECT service_type, pickup_datetime::DATE AS pickup_date, pickup_datetime AS instant,
        count(*) AS starts
    FROM rides GROUP BY ALL
), loads AS (
    SELECT instants.*, count(*) AS under_way
    FROM instants JOIN ride_days USING (service_type, pickup_date)
    WHERE pickup_datetime <= instant AND instant < dropoff_datetime GROUP BY ALL
)
SELECT service_type, pickup_date, sum(starts)::BIGINT AS trips, max(under_way) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM loads GROUP BY ALL
"""

DEMAND_SPIKES_SQL = f"""
WITH hours AS (
    SELECT pulocationid, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips
    FROM ({RAW_TRIPS_SQL}) WHERE pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
    GROUP BY ALL
)
SELECT hours.*, coalesce(sum(earlier.trips), 0) / 4 AS baseline
FROM hours LEFT JOIN hours AS earlier ON earlier.pulocationid = hours.pulocationid
    AND date_diff('hour', earlier.hour_start, hours.hour_start) IN (168, 336, 504, 672)
WHERE hours.trips >= 10
GROUP BY ALL HAVING hours.trips >= 3 * baseline
"""

TRAVEL_TIMES_SQL = f"""
SELECT *,
    rank() OVER (PARTITION BY pickup_month, pickup_locationid ORDER BY p90_seconds DESC)::INTEGER
    AS slowness_rank
FROM (
    SELECT {_PICKUP_MONTH_SQL}, pickup_locationid, dropoff_locationid, count(*) AS trips,
        {percentile(seconds_between_sql(), 50)} AS p50_seconds, {percentile(seconds_between_sql(), 90)} AS p90_seconds
    FROM ({FHV_FACTS_SQL}) WHERE {seconds_between_sql()} > 0 GROUP BY ALL
)
"""

BASE_ACTIVITY_SQL = f"""
SELECT *, date_diff(
    'month', lag(pickup_month) OVER (PARTITION BY base ORDER BY pickup_month), pickup_month
)::INTEGER - 1 AS silent_months
FROM (
    SELECT upper(trim(dispatching_base_num, ' ')) AS base, {_PICKUP_MONTH_SQL}, count(*) AS trips,
        count(*) FILTER (sr_flag_description = 'Shared') AS shared_trips,
        count(DISTINCT pickup_datetime::DATE) AS active_days,
        count(DISTINCT pickup_locationid) AS pickup_zones
    FROM ({FHV_FACTS_SQL}) WHERE pickup_datetime IS NOT NULL GROUP BY ALL
)
"""

OPERATOR_TRIPS_SQL = """
SELECT pickup_datetime, dropoff_datetime, pulocationid, dolocationid, hvfhs_license_num
FROM hvfhv_trips WHERE hvfhs_license_num = 'HV0003'
"""

WAIT_TIMES_SQL = f"""
SELECT hvfhs_license_num, borough, {_PICKUP_MONTH_SQL},
    coalesce(wav_request_flag = 'Y', false) AS wheelchair_request,
    count(*) AS trips, avg(waited) AS mean_wait,
    {percentile("waited", 50)} AS p50_wait, {percentile("waited", 90)} AS p90_wait,
    count(*) FILTER (wav_match_flag = 'Y') AS wheelchair_vehicles
FROM (SELECT *, {seconds_between_sql("request_datetime", "pickup_datetime")} AS waited FROM hvfhv_trips)
LEFT JOIN zone_lookup ON locationid = pulocationid
WHERE request_datetime <= pickup_datetime
GROUP BY ALL
"""

PAY_AND_MARGINS_SQL = f"""
WITH rides AS (
    SELECT hvfhs_license_num, {_PICKUP_MONTH_SQL}, trip_time, {to_amount_sql("trip_miles")} AS miles,
        {to_amount_sql("base_passenger_fare")} AS fare, {to_amount_sql("driver_pay")} AS pay,
        {to_amount_sql("tips")} AS tip
    FROM hvfhv_trips WHERE pickup_datetime IS NOT NULL
)
SELECT hvfhs_license_num, pickup_month, count(*) AS trips,
    sum(fare) AS fare_sum, sum(pay) AS pay_sum, coalesce(sum(tip), 0) AS tip_sum,
    (fare_sum - pay_sum)::DOUBLE / fare_sum AS operator_share,
    pay_sum::DOUBLE / sum(miles) AS pay_per_mile,
    pay_sum::DOUBLE / (sum(trip_time) / 3600) AS pay_per_hour,
    count(*) FILTER (pay > fare) AS subsidised_trips
FROM rides WHERE pay IS NOT NULL AND fare > 0 AND miles > 0 AND trip_time > 0
GROUP BY hvfhs_license_num, pickup_month
"""

POOLING_PARTNERS_SQL = """
WITH rides AS (
    SELECT DISTINCT dispatching_base_num, pulocationid, pickup_datetime, dropoff_datetime
    FROM hvfhv_trips
    WHERE shared_match_flag = 'Y' AND dropoff_datetime > pickup_datetime
)
SELECT rides.*, count(*) - 1 AS partners
FROM rides JOIN rides AS other USING (dispatching_base_num, pulocationid)
WHERE other.pickup_datetime < rides.dropoff_datetime
    AND rides.pickup_datetime < other.dropoff_datetime
GROUP BY ALL
"""

SHORT_BASE_IDS_SQL = f"""
SELECT service_type, dispatching_base_num, pickup_datetime,
    {short_base_id("dispatching_base_num")} AS base_id
FROM ({RAW_TRIPS_SQL}) WHERE service_type IN ('fhv', 'hvfhv')
"""
