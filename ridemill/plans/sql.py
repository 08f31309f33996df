"""DuckDB SQL reference implementations of the models over the source tables, used by the tests."""

from ridemill.functions.codes import NULL_KEY_PLACEHOLDER
from ridemill.functions.sql import (
    to_amount_sql,
    month,
    payment_label,
    parse_lenient_integer_sql,
)
from ridemill.plans.layouts import REVENUE_SUMS
from ridemill.sources.sql import (
    EXPORTED_GREEN_TRIPS_SQL,
    EXPORTED_YELLOW_TRIPS_SQL,
    RELEASED_ZONES_SQL,
)

KNOWN_ZONES_SQL = "SELECT * FROM zone_lookup WHERE borough <> 'Unknown'"

RAW_TAXI_TRIPS_SQL = """
SELECT 'yellow' AS service_type, vendorid::VARCHAR AS provider,
    * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
FROM yellow_trips
UNION ALL BY NAME
SELECT 'green' AS service_type, vendorid::VARCHAR AS provider,
    * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
FROM green_trips
"""

RAW_TRIPS_SQL = f"""
{RAW_TAXI_TRIPS_SQL}
UNION ALL BY NAME
SELECT 'fhv' AS service_type, dispatching_base_num AS provider, * FROM fhv_trips
UNION ALL BY NAME
SELECT 'hvfhv' AS service_type, hvfhs_license_num AS provider,
    * RENAME (trip_miles AS trip_distance, base_passenger_fare AS fare_amount, tips AS tip_amount)
FROM hvfhv_trips
"""


def _tripid_sql(provider_column: str, pickup_column: str) -> str:
    return f"md5({provider_column} || '-' || coalesce({pickup_column}::VARCHAR, '{NULL_KEY_PLACEHOLDER}'))"


def _deduplicate_sql(table: str, provider_column: str, pickup_column: str) -> str:
    return f"""(
        SELECT * FROM {table} AS trip WHERE {provider_column} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {provider_column}, {pickup_column} ORDER BY trip) = 1)"""


def _staged_taxi_sql(
    table: str, prefix: str, trip_type_expr: str, fee_column: str
) -> str:
    charge_columns = [
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        fee_column,
    ]
    charge_columns += ["improvement_surcharge", "total_amount"]
    return f"""
SELECT {_tripid_sql("vendorid", f"{prefix}_pickup_datetime")} AS tripid, vendorid, ratecodeid,
    pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
    {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
    store_and_fwd_flag, passenger_count, {to_amount_sql("trip_distance")} AS trip_distance,
    {trip_type_expr} AS trip_type, {", ".join(f"{to_amount_sql(name)} AS {name}" for name in charge_columns)},
    coalesce(payment_type, 0) AS payment_type,
    {payment_label("payment_type")} AS payment_type_description
FROM {_deduplicate_sql(table, "vendorid", f"{prefix}_pickup_datetime")}
"""


def _duplicate_count_sql(column: str, table: str) -> str:
    duplicates_sql = (
        f"SELECT {column} FROM {table} GROUP BY {column} HAVING count({column}) > 1"
    )
    return f"(SELECT count(*) FROM ({duplicates_sql}))"


def _join_known_zones_sql(trips_sql: str) -> str:
    zone_joins = "".join(
        f"""
        JOIN (SELECT locationid, borough, zone FROM ({KNOWN_ZONES_SQL}))
            AS {role}({role}_locationid, {role}_borough, {role}_zone) USING ({role}_locationid)"""
        for role in ("pickup", "dropoff")
    )
    return f"({trips_sql}) AS trip {zone_joins}"


_ZONE_COLUMNS_SQL = ", ".join(
    f"{role}_{name}"
    for role in ("pickup", "dropoff")
    for name in ("locationid", "borough", "zone")
)


def taxi_facts_sql(
    green_source: str = "green_trips", yellow_source: str = "yellow_trips"
) -> str:
    """Build the trip facts query from two tables or subqueries of raw trips."""
    staged_sql = f"""
        SELECT 'Green' AS service_type, *
        FROM ({_staged_taxi_sql(green_source, "lpep", "trip_type", "ehail_fee")})
        UNION ALL
        SELECT 'Yellow', * FROM ({_staged_taxi_sql(yellow_source, "tpep", "1::BIGINT", "airport_fee")})"""
    leading_columns = "tripid, vendorid, service_type, ratecodeid"
    return f"""
SELECT {leading_columns}, {_ZONE_COLUMNS_SQL}, trip.* EXCLUDE ({leading_columns}, pickup_locationid, dropoff_locationid)
FROM {_join_known_zones_sql(staged_sql)}
"""


def revenue_mart_sql(facts_sql: str) -> str:
    """Build the revenue mart query from a trip facts query."""
    return f"""
SELECT pickup_zone AS revenue_zone, {month("pickup_datetime")}::TIMESTAMP AS revenue_month,
    service_type, {", ".join(f"sum({charge}) AS {name}" for charge, name in REVENUE_SUMS.items())},
    count(*) AS total_monthly_trips,
    avg(passenger_count::DOUBLE) AS avg_monthly_passenger_count,
    avg(trip_distance)::DOUBLE AS avg_monthly_trip_distance
FROM ({facts_sql})
GROUP BY ALL
"""


STAGED_GREEN_SQL = _staged_taxi_sql("green_trips", "lpep", "trip_type", "ehail_fee")
STAGED_YELLOW_SQL = _staged_taxi_sql("yellow_trips", "tpep", "1::BIGINT", "airport_fee")

STAGED_FHV_SQL = f"""
SELECT {_tripid_sql("dispatching_base_num", "pickup_datetime")} AS tripid, dispatching_base_num,
    pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid, affiliated_base_number,
    pickup_datetime, dropoff_datetime, sr_flag,
    if({parse_lenient_integer_sql("sr_flag")} = 1, 'Shared', 'Non-Shared') AS sr_flag_description
FROM {_deduplicate_sql("fhv_trips", "dispatching_base_num", "pickup_datetime")}
"""

ZONE_DIMENSION_SQL = """
SELECT * REPLACE (service_zone.replace('Boro', 'Green') AS service_zone) FROM zone_lookup
"""

TAXI_FACTS_SQL = taxi_facts_sql()

FHV_FACTS_SQL = f"""
SELECT tripid, dispatching_base_num, affiliated_base_number, {_ZONE_COLUMNS_SQL},
    pickup_datetime, dropoff_datetime, sr_flag, sr_flag_description
FROM {_join_known_zones_sql(STAGED_FHV_SQL)}
"""

REVENUE_MART_SQL = revenue_mart_sql(TAXI_FACTS_SQL)

CHECK_REPORT_SQL = f"""
WITH staged AS ({STAGED_GREEN_SQL}), listed AS (SELECT locationid FROM zone_lookup)
SELECT *, if(failures = 0, 'pass', severity) AS status
FROM (
    SELECT 'stg_green', 'unique', 'tripid', 'warn', count(*)
    FROM (SELECT tripid FROM staged WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_green', 'not_null', 'tripid', 'warn', count(*) FROM staged WHERE tripid IS NULL
    UNION ALL
    SELECT 'stg_green', 'relationships', 'pickup_locationid', 'warn', count(pickup_locationid)
    FROM staged ANTI JOIN listed ON locationid = pickup_locationid
    UNION ALL
    SELECT 'stg_green', 'relationships', 'dropoff_locationid', 'warn', count(dropoff_locationid)
    FROM staged ANTI JOIN listed ON locationid = dropoff_locationid
    UNION ALL
    SELECT 'stg_green', 'accepted_values', 'payment_type', 'warn', count(DISTINCT payment_type)
    FROM staged WHERE payment_type NOT BETWEEN 1 AND 6
    UNION ALL
    SELECT 'monthly_revenue', 'not_null', 'revenue_monthly_total_amount', 'error', count(*)
    FROM ({REVENUE_MART_SQL}) WHERE revenue_monthly_total_amount IS NULL
) AS checks(model_name, check_name, column_name, severity, failures)
"""

ALL_CHECKS_REPORT_SQL = f"""
WITH yellow AS ({STAGED_YELLOW_SQL}), facts AS ({TAXI_FACTS_SQL}), ends AS (
    UNPIVOT (
        SELECT 'stg_yellow' AS model, pickup_locationid, dropoff_locationid FROM yellow
        UNION ALL SELECT 'stg_fhv', pickup_locationid, dropoff_locationid FROM ({STAGED_FHV_SQL})
    ) ON pickup_locationid, dropoff_locationid INTO NAME role VALUE locationid
), unlisted AS (FROM ends ANTI JOIN zone_lookup USING (locationid))
FROM ({CHECK_REPORT_SQL})
UNION ALL
SELECT *, if(failures = 0, 'pass', severity)
FROM (
    SELECT model, 'relationships', role, 'warn', count(locationid)
    FROM (
        SELECT model, unnest(['pickup_locationid', 'dropoff_locationid']) AS role
        FROM (VALUES ('stg_yellow'), ('stg_fhv')) AS models(model)
    ) LEFT JOIN unlisted USING (model, role) GROUP BY model, role
    UNION ALL
    SELECT 'stg_yellow', 'accepted_values', 'payment_type', 'warn', count(DISTINCT payment_type)
    FROM yellow WHERE payment_type NOT BETWEEN 1 AND 6
    UNION ALL
    SELECT 'dim_zones', 'unique', 'locationid', 'error', {_duplicate_count_sql("locationid", "zone_lookup")}
    UNION ALL
    SELECT 'dim_zones', 'unique', 'zone', 'warn', {_duplicate_count_sql("zone", "zone_lookup")}
    UNION ALL
    SELECT 'dim_zones', 'not_null', 'zone', 'warn', count(*) - count(zone) FROM zone_lookup
    UNION ALL
    SELECT 'stg_yellow', 'unique', 'tripid', 'error', {_duplicate_count_sql("tripid", "yellow")}
    UNION ALL
    SELECT 'stg_fhv', 'unique', 'tripid', 'error', {_duplicate_count_sql("tripid", f"({STAGED_FHV_SQL})")}
    UNION ALL
    SELECT 'fact_trips', 'unique', 'service_type, tripid', 'error',
        {_duplicate_count_sql("service_type || tripid", "facts")}
    UNION ALL
    SELECT 'fact_trips', 'not_null', 'total_amount', 'warn', count(*) - count(total_amount)
    FROM facts
    UNION ALL
    SELECT 'fact_fhv_trips', 'unique', 'tripid', 'error', {_duplicate_count_sql("tripid", f"({FHV_FACTS_SQL})")}
) AS checks(model_name, check_name, column_name, severity, failures)
"""

BUILD_SUMMARY_SQL = f"""
SELECT models.*,
    count(*) FILTER (status = 'warn') AS warnings, count(*) FILTER (status = 'error') AS errors
FROM (
    SELECT 'stg_green', 'view', count(*), 21 FROM ({STAGED_GREEN_SQL})
    UNION ALL SELECT 'stg_yellow', 'view', count(*), 21 FROM ({STAGED_YELLOW_SQL})
    UNION ALL SELECT 'stg_fhv', 'view', count(*), 9 FROM ({STAGED_FHV_SQL})
    UNION ALL SELECT 'dim_zones', 'view', count(*), 4 FROM zone_lookup
    UNION ALL SELECT 'fact_trips', 'table', count(*), 26 FROM ({TAXI_FACTS_SQL})
    UNION ALL SELECT 'fact_fhv_trips', 'table', count(*), 13 FROM ({FHV_FACTS_SQL})
    UNION ALL SELECT 'monthly_revenue', 'table', count(*), 14 FROM ({REVENUE_MART_SQL})
) AS models(model_name, materialized, row_count, column_count)
LEFT JOIN ({CHECK_REPORT_SQL}) USING (model_name)
GROUP BY ALL
"""

SAMPLED_FACTS_SQL = f"""
WITH sampled(service_type, tripid) AS (
    (SELECT 'Green', tripid FROM ({STAGED_GREEN_SQL}) ORDER BY tripid LIMIT 100)
    UNION ALL (SELECT 'Yellow', tripid FROM ({STAGED_YELLOW_SQL}) ORDER BY tripid LIMIT 100)
    UNION ALL (SELECT 'FHV', tripid FROM ({STAGED_FHV_SQL}) ORDER BY tripid LIMIT 100)
), facts AS (
    SELECT 'fact_trips' AS model_name, * FROM ({TAXI_FACTS_SQL})
    UNION ALL BY NAME
    SELECT 'fact_fhv_trips' AS model_name, 'FHV' AS service_type, * FROM ({FHV_FACTS_SQL})
)
SELECT model_name, service_type, tripid, pickup_datetime, pickup_zone, dropoff_zone
FROM facts JOIN sampled USING (service_type, tripid)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY tripid, service_type) <= 100
"""

_FACT_SOURCE_ROWS_SQL = f"""
WITH kept AS (
    SELECT 'Green' AS service_type, lpep_pickup_datetime AS pickup, *
    FROM {_deduplicate_sql("green_trips", "vendorid", "lpep_pickup_datetime")}
    UNION ALL BY NAME
    SELECT 'Yellow' AS service_type, tpep_pickup_datetime AS pickup, *
    FROM {_deduplicate_sql("yellow_trips", "vendorid", "tpep_pickup_datetime")}
), known AS (SELECT locationid FROM ({KNOWN_ZONES_SQL}))
FROM kept WHERE pulocationid IN (FROM known) AND dolocationid IN (FROM known)
"""

REVENUE_MATURITY_SQL = f"""
SELECT *, sum(trips) OVER (same_month ORDER BY lag_months) / sum(trips) OVER same_month
    AS share_so_far
FROM (
    SELECT service_type, {month("pickup")} AS pickup_month,
        date_diff('month', pickup_month, file_month)::INTEGER AS lag_months,
        count(*) AS trips, sum({to_amount_sql("total_amount")}) AS revenue
    FROM ({_FACT_SOURCE_ROWS_SQL}) WHERE pickup IS NOT NULL GROUP BY ALL
)
WINDOW same_month AS (PARTITION BY service_type, pickup_month)
"""

ROUNDING_EFFECT_SQL = f"""
WITH rounded AS (
    SELECT service_type, {month("pickup")} AS pickup_month,
        {to_amount_sql("fare_amount")} AS fare, {to_amount_sql("fare_amount", "DECIMAL(38,0)")} AS whole_fare,
        {to_amount_sql("total_amount")} AS total, {to_amount_sql("total_amount", "DECIMAL(38,0)")} AS whole_total
    FROM ({_FACT_SOURCE_ROWS_SQL})
)
SELECT service_type, pickup_month, count(*) AS trips,
    sum(fare) AS fare_cents, sum(whole_fare) FILTER (fare IS NOT NULL) AS fare_whole,
    sum(total) AS total_cents, sum(whole_total) FILTER (total IS NOT NULL) AS total_whole,
    total_whole::DECIMAL(38,2) - total_cents AS total_difference
FROM rounded
GROUP BY service_type, pickup_month
"""

_PREVIOUS_FILES_FILTER_SQL = (
    f"WHERE file_month < (SELECT max(file_month) FROM ({RAW_TAXI_TRIPS_SQL}))"
)
_PREVIOUS_FACTS_SQL = taxi_facts_sql(
    f"(FROM green_trips {_PREVIOUS_FILES_FILTER_SQL})",
    f"(FROM yellow_trips {_PREVIOUS_FILES_FILTER_SQL})",
)

MART_CHANGES_SQL = f"""
WITH sides AS (
    SELECT false AS is_new, * FROM ({revenue_mart_sql(_PREVIOUS_FACTS_SQL)})
    UNION ALL SELECT true, * FROM ({REVENUE_MART_SQL})
), compared AS (
    SELECT revenue_zone, revenue_month, service_type,
        coalesce(max(total_monthly_trips) FILTER (NOT is_new), 0) AS old_trips,
        coalesce(max(total_monthly_trips) FILTER (is_new), 0) AS new_trips,
        max(revenue_monthly_total_amount) FILTER (NOT is_new) AS old_total,
        max(revenue_monthly_total_amount) FILTER (is_new) AS new_total
    FROM sides GROUP BY ALL
)
SELECT revenue_zone, revenue_month, service_type,
    CASE 0 WHEN old_trips THEN 'insert' WHEN new_trips THEN 'delete' ELSE 'update' END
        AS change_type,
    old_trips, new_trips, old_total, new_total
FROM compared
WHERE old_trips <> new_trips OR old_total IS DISTINCT FROM new_total
"""

ALL_TAXI_ROWS_SQL = f"""
SELECT * EXCLUDE (service_type, provider, airport_fee, ehail_fee, trip_type, file_month),
    service_type
FROM ({RAW_TAXI_TRIPS_SQL})
"""

DISTINCT_TAXI_ROWS_SQL = f"""
SELECT DISTINCT * EXCLUDE (service_type, provider, airport_fee, ehail_fee, trip_type, file_month),
    coalesce(ehail_fee, airport_fee) AS ehail_fee,
    if(service_type = 'green', trip_type, 1) AS trip_type,
    if(service_type = 'green', 'Green', 'Yellow') AS service_type
FROM ({RAW_TAXI_TRIPS_SQL})
"""

UNIFIED_TRIPS_SQL = f"""
SELECT service_type, provider, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
    (SELECT borough FROM zone_lookup WHERE locationid = pulocationid) AS pickup_borough,
    (SELECT borough FROM zone_lookup WHERE locationid = dolocationid) AS dropoff_borough,
    {to_amount_sql("trip_distance")} AS miles, {to_amount_sql("fare_amount")} AS fare,
    {to_amount_sql("tip_amount")} AS tip, {to_amount_sql("ehail_fee")} AS ehail_fee,
    {to_amount_sql("airport_fee")} AS airport_fee, file_month
FROM ({RAW_TRIPS_SQL})
"""

ZONE_HISTORY_SQL = f"""
WITH releases AS (
    SELECT *, row_number() OVER (ORDER BY release_no) AS list_no
    FROM (SELECT DISTINCT release_no FROM zone_csv_lines)
), listed AS (
    SELECT list_no, locationid, borough, zone, replace(service_zone, 'Boro', 'Green') service_zone
    FROM (
        SELECT 0 AS list_no, * FROM zone_lookup UNION ALL BY NAME
        FROM ({RELEASED_ZONES_SQL}) NATURAL JOIN releases WHERE locationid IS NOT NULL
        QUALIFY line_no = min(line_no) OVER (PARTITION BY release_no, locationid)
    )
), carried AS (SELECT * REPLACE (list_no + 1 AS list_no) FROM listed),
opened AS (FROM listed EXCEPT FROM carried), closed AS (FROM carried EXCEPT FROM listed)
SELECT locationid, row_number() OVER (PARTITION BY locationid ORDER BY list_no)::INT AS version_no,
    borough, zone, service_zone, release_no AS valid_from_release, valid_to_release,
    valid_to_release IS NULL AS is_current
FROM (
    SELECT *, (
        SELECT min(release_no) FROM closed NATURAL JOIN releases
        WHERE closed.locationid = opened.locationid AND closed.list_no > opened.list_no
    ) AS valid_to_release
    FROM opened
) LEFT JOIN releases USING (list_no)
"""


def _apply_reissues_sql(table: str, exported_sql: str) -> str:
    return f"""(
        WITH reissued AS (
            SELECT * EXCLUDE (lake_year, lake_month), make_date(lake_year, lake_month, 1) file_month
            FROM ({exported_sql})
        )
        FROM {table} ANTI JOIN reissued USING (file_month) UNION ALL BY NAME FROM reissued)"""


_RESTATED_FACTS_SQL = taxi_facts_sql(
    _apply_reissues_sql("green_trips", EXPORTED_GREEN_TRIPS_SQL),
    _apply_reissues_sql("yellow_trips", EXPORTED_YELLOW_TRIPS_SQL),
)
_COMPARED_COLUMNS_SQL = (
    "* REPLACE (if(service_type = 'Green', ehail_fee, NULL) AS ehail_fee)"
)

RESTATED_TRIPS_SQL = f"""
WITH was AS (SELECT {_COMPARED_COLUMNS_SQL} FROM ({TAXI_FACTS_SQL})),
now AS (SELECT {_COMPARED_COLUMNS_SQL} FROM ({_RESTATED_FACTS_SQL}))
SELECT service_type, tripid,
    CASE WHEN gone.tripid IS NULL THEN 'insert' WHEN come.tripid IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    gone.pickup_locationid AS old_pickup_locationid,
    come.pickup_locationid AS new_pickup_locationid,
    gone.total_amount AS old_total_amount, come.total_amount AS new_total_amount
FROM (FROM was EXCEPT FROM now) AS gone
FULL JOIN (FROM now EXCEPT FROM was) AS come USING (service_type, tripid)
"""
