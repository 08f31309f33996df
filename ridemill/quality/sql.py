"""DuckDB SQL equivalents of the quality reports, used as reference implementations in tests."""

from collections.abc import Callable, Sequence

from ridemill.functions.sql import (
    to_amount_sql,
    month,
    payment_label,
    seconds_between_sql,
    parse_strict_sql,
    parse_lenient_integer_sql,
)
from ridemill.plans.sql import KNOWN_ZONES_SQL, RAW_TAXI_TRIPS_SQL, RAW_TRIPS_SQL
from ridemill.quality.profiles import CHARGE_COLUMNS
from ridemill.schemas import ALL_SERVICES, KEYED_SERVICES, TAXIS, Service
from ridemill.sources.sql import (
    EXPORTED_GREEN_TRIPS_SQL,
    EXPORTED_YELLOW_TRIPS_SQL,
    CSV_FIELDS_SQL,
    RELEASED_ZONES_SQL,
    TRIP_DATA_LINES_SQL,
)


def _union_services_sql(
    services: Sequence[Service], build_query: Callable[[Service], str]
) -> str:
    return " UNION ALL ".join(f"({build_query(service)})" for service in services)


def _null_counts_sql(service: Service) -> str:
    null_counts = ", ".join(
        f"count(*) FILTER ({name} IS NULL)" for name in service.schema.names
    )
    return f"""
SELECT *, null_count / row_count AS null_share
FROM (
    SELECT '{service.name}' AS service_type, file_month,
        unnest({service.schema.names}) AS column_name,
        count(*) AS row_count, unnest([{null_counts}]) AS null_count
    FROM {service.table} GROUP BY file_month
)"""


def _duplicate_keys_sql(service: Service) -> str:
    return f"""
SELECT '{service.name}' AS service_type, {service.provider}::VARCHAR AS provider,
    {service.pickup} AS pickup_datetime, count(*) AS row_count,
    count(DISTINCT row({", ".join(service.schema.names)})) AS version_count,
    min(file_month) AS first_file_month, max(file_month) AS last_file_month
FROM {service.table} WHERE {service.provider} IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""


def _row_reconciliation_sql(service: Service) -> str:
    outcomes = ("null_key", "duplicate", "bad_pickup", "bad_dropoff", "fact")
    return f"""
WITH known AS ({KNOWN_ZONES_SQL}), judged AS (
    SELECT file_month, CASE
        WHEN {service.provider} IS NULL THEN 'null_key'
        WHEN row_number() OVER (PARTITION BY {service.provider}, {service.pickup} ORDER BY trip) > 1
            THEN 'duplicate'
        WHEN NOT EXISTS (FROM known WHERE locationid = pulocationid) THEN 'bad_pickup'
        WHEN NOT EXISTS (FROM known WHERE locationid = dolocationid) THEN 'bad_dropoff'
        ELSE 'fact' END AS fate
    FROM {service.table} AS trip
)
SELECT '{service.name}' AS service_type, file_month, count(*) AS source_rows,
    {", ".join(f"count(*) FILTER (fate = '{outcome}') AS {outcome}_rows" for outcome in outcomes)}
FROM judged GROUP BY file_month"""


def _discarded_amounts_sql(service: Service) -> str:
    return f"""
WITH compared AS (
    SELECT {month(service.pickup)} AS pickup_month, row_number() OVER same_key AS place,
        {service.dropoff} AS dropoff, first({service.dropoff}) OVER same_key AS kept_dropoff,
        {to_amount_sql("total_amount")} AS total, first({to_amount_sql("total_amount")}) OVER same_key AS kept
    FROM {service.table} AS trip WHERE vendorid IS NOT NULL
    WINDOW same_key AS (
        PARTITION BY vendorid, {service.pickup} ORDER BY trip ROWS UNBOUNDED PRECEDING)
)
SELECT '{service.name}' AS service_type, pickup_month, CASE
        WHEN dropoff IS DISTINCT FROM kept_dropoff THEN 'another_ride'
        WHEN total IS NOT DISTINCT FROM kept THEN 'repeat'
        WHEN total = -kept THEN 'reversed' ELSE 'restated' END AS cause,
    count(*) AS row_count, coalesce(sum(total), 0) AS total_amount
FROM compared WHERE place > 1 GROUP BY ALL"""


def _log_bucket_sql(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN if({value} > 0, floor(log2({value})), -9999) END"


def _inspected_lines_sql(service: Service) -> str:
    type_checks = ", ".join(
        f"""CASE WHEN fields[{position}] IS NOT NULL
            AND {parse_strict_sql(f"fields[{position}]", field.dataType.simpleString())} IS NULL
            THEN '{field.name}' END"""
        for position, field in enumerate(service.csv_schema, 1)
    )
    return f"""
SELECT *, len(fields) - {len(service.csv_schema)} AS surplus,
    list_filter([{type_checks}], lambda name: name IS NOT NULL AND surplus = 0) AS bad_columns,
    CASE WHEN surplus < 0 THEN 'too_few_fields' WHEN surplus > 0 THEN 'too_many_fields'
        WHEN len(bad_columns) > 0 THEN 'bad_value' END AS reason
FROM ({TRIP_DATA_LINES_SQL}) WHERE service_type = '{service.name}'"""


def _declared_columns_sql(service: Service) -> str:
    return f"""
SELECT '{service.name}' AS service, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type) END AS declared_type
FROM (DESCRIBE {service.table}) WHERE column_name <> 'file_month'"""


def _inferred_type_sql(condition: str) -> str:
    return f"""CASE
        WHEN count(*) FILTER ({condition}) = 0 THEN 'void'
        WHEN bool_and(is_integer) FILTER ({condition}) THEN 'bigint'
        WHEN bool_and(is_decimal) FILTER ({condition}) THEN 'double'
        WHEN bool_and(is_time) FILTER ({condition}) THEN 'timestamp'
        ELSE 'string' END"""


NULL_COUNTS_SQL = _union_services_sql(ALL_SERVICES, _null_counts_sql)
DUPLICATE_KEYS_SQL = _union_services_sql(KEYED_SERVICES, _duplicate_keys_sql)
ROW_RECONCILIATION_SQL = _union_services_sql(KEYED_SERVICES, _row_reconciliation_sql)
DISCARDED_AMOUNTS_SQL = _union_services_sql(TAXIS, _discarded_amounts_sql)
INSPECTED_LINES_SQL = _union_services_sql(TAXIS, _inspected_lines_sql)

QUARANTINED_LINES_SQL = f"""
SELECT file_path, line_no, reason, bad_columns, line_text
FROM ({INSPECTED_LINES_SQL}) WHERE reason IS NOT NULL
"""

ORPHAN_ZONE_IDS_SQL = f"""
SELECT service_type, zone_role, locationid, count(*) AS row_count,
    min(file_month) AS first_file_month, max(file_month) AS last_file_month
FROM (
    SELECT service_type, file_month, unnest(['pickup', 'dropoff']) AS zone_role,
        unnest([pulocationid, dolocationid]) AS locationid
    FROM ({RAW_TRIPS_SQL})
) ANTI JOIN zone_lookup USING (locationid)
WHERE locationid IS NOT NULL
GROUP BY ALL
"""

UNACCEPTED_PAYMENT_TYPES_SQL = f"""
SELECT service_type, file_month, payment_type, count(*) AS row_count
FROM ({RAW_TAXI_TRIPS_SQL}) WHERE payment_type NOT BETWEEN 1 AND 6
GROUP BY ALL
"""

REPORTING_LAGS_SQL = f"""
SELECT service_type, file_month,
    date_diff('month', pickup_datetime, file_month)::INTEGER AS lag_months, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY service_type, file_month) AS file_share
FROM ({RAW_TRIPS_SQL})
GROUP BY 1, 2, 3
"""

TOTAL_DISCREPANCIES_SQL = f"""
SELECT service_type, vendorid, file_month, count(*) AS row_count,
    count(*) FILTER (gap IS NULL) AS null_totals,
    count(*) FILTER (gap > 0) AS over_rows, count(*) FILTER (gap < 0) AS under_rows,
    coalesce(sum(gap), 0) AS net_gap, coalesce(sum(abs(gap)), 0) AS absolute_gap
FROM (
    SELECT *, {to_amount_sql("total_amount")}::DECIMAL(30,2)
        - {" - ".join(f"coalesce({to_amount_sql(charge)}, 0)" for charge in CHARGE_COLUMNS)} AS gap
    FROM ({RAW_TAXI_TRIPS_SQL})
)
GROUP BY ALL
"""

SCHEMA_COMPARISON_SQL = f"""
WITH declared AS (
    SELECT delivery_id, column_name, declared_type
    FROM staged_files JOIN ({_union_services_sql(KEYED_SERVICES, _declared_columns_sql)}) USING (service)
), entries AS (
    SELECT delivery_id, unnest(file_columns) AS entry, generate_subscripts(file_columns, 1) AS place
    FROM staged_files WHERE service IN ('yellow', 'green', 'fhv')
), delivered AS (
    SELECT delivery_id, lower(entry.column_name) AS column_name,
        entry.column_type AS file_type, place
    FROM entries WHERE entry.column_name IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY delivery_id, lower(entry.column_name))
)
SELECT delivery_id, column_name, declared_type, file_type, CASE
    WHEN place IS NULL THEN 'missing'
    WHEN declared_type IS NULL THEN 'extra'
    WHEN file_type = declared_type THEN 'ok'
    WHEN file_type = 'int' AND declared_type IN ('bigint', 'double') THEN 'widens'
    ELSE 'mismatch' END AS status
FROM declared FULL JOIN delivered USING (delivery_id, column_name)
"""

QUARANTINED_TRIPS_SQL = f"""
SELECT * FROM (
    SELECT service_type, file_month, vendorid, pickup_datetime, dropoff_datetime,
        pulocationid, dolocationid, payment_type, total_amount,
        if(vendorid IS NULL OR pickup_datetime IS NULL, ['null_key'], [])
        || if(dropoff_datetime IS NULL OR dropoff_datetime < pickup_datetime,
            ['bad_dropoff_time'], [])
        || if(origin.locationid IS NULL, ['unlisted_pickup_zone'], [])
        || if(destination.locationid IS NULL, ['unlisted_dropoff_zone'], [])
        || if(payment_type NOT BETWEEN 1 AND 6, ['bad_payment_type'], [])
        || if(total_amount < 0, ['negative_total'], []) AS reasons
    FROM ({RAW_TAXI_TRIPS_SQL})
    LEFT JOIN zone_lookup AS origin ON origin.locationid = pulocationid
    LEFT JOIN zone_lookup AS destination ON destination.locationid = dolocationid
)
WHERE len(reasons) > 0
"""

KEY_COMPARISON_SQL = f"""
WITH exported AS (
    SELECT 'yellow' AS service_type, tpep_pickup_datetime AS pickup_datetime, *
    FROM ({EXPORTED_YELLOW_TRIPS_SQL})
    UNION ALL BY NAME
    SELECT 'green' AS service_type, lpep_pickup_datetime AS pickup_datetime, *
    FROM ({EXPORTED_GREEN_TRIPS_SQL})
), lake AS (
    SELECT service_type, make_date(lake_year, lake_month, 1) AS file_month, vendorid,
        pickup_datetime, count(*) AS lake_rows, sum({to_amount_sql("total_amount")}) AS lake_total
    FROM exported GROUP BY ALL
), warehouse AS (
    SELECT service_type, file_month, vendorid, pickup_datetime,
        count(*) AS table_rows, sum({to_amount_sql("total_amount")}) AS table_total
    FROM ({RAW_TAXI_TRIPS_SQL}) GROUP BY ALL
)
SELECT service_type, file_month,
    count(*) FILTER (table_rows IS NULL) AS lake_only,
    count(*) FILTER (lake_rows IS NULL) AS warehouse_only,
    count(*) FILTER (lake_rows = table_rows AND lake_total IS NOT DISTINCT FROM table_total)
        AS matching,
    count(*) - lake_only - warehouse_only - matching AS differing
FROM lake FULL JOIN warehouse USING (service_type, file_month, vendorid, pickup_datetime)
WHERE vendorid IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY service_type, file_month
"""

ZONE_CHANGES_SQL = f"""
WITH newest AS (
    SELECT * FROM ({RELEASED_ZONES_SQL})
    WHERE release_no = (SELECT max(release_no) FROM zone_csv_lines) AND locationid IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY locationid)
), trips AS ({RAW_TRIPS_SQL}), changes AS (
    SELECT locationid,
        CASE WHEN used.locationid IS NULL THEN 'added'
            WHEN newest.locationid IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
        used.borough AS old_borough, newest.borough AS new_borough,
        used.zone AS old_zone, newest.zone AS new_zone,
        used.service_zone AS old_service_zone, newest.service_zone AS new_service_zone
    FROM zone_lookup AS used FULL JOIN newest USING (locationid)
)
SELECT *, (SELECT count(*) FROM trips WHERE pulocationid = locationid) AS pickups,
    (SELECT count(*) FROM trips WHERE dolocationid = locationid) AS dropoffs
FROM changes
WHERE change_type <> 'changed' OR old_borough IS DISTINCT FROM new_borough
    OR old_zone IS DISTINCT FROM new_zone OR old_service_zone IS DISTINCT FROM new_service_zone
"""

RAW_CODE_PROFILE_SQL = f"""
WITH codes AS (
    SELECT service_type, unnest(['passenger_count', 'payment_type']) AS column_name,
        unnest(if(service_type = 'yellow', [fields[4], fields[10]], [fields[8], fields[18]]))
            AS raw_text
    FROM ({TRIP_DATA_LINES_SQL}) WHERE service_type IN ('yellow', 'green')
), parsed AS (SELECT *, {parse_lenient_integer_sql("raw_text")} AS parsed_value FROM codes)
SELECT *, coalesce(parsed_value, 0) AS value_or_zero,
    if(column_name = 'payment_type', {payment_label("parsed_value")}, NULL) AS description,
    count(*) AS row_count
FROM parsed GROUP BY ALL
"""

INFERRED_TYPES_SQL = rf"""
WITH headers AS (
    SELECT file_path, {CSV_FIELDS_SQL} AS fields FROM trip_csv_lines
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_path)
), named AS (
    SELECT file_path, generate_subscripts(fields, 1)::INTEGER AS column_no,
        unnest(fields) AS column_name
    FROM headers
), cells AS (
    SELECT file_path, place, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS text
    FROM (
        SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS place
        FROM ({TRIP_DATA_LINES_SQL})
    )
), judged AS (
    SELECT *, {parse_strict_sql("text", "bigint")} IS NOT NULL AS is_integer,
        regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?') AS is_decimal,
        {parse_strict_sql("text", "timestamp")} IS NOT NULL AS is_time
    FROM cells WHERE text IS NOT NULL
)
SELECT *, sample_type = full_type AS agrees
FROM (
    SELECT named.*, {_inferred_type_sql("place <= 10")} AS sample_type,
        {_inferred_type_sql("place >= 1")} AS full_type
    FROM named LEFT JOIN judged USING (file_path, column_no)
    GROUP BY ALL
)
"""

TIMELINESS_SQL = f"""
WITH schedule AS (
    SELECT service, true AS is_scheduled,
        unnest(range(DATE '2019-01-01', stop::DATE, INTERVAL 1 MONTH))::DATE AS file_month
    FROM (VALUES ('yellow', '2021-01-01'), ('green', '2021-01-01'), ('fhv', '2020-01-01'))
        AS services(service, stop)
), delivered AS (
    SELECT service, file_month, count(*) AS times, min(delivered_at) AS first_delivered_at
    FROM staged_files GROUP BY ALL
), filled AS (
    SELECT service_type AS service, file_month, count(*) AS trips
    FROM ({RAW_TRIPS_SQL}) GROUP BY ALL
), files AS (
    SELECT *, last_day(file_month) + 2 AS due_date,
        (first_delivered_at::DATE - due_date)::INTEGER AS days_late
    FROM schedule
    FULL JOIN delivered USING (service, file_month) FULL JOIN filled USING (service, file_month)
)
SELECT service, file_month,
    CASE WHEN is_scheduled IS NULL THEN 'unscheduled' WHEN times IS NULL THEN 'missing'
        WHEN days_late > 0 THEN 'late' ELSE 'on_time' END AS status,
    due_date, first_delivered_at, days_late,
    coalesce(times, 0) AS deliveries, coalesce(trips, 0) AS row_count
FROM files WHERE service IN ('yellow', 'green', 'fhv')
"""

FILE_DRIFT_SQL = f"""
WITH bands AS (
    SELECT service_type, file_month,
        unnest(['fare', 'distance', 'duration', 'pickup_hour']) AS measure,
        unnest([
            {_log_bucket_sql("fare_amount")}, {_log_bucket_sql("trip_distance")}, {_log_bucket_sql(f"{seconds_between_sql()}::DOUBLE")},
            hour(pickup_datetime)
        ]) AS band
    FROM ({RAW_TRIPS_SQL})
), files AS (
    SELECT service_type, file_month, measure, count(*) AS row_count,
        lag(file_month) OVER (PARTITION BY service_type, measure ORDER BY file_month) AS last_month
    FROM bands GROUP BY service_type, file_month, measure
), shares AS (
    SELECT service_type, file_month, measure, band, count(*) / any_value(row_count) AS share
    FROM bands JOIN files USING (service_type, file_month, measure) GROUP BY ALL
), gaps AS (
    SELECT files.*, sum(if(shares.file_month = last_month, -share, share)) AS gap
    FROM files JOIN shares USING (service_type, measure)
    WHERE shares.file_month = files.file_month OR shares.file_month = last_month
    GROUP BY files.service_type, files.file_month, files.measure, row_count, last_month, band
)
SELECT service_type, file_month, measure, row_count,
    if(last_month IS NULL, NULL, round(sum(abs(gap)) / 2, 9)) AS drift
FROM gaps GROUP BY service_type, file_month, measure, row_count, last_month
"""

DAY_COVERAGE_SQL = f"""
WITH trips AS (
    SELECT service_type, file_month, pickup_datetime::DATE AS pickup_date FROM ({RAW_TRIPS_SQL})
), days AS (
    SELECT *, {month("file_month")} + unnest(range(day(last_day(file_month))))::INT AS pickup_date
    FROM (
        SELECT service_type, file_month FROM trips UNION SELECT service, file_month
        FROM staged_files WHERE service IN ('yellow', 'green', 'fhv', 'hvfhv')
    )
), counted AS (
    SELECT days.*, count(trips.pickup_date) AS row_count
    FROM days LEFT JOIN trips USING (service_type, file_month, pickup_date) GROUP BY ALL
), levels AS (
    SELECT service_type, file_month, weekday(pickup_date) AS weekday,
        list(row_count ORDER BY row_count DESC)[2] AS level
    FROM counted GROUP BY ALL
), usual AS (
    SELECT *, greatest(level, quantile_disc(level, 0.5) OVER (
        PARTITION BY service_type, weekday ORDER BY file_month
        ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING EXCLUDE CURRENT ROW)) AS usual_rows
    FROM levels
)
SELECT * EXCLUDE (weekday, level),
    2 * row_count < usual_rows AND usual_rows - row_count > 4 * sqrt(usual_rows) AS is_thin
FROM (SELECT *, weekday(pickup_date) AS weekday FROM counted) NATURAL JOIN usual
"""


def _column_profile_sql(service: Service, column_name: str, data_type: str) -> str:
    is_numeric = data_type in ("bigint", "double")
    numeric_expr = (
        "if(isfinite(value::DOUBLE), value::DOUBLE, NULL)"
        if is_numeric
        else "NULL::DOUBLE"
    )
    timestamp_expr = "value" if data_type == "timestamp_ntz" else "NULL::TIMESTAMP"
    fractional_count = (
        f"coalesce(sum(n) FILTER ({numeric_expr} % 1 <> 0), 0)"
        if is_numeric
        else "NULL"
    )
    return f"""
SELECT '{service.name}' AS service_type, '{column_name}' AS column_name,
    coalesce(sum(n), 0)::BIGINT AS value_rows, count(*) AS distinct_values,
    coalesce(max(n), 0) AS top_value_rows, min({numeric_expr}) AS min_number, max({numeric_expr}) AS max_number,
    {fractional_count}::BIGINT AS fractional_rows, min({timestamp_expr}) AS min_time, max({timestamp_expr}) AS max_time,
    {"max(length(value))" if data_type == "string" else "NULL"}::INTEGER AS max_length
FROM (SELECT {column_name} AS value, count(*) AS n FROM {service.table} GROUP BY ALL)
WHERE value IS NOT NULL
"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(service, field.name, field.dataType.simpleString())
    for service in ALL_SERVICES
    for field in service.schema
)
