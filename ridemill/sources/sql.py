"""DuckDB queries that parse the archived CSV lines, used as a reference implementation in tests."""

from pyspark.sql.types import StructType

from ridemill.functions.sql import parse_strict_sql
from ridemill.schemas import GREEN, YELLOW, ZONE_SCHEMA, Service

CSV_FIELDS_SQL = """
    list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(
            CASE WHEN regexp_full_match(field, '"(?:[^"]|"")*"')
                THEN replace(field[2:-2], '""', '"') ELSE field END,
            ''))"""

TRIP_DATA_LINES_SQL = f"""
SELECT *, split_part(file_path, '/', 2) AS service_type, {CSV_FIELDS_SQL} AS fields
FROM trip_csv_lines
QUALIFY line_no > min(line_no) OVER (PARTITION BY file_path) AND trim(line_text, ' ') <> ''
"""


def _build_typed_fields_sql(schema: StructType) -> str:
    return ",\n".join(
        f"{parse_strict_sql(f'fields[{position}]', field.dataType.simpleString())} AS {field.name}"
        for position, field in enumerate(schema, 1)
    )


def _build_exported_trips_sql(service: Service) -> str:
    return f"""
SELECT {_build_typed_fields_sql(service.csv_schema)},
    split_part(file_path, '/', 3)::INTEGER AS lake_year,
    split_part(file_path, '/', 4)::INTEGER AS lake_month
FROM ({TRIP_DATA_LINES_SQL})
WHERE service_type = '{service.name}'
"""


EXPORTED_YELLOW_TRIPS_SQL = _build_exported_trips_sql(YELLOW)
EXPORTED_GREEN_TRIPS_SQL = _build_exported_trips_sql(GREEN)

RELEASED_ZONES_SQL = rf"""
SELECT release_no, line_no, {_build_typed_fields_sql(ZONE_SCHEMA)}
FROM (
    SELECT *, {CSV_FIELDS_SQL} AS fields
    FROM (SELECT * REPLACE (regexp_replace(line_text, '\r$', '') AS line_text) FROM zone_csv_lines)
    QUALIFY line_no > min(line_no) OVER (PARTITION BY release_no) AND trim(line_text, ' ') <> ''
)
"""
