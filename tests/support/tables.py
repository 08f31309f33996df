"""Helpers for building small source tables and input files. Files are written without Spark."""

import csv
import gzip
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridemill.schemas import ALL_SERVICES, ZONE_SCHEMA
from ridemill.session import create_local_df

JANUARY, FEBRUARY, MARCH = (date(2019, month, 1) for month in (1, 2, 3))

UNKNOWN_ZONE = 9
ZONES = [
    (1, "North", "Harbour", "Boro Zone"),
    (2, "North", "Hill", "Yellow Zone"),
    (3, "South", "Market", "Boro Zone"),
    (UNKNOWN_ZONE, "Unknown", "Nowhere", "N/A"),
]


def parse_timestamp(text):
    return None if text is None else datetime.fromisoformat(text)


def make_trip(service, pickup="2019-01-10 08:00:00", **columns):
    """Build a default ten-minute trip record for a service, with optional column overrides."""
    pickup_time = parse_timestamp(pickup)
    defaults = {
        service.provider: 1 if service.provider == "vendorid" else "B00001",
        service.pickup: pickup_time,
        service.dropoff: pickup_time and pickup_time + timedelta(minutes=10),
        "dispatching_base_num": "B00001",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "base_passenger_fare": 10.0,
        "total_amount": 10.0,
        "file_month": JANUARY,
    }
    return defaults | columns


def create_df(spark, columns, rows):
    """Create a DataFrame from tuples and a DDL schema string such as ``"name type, ..."``."""
    return create_local_df(spark, list(rows), StructType.fromDDL(columns))


def create_trips_df(spark, service, records):
    schema = service.table_schema
    return create_local_df(
        spark, [tuple(map(record.get, schema.names)) for record in records], schema
    )


def create_zones_df(spark):
    return create_local_df(spark, ZONES, ZONE_SCHEMA)


def write_parquet(path, schema, records):
    """Write records (dicts, or tuples in schema order) to a single Parquet file."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir, **trips_by_service):
    """Write the zone lookup and the trip tables, given lists of records keyed by service name."""
    write_parquet(f"{data_dir}/zone_lookup.parquet", ZONE_SCHEMA, ZONES)
    for service in ALL_SERVICES:
        path = f"{data_dir}/{service.table}.parquet"
        write_parquet(
            path, service.table_schema, trips_by_service.get(service.name, [])
        )
    return str(data_dir)


def list_data_files(root_dir):
    """Return Parquet part file names under ``root_dir``, grouped by relative parent directory."""
    files = defaultdict(set)
    for path in Path(root_dir).rglob("part-*.parquet"):
        files[str(path.parent.relative_to(root_dir))].add(path.name)
    return dict(files)


def write_staged_file(stage, service, month, records):
    write_parquet(stage.path(service, month), service.schema, records)


def format_csv_line(service, record):
    values = (record.get(name) for name in service.csv_schema.names)
    return ",".join("" if value is None else str(value) for value in values)


def write_zone_csv(path, zones=ZONES):
    """Write a zone lookup release as quoted CSV with CRLF line endings."""
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_STRINGS).writerows(
            [ZONE_SCHEMA.names, *zones]
        )
    return str(path)


def write_csv_export(
    raw_root, service, month_dir, lines, name="trips.csv.gz", header=None
):
    """Write a gzipped CSV export with a header to the service's ``YYYY/MM`` directory."""
    path = Path(raw_root) / service.name / month_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    header = ",".join(service.csv_schema.names) if header is None else header
    text = "".join(f"{line}\n" for line in [header, *lines])
    path.write_bytes(gzip.compress(text.encode()))
