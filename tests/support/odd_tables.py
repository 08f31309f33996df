"""Generate a complete set of source tables in which nearly every row is an edge case.

All values, including the malformed CSV lines, are synthetic.
"""

import math
import random
from datetime import date, datetime, timedelta

from ridemill import schemas
from ridemill.schedule import parse_month
from ridemill.schemas import (
    ALL_SERVICES,
    BIGINT,
    DOUBLE,
    KEYED_SERVICES,
    TAXIS,
    TEXT,
    TIME,
)
from tests.support.tables import write_parquet

ROWS_PER_SERVICE = 900

_SCHEMAS = {
    **{service.table: service.table_schema for service in ALL_SERVICES},
    "zone_lookup": schemas.ZONE_SCHEMA,
    "zone_csv_lines": schemas.ZONE_LINE_SCHEMA,
    "trip_csv_lines": schemas.TRIP_LINE_SCHEMA,
    "staged_files": schemas.DELIVERY_SCHEMA,
}
_ZONES = [
    (1, "North", "Harbour", "Boro Zone"),
    (2, "North", "Harbour", "Yellow Zone"),
    (3, "South", "harbour ", "Boro/Borough boro"),
    (4, "N/A", None, None),
    (5, "South", 'Café "Élan", East', "Airports"),
    (6, "Unknown", "Nowhere", "N/A"),
    (7, None, "Adrift", "Boro Zone"),
    (2**62, "unknown", "Far", ""),
]
_FILE_MONTHS = [
    parse_month(text) for text in "2019-03 2019-11 2020-02 2020-12 2021-01".split()
]
# Covers a DST gap and overlap, month and year boundaries, and a pre-epoch timestamp.
_EDGE_CASE_TIMESTAMPS = [
    datetime(2019, 3, 10, 2),
    datetime(2019, 11, 3, 1),
    datetime(2020, 2, 29, 23, 30),
    datetime(2020, 12, 31, 23, 30),
    datetime(1969, 12, 31, 23, 30),
]
_OFFSETS_SECONDS = [
    0,
    0,
    0,
    0.25,
    1,
    59.999999,
    1800,
    3600,
    3600.000001,
    7 * 86400,
    7 * 86400 + 1,
]
_DURATIONS = [
    -60.5,
    0,
    0.5,
    59.9,
    60,
    300,
    300,
    900,
    1800,
    10800,
    10800.5,
    86400,
    86401,
    4e6,
]
_BASES = ["B00014", "B00014", "b00014 ", " B70000", "B02764", "B00007"]
_BASES += ["", " ", "B-5", "é12", "B1\n", "x" * 300]
_VALUES_BY_COLUMN = {
    "vendorid": [1, 2, 2, 3, 4, 5, -(2**63)],
    "pulocationid": [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 99, 2**62],
    "dolocationid": [2, 2, 2, 2, 1, 3, 4, 5, 6, 7, -1, 2**62],
    "payment_type": [1, 1, 1, 2, 3, 6, 0, 7, 2**32 + 1],
    "sr_flag": [
        "1",
        " 1 ",
        "01",
        "0.5",
        "0.49",
        "1.4",
        "1.5",
        "+1",
        "-1",
        "",
        "x",
        "1" * 50,
    ],
    "dispatching_base_num": _BASES,
    "affiliated_base_number": _BASES,
    "hvfhs_license_num": ["HV0003", "HV0003", "hv0003", "HV0003 ", ""],
}
_VALUES_BY_TYPE = {
    BIGINT: [0, 1, 2, 600, -3, 2**40],
    DOUBLE: [
        *[4.5, 7.0, 12.3] * 8,
        0.0,
        -0.0,
        1.005,
        2.675,
        -2.5,
        2.499,
        0.004,
        0.1 + 0.2,
        250.0,
    ]
    + [9e15, -9e15, 1e16, 1e300, math.nan, math.inf, -math.inf],
    TEXT: ["Y", "Y", "Y", "N", "y", " Y", "", "Ｎ", "😀"],
}
_CSV_FIELDS = {
    BIGINT: (
        ["1", "2", '"3"', "+4", "-5", ""],
        ["1.0", " 1", "2.5 ", "two", "１", "9" * 19],
    ),
    DOUBLE: (
        ["4.5", "12.30", "-7", '"0.5"', '""'],
        ['"1,204.50"', "5d", "$3", "1.2.3", "-"],
    ),
    TIME: (
        ["2019-03-10 02:00:00", "2020-02-29 23:30:00", ""],
        ["2020-02-30 10:00:00", "2020-02-01 24:00:00", "02/01/2020 1:00 PM"],
    ),
    TEXT: (["N", " Y ", '"said ""Y"", twice"', "back\\slash", "não", "a\x01b", ""], []),
}


def write_edge_case_tables(data_dir, rows_per_service=ROWS_PER_SERVICE, seed=7):
    """Write all eight source tables. The output is deterministic for a given seed."""
    rng, tables = random.Random(seed), {}
    for service in ALL_SERVICES:
        trips = [_generate_trip(rng, service) for _ in range(rows_per_service)]
        tables[service.table] = trips + trips[:40]
    tables["zone_lookup"] = _ZONES
    tables["zone_csv_lines"] = _generate_zone_lines()
    tables["trip_csv_lines"] = _generate_trip_lines(rng, rows_per_service // 20)
    tables["staged_files"] = _generate_deliveries(rng)
    for name, schema in _SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", schema, tables[name])


def write_empty_tables(data_dir):
    """Write all eight source tables with no rows."""
    for name, schema in _SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", schema, [])


def _generate_trip(rng, service):
    pickup = rng.choice(_EDGE_CASE_TIMESTAMPS) + timedelta(
        seconds=rng.choice(_OFFSETS_SECONDS)
    )
    record = {"file_month": rng.choice(_FILE_MONTHS)}
    for field in service.schema:
        if rng.random() < 0.06:
            continue
        if field.name == service.pickup:
            record[field.name] = pickup
        elif field.dataType == TIME:
            sign = 1 if field.name == service.dropoff else -1
            record[field.name] = pickup + sign * timedelta(
                seconds=rng.choice(_DURATIONS)
            )
        else:
            values = _VALUES_BY_COLUMN.get(field.name, _VALUES_BY_TYPE[field.dataType])
            record[field.name] = rng.choice(values)
    return record


def _generate_trip_lines(rng, lines_per_file):
    rows = []
    for service in TAXIS:
        header = ",".join(service.csv_schema.names)
        start_line_by_file = {
            "2020/02/a.csv.gz": 1,
            "2020/02/b c+d%.csv.gz": 5,
            "2021/02/a.csv.gz": 0,
        }
        for name, start_line in start_line_by_file.items():
            data_lines = [
                _generate_trip_line(rng, service, header) for _ in range(lines_per_file)
            ]
            lines = [rng.choice([header, header.upper()]), *data_lines]
            path = f"raw/{service.name}/{name}"
            rows += [
                (path, line_number, line)
                for line_number, line in enumerate(lines, start_line)
            ]
        rows.append((f"raw/{service.name}/2020/03/only-header.csv.gz", 1, header))
    rng.shuffle(rows)
    return rows


def _generate_trip_line(rng, service, header):
    fields = []
    for field in service.csv_schema:
        valid_values, invalid_values = _CSV_FIELDS[field.dataType]
        fields.append(
            rng.choice(
                invalid_values
                if invalid_values and rng.random() < 0.05
                else valid_values
            )
        )
    line = ",".join(fields)
    malformed_lines = [
        "",
        "  ",
        header,
        "cut short",
        ",",
        line + ",",
        f'{line},"{"long, " * 4000}"',
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.3 else line


def _generate_zone_lines():
    header = '"LocationID","Borough","Zone","service_zone"'
    releases = {
        2: [header, '1,"Old","Gone","Gone"', '8,"N/A","Spare",'],
        10: [
            header + "\r",
            '1,"North","Harbour","Boro Zone"\r',
            '1,"North","Repeated id","Boro Zone"\r',
            '2,"North","Renamed","Yellow Zone",surplus\r',
            '4,"N/A",,""\r',
            '5,"South","Café ""Élan"", East","Airports"\r',
            "\r",
            '1.0,"No id"," padded "\r',
            f'99,"New","{"very long " * 500}"\r',
        ],
    }
    return [
        (release, line_number, line)
        for release, lines in releases.items()
        for line_number, line in enumerate(lines, 1)
    ]


def _generate_deliveries(rng):
    months = [
        *_FILE_MONTHS[1:],
        *_FILE_MONTHS[2:4],
        date(2019, 6, 1),
        date(2019, 3, 15),
    ]
    files = [
        (service.name, month, _generate_file_columns(rng, service))
        for service in KEYED_SERVICES
        for month in months
    ]
    files += [("Yellow", _FILE_MONTHS[0], []), ("green", date(2019, 7, 1), [])]
    rng.shuffle(files)
    return [
        (3 * index, service, month, datetime(2021, 2, 1), columns)
        for index, (service, month, columns) in enumerate(files)
    ]


def _generate_file_columns(rng, service):
    columns = [None, (None, "int"), ("Extra.Column", "string"), (" vendorid", None)]
    for field in rng.choices(service.schema.fields, k=2 * len(service.schema)):
        dtype = rng.choice(
            [field.dataType.simpleString()] * 3 + ["int", "BIGINT", None]
        )
        columns.append((rng.choice([field.name, field.name.upper()]), dtype))
    rng.shuffle(columns)
    return columns
