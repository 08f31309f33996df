"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path
from threading import Lock

import duckdb

TABLES = (
    "yellow_trips",
    "green_trips",
    "fhv_trips",
    "hvfhv_trips",
    "trip_csv_lines",
    "zone_lookup",
    "zone_csv_lines",
    "staged_files",
)

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}

_stdout_lock = Lock()


def run_sql(data_dir, query):
    """Query the tables in ``data_dir`` with DuckDB and return (name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = f"{path}/**/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        schema_rows = connection.execute(f"DESCRIBE FROM ({query})").fetchall()
        rows = connection.execute(query).fetchall()
    dtypes = [(name, dtype.lower()) for name, dtype, *_ in schema_rows]
    return [(name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in dtypes], rows


def fetch_sql_rows(data_dir, query):
    return run_sql(data_dir, query)[1]


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def collect_sorted_values(df, *columns):
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = collect_sorted_rows(df.select(*columns))
    return rows if len(columns) > 1 else [value for (value,) in rows]


def get_physical_plan(df):
    """Return the physical plan as printed by ``explain`` in formatted mode."""
    with _stdout_lock, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_matches_sql(df, data_dir, query):
    expected_dtypes, expected_rows = run_sql(data_dir, query)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)


def assert_same_frames(actual_df, expected_df):
    assert (
        actual_df.dtypes == expected_df.dtypes
    ), f"{actual_df.dtypes} != {expected_df.dtypes}"
    assert_same_rows(actual_df.collect(), expected_df.collect())


def assert_same_rows(rows, expected):
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        is_equal = len(row) == len(expected_row) and all(map(_equal, row, expected_row))
        assert is_equal, f"{tuple(row)} != {expected_row}"


def _equal(value, wanted):
    if isinstance(value, float) and isinstance(wanted, float):
        both_nan = math.isnan(value) and math.isnan(wanted)
        return both_nan or math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted


def _sort_key(row):
    """Return a sort key that orders nulls first and NaN last."""
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]
