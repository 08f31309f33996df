"""Test reads and writes for files, partitions, temporary storage and databases.

The malformed CSV lines and credentials in these tests are synthetic.
"""

import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from ridemill import storage
from ridemill.ingest.lake_loads import convert_exports
from ridemill.schemas import TRIP_LINE_SCHEMA, YELLOW
from ridemill.sources import parquet_files, partitions
from tests.support.compare import collect_sorted_rows, collect_sorted_values
from tests.support.tables import (
    FEBRUARY,
    JANUARY,
    parse_timestamp,
    format_csv_line,
    list_data_files,
    create_df,
    make_trip,
    write_parquet,
)

parse_ddl = StructType.fromDDL

MALFORMED_LINES = [
    format_csv_line(
        YELLOW,
        make_trip(YELLOW, tolls_amount=5.76, store_and_fwd_flag='"said ""Y"", twice"'),
    ),
    "",
    format_csv_line(
        YELLOW,
        make_trip(YELLOW, vendorid="1.0", store_and_fwd_flag=" N ", fare_amount="$3"),
    ),
    ",".join(YELLOW.csv_schema.names),
    "7,not a time",
    format_csv_line(YELLOW, make_trip(YELLOW, vendorid=8)) + ",surplus" * 120_000,
]


def test_read_with_schema_widens_types_fills_missing_and_drops_extra_columns(
    spark, tmp_path
):
    write_parquet(
        tmp_path / "old/a.parquet",
        parse_ddl("id int, toll int, spare string"),
        [(1, 2, "x")],
    )
    write_parquet(
        tmp_path / "new/a.parquet", parse_ddl("toll double, fee double"), [(0.5, 1.25)]
    )
    schema = parse_ddl("id bigint, toll double, fee double")
    df = parquet_files.read_with_schema(spark, [f"{tmp_path}/*"], schema)
    assert collect_sorted_rows(df) == [(None, 0.5, 1.25), (1, 2.0, None)]


def test_read_with_schema_reports_column_name_on_type_mismatch(spark, tmp_path):
    write_parquet(tmp_path / "a.parquet", parse_ddl("toll string"), [("free",)])
    with pytest.raises(Exception, match=r"(?s)PARQUET_COLUMN_DATA_TYPE_MISMATCH.*toll"):
        parquet_files.read_with_schema(
            spark, [str(tmp_path)], parse_ddl("toll double")
        ).collect()


def test_read_by_name_matches_columns_regardless_of_case_order_and_type(
    spark, tmp_path
):
    paths = [f"{tmp_path}/{name}.parquet" for name in "abc"]
    write_parquet(
        paths[0], parse_ddl("FEE double, VendorID int, extra string"), [(1.5, 1, "x")]
    )
    write_parquet(paths[1], parse_ddl("vendorid double, ` tip` double"), [(2.5, 9.0)])
    write_parquet(paths[2], parse_ddl("other string"), [("x",)])
    df = parquet_files.read_by_name(
        spark, paths, parse_ddl("vendorid bigint, fee double, tip double")
    )
    assert collect_sorted_rows(df.drop("source_file")) == [
        (None,) * 3,
        (1, 1.5, None),
        (3, None, None),
    ]


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, tmp_path
):
    path = str(tmp_path)
    schema = "value int, part int"
    create_df(spark, schema, [(1, 1), (2, 2), (3, None)]).write.parquet(
        path, "append", "part"
    )
    original_files = list_data_files(path)["part=1"]
    partitions.replace_partitions(
        create_df(spark, schema, [(9, 2)]), path, "part", [2, None, 4]
    )
    assert collect_sorted_rows(spark.read.parquet(path)) == [(1, 1), (9, 2)]
    assert list_data_files(path)["part=1"] == original_files


def test_partition_filter_and_its_negation_are_complementary(spark):
    df = create_df(spark, "part int", [(1,), (2,), (None,)])
    for included, excluded in (([1], [None, 2]), ([None, 1], [2]), ([], [None, 1, 2])):
        assert (
            collect_sorted_values(
                df.filter(partitions.in_partitions("part", included)), "part"
            )
            == included
        )
        assert (
            collect_sorted_values(
                df.filter(~partitions.in_partitions("part", included)), "part"
            )
            == excluded
        )


def test_partition_filter_handles_extreme_dates(spark):
    months = [date(1, 1, 1), date(1582, 10, 1), date(9999, 12, 1)]
    df = create_df(spark, "month date", [(month,) for month in [*months, JANUARY]])
    assert (
        collect_sorted_values(
            df.filter(partitions.in_partitions("month", months)), "month"
        )
        == months
    )


def test_replayed_batch_overwrites_previous_attempt(spark, warehouse):
    def merge_batch(batch_id, rows):
        batch_df = create_df(spark, "amount bigint, part int", rows)
        warehouse.merge(
            "sums",
            batch_df,
            batch_id,
            "part",
            lambda history_df: history_df.groupBy("part").sum("amount"),
        )

    merge_batch(0, [(1, 1)])
    merge_batch(1, [(10, 1), (20, 2)])
    merge_batch(1, [(100, 1)])
    assert collect_sorted_rows(warehouse.read("sums")) == [(101, 1)]


def test_replace_preserves_table_on_failure_and_supports_self_overwrite(
    spark, warehouse
):
    warehouse.replace("numbers", spark.range(3))
    failing_df = spark.range(5).filter("raise_error('stopped by a test') IS NULL")
    with pytest.raises(Exception, match="stopped by a test"):
        warehouse.replace("numbers", failing_df)
    assert collect_sorted_values(warehouse.read("numbers"), "id") == [0, 1, 2]
    doubled_df = warehouse.replace(
        "numbers", warehouse.read("numbers").selectExpr("2 * id AS id")
    )
    assert collect_sorted_values(doubled_df, "id") == [0, 2, 4]
    (previous_version_dir,) = Path(warehouse.root, "_versions").glob(
        "numbers-*-replaced"
    )
    assert collect_sorted_values(
        spark.read.parquet(str(previous_version_dir)), "id"
    ) == [0, 1, 2]


def test_ledger_persists_file_entries(warehouse):
    ledger = warehouse.ledger("table")
    assert ledger.files() == set()
    ledger.add([("green", JANUARY), ("green", FEBRUARY)])
    ledger.add([])
    assert warehouse.ledger("table").files() == {
        ("green", JANUARY),
        ("green", FEBRUARY),
    }
    assert len(list_data_files(ledger.path)["."]) == 1


def test_temporary_table_is_removed_on_error(spark):
    with pytest.raises(KeyError), storage.temporary_table(
        spark.range(3), "test"
    ) as temp_df:
        table_dir = Path(temp_df.inputFiles()[0].removeprefix("file:")).parent
        assert temp_df.count() == 3
        raise KeyError
    assert not table_dir.exists()
    assert table_dir.parent.exists()


def test_materialized_job_removes_intermediates_and_keeps_input_and_result(spark):
    @storage.materialized("inner")
    def double_ids(df):
        return storage.materialize(df, "step").selectExpr("2 * id AS id")

    input_df = storage.materialize(spark.range(3), "input")
    scratch_dir = Path(input_df.inputFiles()[0].removeprefix("file:")).parents[1]
    paths_before = set(scratch_dir.iterdir())
    result_df = storage.materialized("outer")(
        lambda: double_ids(double_ids(input_df))
    )()
    assert [
        path.name.split("-")[0] for path in set(scratch_dir.iterdir()) ^ paths_before
    ] == ["outer"]
    assert collect_sorted_values(result_df, "id") == [0, 4, 8]
