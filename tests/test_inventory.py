"""Tests for the landing folder inventory, using files on disk. The corrupt files are synthetic."""

from datetime import date

from pyspark.sql.types import StructType

from ridemill.cli import main
from ridemill.quality.inventory import LandingFolder
from ridemill.schemas import FHV, GREEN, HVFHV, YELLOW
from tests.support.compare import collect_sorted_rows, collect_sorted_values
from tests.support.tables import JANUARY, write_csv_export, make_trip, write_parquet


def test_inventory_profiles_file_contents_and_skips_invalid_files(warehouse, tmp_path):
    landing = tmp_path / "down loads"
    write_parquet(
        landing / "fhvhv_tripdata_2021-01.parquet", HVFHV.schema, [make_trip(HVFHV)] * 2
    )
    drifted_schema = StructType.fromDDL("PULocationID int, surprise string")
    write_parquet(landing / "old/fhv_tripdata_2019-01.parquet", drifted_schema, [])
    lines = ["1,2"] * 10 + ["", "1.5,x"]
    write_csv_export(landing, GREEN, "2019/01", lines, "a [1].csv.gz", "VendorID,Extra")
    write_csv_export(landing, YELLOW, "2019/01", [])
    for name in (
        "notes.txt",
        "green_tripdata_2019-13.parquet",
        "green_tripdata_2019-02.parquet",
    ):
        (landing / name).write_text("deliberately not Parquet")
    (landing / "green/2019/01/cut.csv.gz").write_text("deliberately not gzip")
    (landing / "yellow_2019-05.parquet").touch()

    assert main(["inventory", f"--source={landing}", f"--target={warehouse.root}"]) == 0

    files = {row.file_path: row for row in warehouse.read("file_inventory").collect()}
    assert sorted(row[:5] for row in files.values()) == [
        ("fhvhv_tripdata_2021-01.parquet", "hvfhv", date(2021, 1, 1), "parquet", 2),
        ("green/2019/01/a [1].csv.gz", "green", JANUARY, "csv", 11),
        ("old/fhv_tripdata_2019-01.parquet", "fhv", JANUARY, "parquet", 0),
        ("yellow/2019/01/trips.csv.gz", "yellow", JANUARY, "csv", 0),
    ]
    assert files["green/2019/01/a [1].csv.gz"][5:7] == (
        ["VendorID", "Extra"],
        ["bigint"] * 2,
    )
    assert files["yellow/2019/01/trips.csv.gz"].missing_columns == ["airport_fee"]
    missing_columns = files["old/fhv_tripdata_2019-01.parquet"].missing_columns
    assert missing_columns == [
        name for name in FHV.schema.names if name != "pulocationid"
    ]
    assert collect_sorted_rows(warehouse.read("file_problems")) == [
        ("green/2019/01/cut.csv.gz", "unreadable"),
        ("green_tripdata_2019-02.parquet", "unreadable"),
        ("green_tripdata_2019-13.parquet", "unrecognised"),
        ("notes.txt", "unrecognised"),
        ("yellow_2019-05.parquet", "unreadable"),
    ]
    type_mismatches = warehouse.read("file_types").filter("NOT agrees")
    assert collect_sorted_values(type_mismatches, "full_type") == ["double", "string"]
    drifted_columns = warehouse.read("file_schemas").filter(
        "status NOT IN ('ok', 'missing')"
    )
    assert collect_sorted_values(drifted_columns, "status") == ["extra", "widens"]


def test_empty_folder_has_empty_inventory(spark, tmp_path):
    folder = LandingFolder(spark, str(tmp_path))
    assert folder.inventory().isEmpty() and folder.inferred_types().isEmpty()
