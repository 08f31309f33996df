"""Shared fixtures for the Spark session, data directories and tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ridemill.sources.lake import Lake
from ridemill.sources.stage import Stage
from ridemill.sources.warehouse import Warehouse
from tests.support.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone with daylight saving; results must not depend on the zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(params=["odd", "sample"])
def data_dir(request):
    """Parametrize a test over the edge-case tables and the smallest sample tables."""
    if request.param == "odd":
        return request.getfixturevalue("odd_dir")
    return str(request.getfixturevalue("sample_data") / "sf0.001")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stage(spark, tmp_path):
    return Stage(spark, str(tmp_path / "stage"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def raw_root(tmp_path):
    return str(tmp_path / "raw")
