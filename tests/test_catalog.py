"""Tests for catalog builds: source table mapping, stored views and stale table detection."""

import uuid
from pathlib import Path

from ridemill.cli import main
from ridemill.plans.build import SOURCE_SCHEMAS, build_models
from ridemill.plans.catalog_build import build_in_catalog, find_stale_tables
from ridemill.plans.stored_views import build_view_queries
from ridemill.schemas import FHV, GREEN, KEYED_SERVICES
from ridemill.sources.catalog import Catalog
from ridemill.sources.warehouse import Warehouse
from tests.support.compare import assert_same_frames
from tests.support.faults import stopped_at
from tests.support.tables import make_trip, create_trips_df, write_tables
from tests.support.writes import get_shuffle_columns


def create_database(spark, folder, tables=None, **table_names):
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{Path(folder, name)}'")
    catalog = Catalog(spark, name, table_names)
    for table in SOURCE_SCHEMAS if tables else ():
        tables.read(table).write.saveAsTable(catalog.identifier(table))
    return catalog


def test_stored_views_match_their_models(spark, odd_dir, tmp_path):
    tables = Warehouse(spark, odd_dir)
    models = build_models(tables)
    for name, query in build_view_queries(
        create_database(spark, tmp_path, tables)
    ).items():
        assert_same_frames(spark.sql(query), models[name])


def test_stored_view_count_shuffles_only_key_columns(spark, odd_dir, tmp_path):
    view_queries = build_view_queries(
        create_database(spark, tmp_path, Warehouse(spark, odd_dir))
    )
    for service in KEYED_SERVICES:
        count_df = spark.sql(view_queries[f"stg_{service.name}"]).groupBy().count()
        assert get_shuffle_columns(count_df) == [set(service.business_key), {"count"}]


def test_load_updates_views_immediately_and_invalidates_only_dependent_tables(
    spark, tmp_path, capsys
):
    tables = Warehouse(
        spark, write_tables(tmp_path, green=[make_trip(GREEN)], fhv=[make_trip(FHV)])
    )
    source = create_database(spark, tmp_path, tables, green_trips="boro_rides")
    target = create_database(spark, tmp_path)
    command = ["build-catalog", f"--source-database={source.database}"]
    command += [
        f"--target-database={target.database}",
        "--source-tables=green_trips=boro_rides",
    ]

    def get_row_counts():
        new_session_catalog = Catalog(spark.newSession(), target.database)
        return [
            new_session_catalog.read(name).count()
            for name in ("stg_green", "fact_trips")
        ]

    assert main(command) == 0
    assert (
        "rebuilt: fact_trips fact_fhv_trips monthly_revenue" in capsys.readouterr().out
    )
    assert not find_stale_tables(source, target)

    late_trips = create_trips_df(spark, GREEN, [make_trip(GREEN, vendorid=2)])
    late_trips.write.insertInto(source.identifier(GREEN.table))
    with stopped_at(Catalog, "point"):
        build_in_catalog(source, target)
    assert get_row_counts() == [2, 1]

    assert build_in_catalog(source, target) == ["fact_trips", "monthly_revenue"]
    assert get_row_counts() == [2, 2]
    assert target.read("monthly_revenue").first().total_monthly_trips == 2
