"""The shape of physical plans: what a small test cannot show by its running time."""

import re
import shutil
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from ridemill.functions.amounts import WHOLE_UNITS
from ridemill.ingest.warehouse_loads import backfill
from ridemill.networks import queries as networks
from ridemill.plans import queries as plans
from ridemill.plans.build import build_models
from ridemill.plans.facts import compute_current_taxi_facts
from ridemill.plans.flow import run_revenue_pipeline
from ridemill.plans.revenue import MART_DETAILS, revenue_mart
from ridemill.quality import queries as quality
from ridemill.reports import queries as reports
from ridemill.schemas import YELLOW
from ridemill.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_same_frames,
    get_physical_plan,
    collect_sorted_values,
)
from tests.support.tables import (
    FEBRUARY,
    JANUARY,
    write_staged_file,
    make_trip,
    create_zones_df,
)


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_the_mart_shuffles_each_trip_once_and_stays_in_the_jvm(spark, odd_dir):
    plan = get_physical_plan(
        revenue_mart(
            compute_current_taxi_facts(Warehouse(spark, odd_dir), MART_DETAILS)
        )
    )
    assert count("Exchange", plan) == 3
    assert count("BroadcastHashJoin", plan) == 2
    assert "Python" not in plan
    assert "congestion_surcharge" not in next(
        line
        for line in plan.splitlines()
        if line.startswith("ReadSchema") and "lpep" in line
    )


def test_a_hot_key_is_cut_to_one_row_before_the_shuffle(spark, odd_dir):
    plan = get_physical_plan(plans.stg_yellow(spark, odd_dir))
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning")
    assert "PushedFilters: [IsNotNull(vendorid)]" in plan


def test_reports_read_built_fact_tables_instead_of_deduplicating(
    spark, odd_dir, tmp_path
):
    built = shutil.copytree(odd_dir, str(tmp_path / "built"))
    plans.fact_trips(spark, built, built)
    plans.fact_fhv_trips(spark, built, built)
    for report in (reports.payment_mix_and_tips, reports.fhv_base_activity):
        assert "WindowGroupLimit" not in get_physical_plan(report(spark, built))
        assert_same_frames(report(spark, built), report(spark, odd_dir))


def test_reports_ignore_the_fact_table_of_a_stopped_build(spark, odd_dir, tmp_path):
    stopped = shutil.copytree(odd_dir, tmp_path / "stopped")
    (stopped / "fact_trips.parquet/_temporary").mkdir(parents=True)
    assert not reports.quarterly_revenue_growth(spark, str(stopped)).isEmpty()


@pytest.mark.parametrize("event", ["sample", "whole units", "backfill", "new zones"])
def test_reports_ignore_a_fact_table_that_is_not_whole_and_current(
    spark, warehouse, stage, event
):
    trips = [
        make_trip(YELLOW, vendorid=vendor, total_amount=2.5) for vendor in range(3)
    ]
    write_staged_file(stage, YELLOW, JANUARY, trips[: 2 if event == "backfill" else 3])
    zones = create_zones_df(spark)
    first_zones = zones.replace("Harbour", "Dock") if event == "new zones" else zones
    run_revenue_pipeline(warehouse, stage, first_zones)
    if event == "backfill":
        write_staged_file(stage, YELLOW, FEBRUARY, trips)
        backfill(warehouse, stage)
    elif event == "new zones":
        warehouse.replace("zone_lookup", zones)
    else:
        setting = (
            {"sample_rows": 1} if event == "sample" else {"amount_type": WHOLE_UNITS}
        )
        build_models(warehouse, warehouse, ["fact_trips"], **setting)
    mart = plans.monthly_revenue(spark, warehouse.root)
    assert collect_sorted_values(
        mart, "revenue_zone", "revenue_monthly_total_amount"
    ) == [("Harbour", 7.5)]


@pytest.mark.parametrize(
    "query",
    [
        plans.dq_report,
        plans.dq_report_all_models,
        plans.daily_model_build,
        quality.discarded_revenue,
    ],
    ids=lambda query: query.__name__,
)
def test_checks_and_builds_read_the_whole_rows_of_each_source_once(
    spark, odd_dir, query
):
    written, write = [], DataFrameWriter.parquet

    def noting_its_plan(writer, *arguments, **options):
        written.append(get_physical_plan(writer._df))
        write(writer, *arguments, **options)

    with mock.patch.object(DataFrameWriter, "parquet", noting_its_plan):
        written.append(get_physical_plan(query(spark, odd_dir)))
    scans = re.findall(
        r"(\w+_trips)\.parquet\]\n(?:.*\n)??ReadSchema: (.*)", "".join(written)
    )
    wide_scans = Counter(table for table, columns in scans if columns.count(",") > 1)
    assert set(wide_scans.values()) == {1}


def test_a_filter_and_a_projection_reach_the_scan(spark, odd_dir):
    plan = get_physical_plan(reports.hvfhv_license_trips(spark, odd_dir))
    assert "EqualTo(hvfhs_license_num,HV0003)" in plan
    assert re.search(r"ReadSchema: struct<([^,>]+,){4}[^,>]+>", plan)


@pytest.mark.parametrize(
    "query",
    [
        reports.peak_concurrent_trips,
        reports.pooled_ride_overlaps,
        reports.taxi_vs_hvfhv_fares,
        reports.weekly_demand_profile,
        reports.service_market_share,
        reports.monthly_fare_percentiles,
        reports.demand_spikes,
        networks.fhv_route_completion,
        quality.file_drift,
    ],
    ids=lambda query: query.__name__,
)
def test_no_rows_are_paired_or_gathered_in_one_place(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|collect_list", plan
    )
