"""Tests for the CLI commands, invoked as a scheduler would run them."""

import inspect
import re

import pytest

from ridemill.cli import build_parser, main
from ridemill.plans.incremental_facts import read_facts
from ridemill.plans.incremental_mart import read_mart
from ridemill.schemas import DELIVERY_SCHEMA, GREEN, YELLOW
from tests.support.compare import collect_sorted_values
from tests.support.tables import (
    FEBRUARY,
    JANUARY,
    format_csv_line,
    write_staged_file,
    write_csv_export,
    make_trip,
    write_parquet,
    write_tables,
    write_zone_csv,
)


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command with keyword options, assert its exit status and return its stdout."""

    def run_command(*args, status=0, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert main([*args, *flags]) == status
        return capsys.readouterr().out

    return run_command


def test_command_options_match_job_parameters():
    (commands,) = (
        action.choices for action in build_parser()._actions if action.choices
    )
    for parser in commands.values():
        parameters = inspect.signature(parser.get_default("job")).parameters.keys() - {
            "spark"
        }
        assert parameters == {action.dest for action in parser._actions} - {"help"}


def test_unknown_service_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["csv-to-lake", "--service=purple", "--source=raw", "--target=lake"])
    assert "choose from yellow, green" in capsys.readouterr().err


def test_lake_loaded_from_csv_and_tables_can_be_queried_and_compacted(
    run, lake, raw_root, tmp_path
):
    line = format_csv_line(GREEN, make_trip(GREEN))
    write_csv_export(raw_root, GREEN, "2020/01", [line])
    run(
        "csv-to-lake",
        service="green",
        source=raw_root,
        target=lake.root,
        files_per_month=2,
    )
    write_csv_export(raw_root, GREEN, "2020/02", [line, line])
    run(
        "reload-months",
        service="green",
        source=raw_root,
        target=lake.root,
        months="2020-02",
    )
    tables_dir = write_tables(tmp_path / "tables", yellow=[make_trip(YELLOW)])
    run("table-to-lake", service="yellow", source=tables_dir, target=lake.root)

    query = "SELECT concat(service_type, '=', count(*)) FROM trips_data GROUP BY service_type"
    stdout = run("lake-sql", query, lake=lake.root)
    assert "green=3" in stdout and "yellow=1" in stdout

    run("compact-lake", service="green", source=lake.root, target=tmp_path / "compact")
    compacted = lake.spark.read.parquet(str(tmp_path / "compact/green"))
    assert collect_sorted_values(compacted, "pickup_month", "file_month") == [
        (JANUARY, month.replace(year=2020)) for month in (JANUARY, FEBRUARY, FEBRUARY)
    ]


def test_backfill_reports_missing_months_and_continues(run, warehouse, stage):
    write_staged_file(stage, GREEN, FEBRUARY, [make_trip(GREEN)])
    options = {"stage": stage.root, "warehouse": warehouse.root, "services": "green"}
    stdout = run("backfill", last_month="2019-02", **options)
    assert (stdout.count("missing"), stdout.count("loaded")) == (1, 1)


def test_error_level_check_fails_build_after_writing_report(run, warehouse, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables", green=[make_trip(GREEN, total_amount=None)]
    )
    stdout = run(
        "build",
        source=tables_dir,
        target=warehouse.root,
        select="monthly_revenue",
        status=1,
    )
    assert "revenue_monthly_total_amount" in stdout
    assert (
        collect_sorted_values(warehouse.read("check_report"), "status").count("error")
        == 1
    )


def test_warning_is_reported_without_failing_command(run, tmp_path):
    tables_dir = write_tables(tmp_path, green=[make_trip(GREEN, payment_type=None)])
    assert run("check", source=tables_dir).count("pass") == 5


def test_flow_builds_mart_from_staged_files(run, warehouse, stage, tmp_path):
    write_staged_file(stage, GREEN, JANUARY, [make_trip(GREEN)])
    zones = write_zone_csv(tmp_path / "zones.csv")
    run("flow", stage=stage.root, zones=zones, warehouse=warehouse.root)
    assert collect_sorted_values(warehouse.read("monthly_revenue"), "revenue_zone") == [
        "Harbour"
    ]
    run("merge-facts", stage=stage.root, source=warehouse.root, target=warehouse.root)
    assert collect_sorted_values(read_facts(warehouse), "pickup_zone") == ["Harbour"]


def test_streamed_source_tables_feed_incremental_jobs(run, warehouse, stage, tmp_path):
    folders = {"stage": stage.root, "warehouse": warehouse.root}
    run(
        "load-zones",
        source=write_zone_csv(tmp_path / "zones.csv"),
        warehouse=warehouse.root,
    )
    for service in (GREEN, YELLOW):
        write_staged_file(stage, service, JANUARY, [make_trip(service)])
        run("stream-table", service=service.name, **folders)
    deliveries = [{"delivery_id": 1, "service": "green", "file_month": JANUARY}]
    write_parquet(warehouse.path("staged_files"), DELIVERY_SCHEMA, deliveries)

    run("merge-facts", stage=stage.root, source=warehouse.root, target=warehouse.root)
    assert collect_sorted_values(read_facts(warehouse), "service_type") == ["Green"]
    assert (
        run("refresh-mart", source=warehouse.root, target=warehouse.root).count(
            "insert"
        )
        == 2
    )
    assert collect_sorted_values(read_mart(warehouse), "service_type") == [
        "Green",
        "Yellow",
    ]


def test_named_queries_are_listed_and_run(spark, run, tmp_path):
    assert "monthly_revenue " in run("list-queries")
    run("query", "dim_zones", source=write_tables(tmp_path), output=tmp_path / "result")
    assert "Green Zone" in collect_sorted_values(
        spark.read.parquet(str(tmp_path / "result")), "service_zone"
    )


def test_query_accepts_command_line_parameters(run, tmp_path):
    source = write_tables(tmp_path, green=[make_trip(GREEN, payment_type=4)])
    assert "green" not in run("query", "dq_accepted_values", source=source)
    assert "green" in run(
        "query", "dq_accepted_values", source=source, set="accepted=[1, 2]"
    )


def test_saved_model_reproduces_predictions_from_training_run(spark, run, tmp_path):
    source = write_tables(
        tmp_path, yellow=[make_trip(YELLOW), make_trip(YELLOW, "2020-05-01")]
    )
    run("query", "fact_trips", source=source, target=source)
    run("query", "upfront_fare_model", source=source, target=source)
    facts_path = tmp_path / "fact_trips.parquet"
    predictions_path = str(tmp_path / "quotes")
    run(
        "predict",
        "upfront_fare",
        source=facts_path,
        models=source,
        output=predictions_path,
    )

    ((tripid, fare),) = collect_sorted_values(
        spark.table("upfront_fare_scores"), "tripid", "predicted_fare"
    )
    assert (
        dict(
            collect_sorted_values(
                spark.read.parquet(predictions_path), "tripid", "prediction"
            )
        )[tripid]
        == fare
    )
