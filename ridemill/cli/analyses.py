"""Analytics commands: named queries, ad hoc SQL on the lake, and batch prediction."""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

import ridemill.ingest.queries
import ridemill.learning.queries
import ridemill.networks.queries
import ridemill.plans.queries
import ridemill.quality.queries
import ridemill.reports.queries
from ridemill.cli.common import LAKE_HELP, Subparsers, add_command, show
from ridemill.ingest.lake_views import query_taxi_lake
from ridemill.learning.predictions import DURATION, FARE, TIP, predict_with_saved_model
from ridemill.sources.lake import Lake
from ridemill.sources.warehouse import Warehouse

_QUERY_MODULES = (
    ridemill.plans.queries,
    ridemill.ingest.queries,
    ridemill.quality.queries,
    ridemill.reports.queries,
    ridemill.networks.queries,
    ridemill.learning.queries,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``queries`` modules, keyed by name.

    Each takes a SparkSession and a data directory.
    """
    return {
        name: query_fn
        for module in _QUERY_MODULES
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def add_commands(subparsers: Subparsers) -> None:
    """Register this module's subcommands."""
    add_command(subparsers, list_queries)

    query_parser = add_command(subparsers, query, source="folder of the source tables")
    query_parser.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="see list-queries"
    )
    query_parser.add_argument(
        "--target", metavar="PATH", help="folder for any tables or models it keeps"
    )
    query_parser.add_argument(
        "--set",
        dest="parameters",
        action="append",
        default=[],
        type=_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the query, as JSON, YYYY-MM-DD or plain text",
    )

    sql_parser = add_command(subparsers, lake_sql, lake=LAKE_HELP)
    sql_parser.add_argument("statement", help="a query of the view trips_data")

    predict_parser = add_command(
        subparsers,
        predict,
        source="Parquet files of trips, with columns as in fact_trips",
        models="the target of the query that learned the model",
    )
    predict_parser.add_argument("model", choices=(DURATION, FARE, TIP))

    for parser in (query_parser, sql_parser, predict_parser):
        parser.add_argument(
            "--output", metavar="PATH", help="write the result here, as Parquet"
        )


def list_queries() -> None:
    """List the named queries."""
    for name, query_fn in named_queries().items():
        print(f"{name:<37}{inspect.getdoc(query_fn).splitlines()[0]}")


def query(
    spark: SparkSession,
    name: str,
    source: str,
    target: str | None,
    output: str | None,
    parameters: Sequence[tuple[str, object]],
) -> None:
    """Run a named query on the source tables."""
    query_fn = named_queries()[name]
    kwargs = dict(parameters)
    if "output_dir" in inspect.signature(query_fn).parameters:
        kwargs.setdefault("output_dir", target)
    _write_or_show(query_fn(spark, source, **kwargs), output)


def lake_sql(
    spark: SparkSession, statement: str, lake: str, output: str | None
) -> None:
    """Run a SQL query against all green and yellow trips in the lake."""
    _write_or_show(query_taxi_lake(Lake(spark, lake), statement), output)


def predict(
    spark: SparkSession, model: str, source: str, models: str, output: str | None
) -> None:
    """Score trips with a saved model."""
    trips = spark.read.parquet(source)
    _write_or_show(
        predict_with_saved_model(trips, Warehouse(spark, models), model), output
    )


def _parameter(setting: str) -> tuple[str, object]:
    name, raw_value = setting.split("=", 1)
    for parse in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(raw_value)
    return name, raw_value


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        show(df)
