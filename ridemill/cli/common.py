"""Shared CLI helpers for command registration, argument parsing and result display."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ridemill.quality.checks import raise_on_error
from ridemill.schedule import parse_month
from ridemill.schemas import Service

Subparsers = argparse._SubParsersAction

RAW_HELP = "folder of the CSV exports, SERVICE/YYYY/MM/"
STAGE_HELP = "folder of the delivered files, SERVICE_YYYY-MM.parquet"
WAREHOUSE_HELP = "folder of the warehouse's tables"
LAKE_HELP = "folder of the lake"

MAX_DISPLAY_ROWS = 100
_MAX_DISPLAY_CHARS = 40


def add_command(
    subparsers: Subparsers, job: Callable, **path_options: str
) -> argparse.ArgumentParser:
    """Register ``job`` as a subcommand, using its name and docstring.

    ``path_options`` maps each required path option to its help text.
    """
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    parser.set_defaults(job=job)
    for name, help_text in path_options.items():
        parser.add_argument(f"--{name}", required=True, metavar="PATH", help=help_text)
    return parser


def add_month_range(parser: argparse.ArgumentParser) -> None:
    """Add options that override the first and last month of the load schedule."""
    for bound in ("first", "last"):
        parser.add_argument(
            f"--{bound}-month",
            type=parse_month,
            metavar="YYYY-MM",
            help=f"by default, the {bound} of each service's schedule",
        )


def service_argument_options(services: Sequence[Service]) -> dict[str, object]:
    """Return the ``add_argument`` options for selecting one of ``services`` by name."""
    services_by_name = {service.name: service for service in services}

    def parse_service(name: str) -> Service:
        if name not in services_by_name:
            raise argparse.ArgumentTypeError(
                f"choose from {', '.join(services_by_name)}"
            )
        return services_by_name[name]

    return {"type": parse_service, "metavar": "|".join(services_by_name)}


def show(df: DataFrame) -> None:
    """Print the first rows of a DataFrame."""
    df.show(MAX_DISPLAY_ROWS, _MAX_DISPLAY_CHARS)


def show_and_enforce_report(report: DataFrame) -> None:
    """Print a persisted data quality report, then raise if any error-severity check failed."""
    show(report)
    raise_on_error(report)
