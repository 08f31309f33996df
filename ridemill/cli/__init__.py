"""Command-line interface with one subcommand per schedulable job.

Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``. A command exits with 0 on
success and 1 when a data quality check of severity ``error`` fails. Other exceptions propagate.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ridemill.cli import analyses, loads, models, streams, upkeep
from ridemill.quality.checks import ChecksFailed

logger = logging.getLogger("ridemill")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(prog="ridemill", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for module in (loads, models, streams, upkeep, analyses):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, reusing the active SparkSession if there is one, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    if "spark" in inspect.signature(job).parameters:
        builder = SparkSession.builder.appName(f"ridemill {job.__name__}")
        options["spark"] = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        job(**options)
    except ChecksFailed as exc:
        logger.error("failed checks: %s", exc)
        return 1
    return 0
