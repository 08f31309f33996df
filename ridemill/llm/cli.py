"""The command line of the corpus jobs. Cluster settings come from ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def main(
    jobs: Sequence[Callable[[SparkSession, str], DataFrame]],
    argv: Sequence[str] | None = None,
) -> None:
    """Run the job selected on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        job_parser.add_argument(
            "--source", required=True, help="folder of the corpus's tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ridemill").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"ridemill corpus {args.job.__name__}")
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    args.job(spark, args.source).write.parquet(args.output)
