"""The end-to-end warehouse pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridemill.ingest.warehouse_loads import backfill
from ridemill.plans.build import build_and_check
from ridemill.schedule import LOAD_SCHEDULE, Schedule
from ridemill.schemas import TAXIS
from ridemill.sources.stage import Stage
from ridemill.sources.warehouse import Warehouse


def run_revenue_pipeline(
    warehouse: Warehouse,
    stage: Stage,
    zones: DataFrame,
    schedule: Schedule = LOAD_SCHEDULE,
) -> tuple[DataFrame, DataFrame]:
    """Load the zone lookup and scheduled taxi files, then build and validate the facts and mart.

    Returns the mart and the data quality report. Every step is idempotent, so an interrupted
    pipeline can be rerun from the start; files that are already loaded are skipped.
    """
    warehouse.replace("zone_lookup", zones)
    backfill(warehouse, stage, {service: schedule[service] for service in TAXIS})
    report = build_and_check(warehouse, warehouse, ["monthly_revenue"])
    return warehouse.read("monthly_revenue"), report
