"""Build the models in a catalog, with named sources, persistent views and stale table detection."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.operators.unions import union_by_position
from ridemill.plans.build import CHECKS, get_declared_models, get_upstream_sources
from ridemill.plans.facts import serialize_build_settings
from ridemill.plans.stored_views import build_view_queries
from ridemill.quality.checks import Check, run_checks
from ridemill.sources.catalog import Catalog

logger = logging.getLogger(__name__)


def build_in_catalog(source: Catalog, target: Catalog) -> list[str]:
    """Create the views, rebuild stale tables in dependency order, and return those tables' names.

    Views always reflect the current sources. A table keeps its data until its rebuild succeeds,
    and up-to-date tables are skipped, so an interrupted build is safe to rerun.
    """
    stale_tables = find_stale_tables(source, target)
    view_queries = build_view_queries(source)
    for model in get_declared_models():
        if model.materialized == "view":
            model.conforming(target.spark.sql(view_queries[model.name]))
            target.store_view(model.name, view_queries[model.name])
        elif model.name in stale_tables:
            logger.info("rebuilding %s", target.identifier(model.name))
            df = model.plan({name: target.read(name) for name in model.inputs})
            target.replace(model.name, df, built_from=stale_tables[model.name])
    return list(stale_tables)


def find_stale_tables(source: Catalog, target: Catalog) -> dict[str, str]:
    """Map each table that is missing or has changed sources to its current source fingerprint."""
    fingerprints = {
        model.name: source.fingerprint(
            get_upstream_sources(model.name), serialize_build_settings()
        )
        for model in get_declared_models()
        if model.materialized == "table"
    }
    return {
        name: digest
        for name, digest in fingerprints.items()
        if digest != target.built_from(name)
    }


def check_catalog(target: Catalog, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Run the checks on the published models and return the report."""
    models = {model.name: target.read(model.name) for model in get_declared_models()}
    return run_checks(
        target.spark, {"zone_lookup": models["dim_zones"], **models}, checks
    )


def count_model_rows(target: Catalog) -> DataFrame:
    """Return each published model's ``model_name``, ``materialized`` type and ``row_count``."""
    return union_by_position(
        target.read(model.name).select(
            F.lit(model.name).alias("model_name"),
            F.lit(model.materialized).alias("materialized"),
            F.count("*").alias("row_count"),
        )
        for model in get_declared_models()
    )
