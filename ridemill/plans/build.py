"""Declare the warehouse models and their dependencies, then build, publish and validate them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from ridemill.functions.amounts import CENTS
from ridemill.functions.codes import PAYMENT_TYPES
from ridemill.operators.unions import union_by_position
from ridemill.plans import layouts
from ridemill.plans.facts import (
    FHV_FACTS_TABLE,
    ROUTE_KEY,
    TAXI_FACTS_TABLE,
    serialize_build_settings,
    fhv_facts,
    taxi_facts,
)
from ridemill.plans.revenue import revenue_mart
from ridemill.plans.staging import (
    sample_rows_by_trip_id,
    stage_fhv_trips,
    stage_taxi_trips,
)
from ridemill.plans.zones import zone_dimension
from ridemill.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from ridemill.schemas import FHV, GREEN, KEYED_SERVICES, YELLOW, ZONE_SCHEMA
from ridemill.sources.warehouse import Warehouse, register_view
from ridemill.storage import materialize, temporary_table

logger = logging.getLogger(__name__)

SOURCE_SCHEMAS = {
    **{service.table: service.table_schema for service in KEYED_SERVICES},
    "zone_lookup": ZONE_SCHEMA,
}

STAGING_MODELS = frozenset(f"stg_{service.name}" for service in KEYED_SERVICES)
SUMMARY_TABLE = "build_summary"

Materializer = Callable[[str, DataFrame], DataFrame]

# Run with every build.
CHECKS = (
    Unique("stg_green", "tripid", severity="warn"),
    NotNull("stg_green", "tripid", severity="warn"),
    Relationship(
        "stg_green", "pickup_locationid", "zone_lookup", "locationid", severity="warn"
    ),
    Relationship(
        "stg_green", "dropoff_locationid", "zone_lookup", "locationid", severity="warn"
    ),
    AcceptedValues("stg_green", "payment_type", tuple(PAYMENT_TYPES), severity="warn"),
    NotNull("monthly_revenue", "revenue_monthly_total_amount", severity="error"),
)

# Run on demand, because they scan the larger models.
EXTENDED_CHECKS = (
    Unique("stg_yellow", "tripid", severity="error"),
    Unique("stg_fhv", "tripid", severity="error"),
    *(
        Relationship(model, location_col, "zone_lookup", "locationid", severity="warn")
        for model in ("stg_yellow", "stg_fhv")
        for location_col in ROUTE_KEY
    ),
    AcceptedValues("stg_yellow", "payment_type", tuple(PAYMENT_TYPES), severity="warn"),
    Unique("dim_zones", "locationid", severity="error"),
    Unique("dim_zones", "zone", severity="warn"),
    NotNull("dim_zones", "zone", severity="warn"),
    Unique(TAXI_FACTS_TABLE, ("service_type", "tripid"), severity="error"),
    NotNull(TAXI_FACTS_TABLE, "total_amount", severity="warn"),
    Unique(FHV_FACTS_TABLE, "tripid", severity="error"),
)


class SchemaMismatchError(TypeError):
    """Raised when a model's columns or types do not match its declared schema."""


@dataclass(frozen=True)
class Model:
    """A named DataFrame that ``define`` builds from the sources and models listed in ``inputs``.

    In a sample run, a model with a ``sample_order`` keeps only its first rows in that order.
    """

    name: str
    materialized: Literal["view", "table"]
    inputs: tuple[str, ...]
    define: Callable[..., DataFrame]
    layout: StructType
    sample_order: tuple[str, ...] = ()

    def conforming(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` against the declared schema and return it unchanged."""
        actual = df.schema.simpleString()
        expected = self.layout.simpleString()
        if actual != expected:
            raise SchemaMismatchError(
                f"{self.name} is declared as {expected} but built as {actual}"
            )
        return df

    def plan(
        self, dfs: Mapping[str, DataFrame], sample_rows: int | None = None
    ) -> DataFrame:
        """Build the model's lazy DataFrame and validate its schema."""
        df = self.conforming(self.define(*(dfs[name] for name in self.inputs)))
        if sample_rows is None or not self.sample_order:
            return df
        return df.orderBy(*self.sample_order).limit(sample_rows)


def get_declared_models(amount_type: DecimalType = CENTS) -> list[Model]:
    """Return all models in dependency order."""
    taxi_staging = [
        Model(
            name=f"stg_{service.name}",
            materialized="view",
            inputs=(service.table,),
            define=partial(stage_taxi_trips, service=service, amount_type=amount_type),
            layout=layouts.staged_taxi_schema(service, amount_type),
        )
        for service in (GREEN, YELLOW)
    ]
    return [
        *taxi_staging,
        Model(
            "stg_fhv", "view", (FHV.table,), stage_fhv_trips, layouts.STAGED_FHV_SCHEMA
        ),
        Model("dim_zones", "view", ("zone_lookup",), zone_dimension, ZONE_SCHEMA),
        Model(
            name=TAXI_FACTS_TABLE,
            materialized="table",
            inputs=("stg_green", "stg_yellow", "dim_zones"),
            define=taxi_facts,
            layout=layouts.taxi_facts_schema(amount_type),
            sample_order=("tripid", "service_type"),
        ),
        Model(
            name=FHV_FACTS_TABLE,
            materialized="table",
            inputs=("stg_fhv", "dim_zones"),
            define=fhv_facts,
            layout=layouts.FHV_FACTS_SCHEMA,
            sample_order=("tripid",),
        ),
        Model(
            name="monthly_revenue",
            materialized="table",
            inputs=(TAXI_FACTS_TABLE,),
            define=revenue_mart,
            layout=layouts.revenue_mart_schema(amount_type),
        ),
    ]


def get_upstream_sources(name: str) -> list[str]:
    """Return the source tables that a model depends on, directly or transitively."""
    inputs = {
        dep
        for model in _select_with_upstream(get_declared_models(), [name])
        for dep in model.inputs
    }
    return sorted(inputs & SOURCE_SCHEMAS.keys())


def build_models(
    source: Warehouse,
    target: Warehouse | None = None,
    select: Collection[str] | None = None,
    sample_rows: int | None = None,
    amount_type: DecimalType = CENTS,
    share: Materializer | None = None,
) -> dict[str, DataFrame]:
    """Build the selected models (all by default) and their dependencies, and return them by name.

    With a ``target``, sources and views are published, tables are overwritten there, and downstream
    models read the written tables. Nothing is appended, so an interrupted build is safe to rerun.
    Without a target, the models remain lazy plans. ``sample_rows`` limits each staging and fact
    model to the trips with the lowest IDs. ``share`` is the materializer from ``computed_once``.
    """
    dfs = {}
    settings = serialize_build_settings(sample_rows, amount_type)
    models = _select_with_upstream(get_declared_models(amount_type), select)
    # Fingerprint the sources before reading them, so a concurrent load marks the tables as stale.
    fingerprints = {
        model.name: source.fingerprint(get_upstream_sources(model.name), settings)
        for model in models
        if target and model.materialized == "table"
    }
    for model in models:
        for name in set(model.inputs) - set(dfs):
            source_df = _read_source(source, name, sample_rows)
            dfs[name] = register_view(name, source_df) if target else source_df
        df = model.plan(dfs, sample_rows)
        if model.name in fingerprints:
            logger.info("replacing table %s", model.name)
            df = target.replace(model.name, df, built_from=fingerprints[model.name])
        elif target:
            register_view(model.name, df)
        dfs[model.name] = share(model.name, df) if share else df
    return {name: df for name, df in dfs.items() if name not in SOURCE_SCHEMAS}


@contextmanager
def computed_once(names: Collection[str]) -> Iterator[Materializer]:
    """Yield a materializer that stores the named views in temporary tables until the context exits.

    Facts, checks and counts then reuse those tables instead of deduplicating the source again.
    """
    with ExitStack() as stack:
        yield lambda name, df: (
            stack.enter_context(temporary_table(df, name)) if name in names else df
        )


def check_sources(source: Warehouse, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Build the models that ``checks`` cover, without publishing them, and return the report."""
    model_names = {check.model for check in checks}
    with computed_once(model_names & STAGING_MODELS) as materializer:
        models = build_models(source, select=model_names, share=materializer)
        return materialize(check_models(source, models, checks), "check-report")


def check_models(
    source: Warehouse, models: Mapping[str, DataFrame], checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Run the checks that apply to the given models and return the report."""
    applicable_checks = [check for check in checks if check.model in models]
    return run_checks(
        source.spark, {"zone_lookup": source.zones(), **models}, applicable_checks
    )


def build_and_check(
    source: Warehouse,
    target: Warehouse,
    select: Collection[str] | None = None,
    sample_rows: int | None = None,
    amount_type: DecimalType = CENTS,
    summarise: bool = False,
) -> DataFrame:
    """Publish and check the models, then write the results to ``check_report`` and return them.

    ``summarise`` also writes the ``build_summary`` table. Pass the report to
    ``quality.checks.raise_on_error`` once it has been displayed or sent.
    """
    reused_models = (
        STAGING_MODELS
        if summarise
        else STAGING_MODELS & {check.model for check in CHECKS}
    )
    with computed_once(reused_models) as materializer:
        models = build_models(
            source, target, select, sample_rows, amount_type, materializer
        )
        report = target.replace("check_report", check_models(source, models))
        if summarise:
            target.replace(SUMMARY_TABLE, build_summary(models, report))
    return report


def build_summary(models: Mapping[str, DataFrame], report: DataFrame) -> DataFrame:
    """Return the row, column, check warning and check error counts of each published model."""
    model_sizes = union_by_position(
        models[model.name].select(
            F.lit(model.name).alias("model_name"),
            F.lit(model.materialized).alias("materialized"),
            F.count("*").alias("row_count"),
            F.lit(len(models[model.name].columns)).alias("column_count"),
        )
        for model in get_declared_models()
        if model.name in models
    )
    status_counts = report.groupBy("model_name").agg(
        F.count_if(F.col("status") == "warn").alias("warnings"),
        F.count_if(F.col("status") == "error").alias("errors"),
    )
    return model_sizes.join(status_counts, "model_name", "left").fillna(
        0, ["warnings", "errors"]
    )


def _read_source(source: Warehouse, name: str, sample_rows: int | None) -> DataFrame:
    """Read a source table, optionally sampling its trips.

    Sampling before staging selects the same trips and avoids the large shuffle.
    """
    source_df = source.read(name, SOURCE_SCHEMAS[name])
    services_by_table = {service.table: service for service in KEYED_SERVICES}
    if sample_rows is None or name not in services_by_table:
        return source_df
    return sample_rows_by_trip_id(source_df, services_by_table[name], sample_rows)


def _select_with_upstream(
    models: list[Model], select: Collection[str] | None
) -> list[Model]:
    if select is None:
        return models
    required = set(select)
    unknown = required - {model.name for model in models}
    if unknown:
        raise ValueError(f"no such model: {', '.join(sorted(unknown))}")
    for model in reversed(models):
        if model.name in required:
            required.update(model.inputs)
    return [model for model in models if model.name in required]
