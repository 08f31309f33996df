"""Declarative data quality checks on model columns.

All checks on a model run in a single pass. A row is shuffled only for the checks it might fail,
so a valid model shuffles only the keys needed for uniqueness checks.
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import starmap
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.operators.joins import broadcast_if_small
from ridemill.operators.unions import union_by_position
from ridemill.schemas import BIGINT, TEXT, build_schema
from ridemill.session import create_local_df

REPORT_SCHEMA = build_schema(
    model_name=TEXT,
    check_name=TEXT,
    column_name=TEXT,
    severity=TEXT,
    failures=BIGINT,
    status=TEXT,
)


class ChecksFailed(RuntimeError):
    """Raised when a check with severity ``error`` fails."""


@dataclass(frozen=True)
class Check(ABC):
    """A rule on one or more model columns. ``warn`` only reports failures; ``error`` stops the run.

    Rows matching ``suspects`` are counted, grouped by value if ``by_value`` is set, and
    ``failures`` converts each row count to a failure count.
    """

    name: ClassVar[str]
    by_value: ClassVar[bool] = False
    model: str
    column: str | tuple[str, ...]
    severity: Literal["warn", "error"] = field(default="error", kw_only=True)

    @property
    def columns(self) -> tuple[str, ...]:
        """The checked columns."""
        return (self.column,) if isinstance(self.column, str) else self.column

    def prepare(self, df: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
        """Add any helper columns that ``suspects`` needs to the model's DataFrame."""
        return df

    @abstractmethod
    def suspects(self) -> Column:
        """Return a predicate matching rows that might fail the check."""

    def failures(self, row_count: Column) -> Column:
        """Convert a count of rows matching ``suspects`` to a failure count."""
        return row_count

    def _is_filled(self) -> Column:
        return reduce(operator.and_, map(F.isnotnull, self.columns))


class NotNull(Check):
    """Counts the rows in which a checked column is null."""

    name = "not_null"

    def suspects(self) -> Column:
        return ~self._is_filled()


class Unique(Check):
    """Counts the duplicated keys, single or composite. Keys containing a null are ignored."""

    name = "unique"
    by_value = True

    def suspects(self) -> Column:
        return self._is_filled()

    def failures(self, row_count: Column) -> Column:
        return F.when(row_count > 1, 1)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts the distinct values not in ``values``. Nulls are ignored."""

    name = "accepted_values"
    by_value = True
    values: tuple

    def suspects(self) -> Column:
        return self._is_filled() & ~F.col(self.column).isin(list(self.values))

    def failures(self, row_count: Column) -> Column:
        return F.lit(1)


@dataclass(frozen=True)
class Relationship(Check):
    """Counts the rows whose non-null foreign key is not in ``parent_column`` of ``parent``."""

    name = "relationships"
    parent: str
    parent_column: str

    @property
    def _match(self) -> str:
        return f"_{self.column}_in_{self.parent}"

    def prepare(self, df: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
        parent_keys = (
            models[self.parent]
            .select(F.col(self.parent_column).alias(self._match))
            .distinct()
        )
        return df.join(
            broadcast_if_small(parent_keys),
            F.col(self.column) == F.col(self._match),
            "left",
        )

    def suspects(self) -> Column:
        return self._is_filled() & F.isnull(self._match)


def run_checks(
    spark: SparkSession, models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its failure count and status (``pass`` or its severity)."""
    if not checks:
        return create_local_df(spark, [], REPORT_SCHEMA)
    checked_models = dict.fromkeys(check.model for check in checks)
    report = union_by_position(
        _check_model(models, model, [check for check in checks if check.model == model])
        for model in checked_models
    )
    return report.withColumn("status", F.expr("if(failures = 0, 'pass', severity)"))


def raise_on_error(report: DataFrame) -> None:
    """Raise ``ChecksFailed`` if the report contains a failed check with severity ``error``."""
    error_messages = [
        f"{row.check_name} on {row.model_name}.{row.column_name} ({row.failures} failures)"
        for row in report.filter("status = 'error'").collect()
    ]
    if error_messages:
        raise ChecksFailed("; ".join(error_messages))


def _check_model(
    models: Mapping[str, DataFrame], model: str, checks: Sequence[Check]
) -> DataFrame:
    df = models[model]
    numbered_checks = list(enumerate(checks))
    for check in checks:
        df = check.prepare(df, models)
    matched_checks = F.array(
        *(F.when(check.suspects(), number) for number, check in numbered_checks)
    )
    group_keys = (
        F.when(F.col("_check") == number, F.col(column))
        for number, check in numbered_checks
        if check.by_value
        for column in check.columns
    )
    return (
        df.withColumn("_check", F.explode(matched_checks))
        .filter("_check IS NOT NULL")
        .groupBy("_check", *group_keys)
        .agg(F.count("*").alias("_rows"))
        .agg(F.array(*starmap(_build_check_result, numbered_checks)).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def _build_check_result(number: int, check: Check) -> Column:
    failure_count = F.sum(
        F.when(F.col("_check") == number, check.failures(F.col("_rows")))
    )
    return F.struct(
        F.lit(check.model).alias("model_name"),
        F.lit(check.name).alias("check_name"),
        F.lit(", ".join(check.columns)).alias("column_name"),
        F.lit(check.severity).alias("severity"),
        F.coalesce(failure_count, F.lit(0)).alias("failures"),
    )
