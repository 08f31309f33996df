"""Apply reissued monthly files to the source tables and the trip facts.

A reissue replaces an entire file, so it can delete trips or restore a previously superseded
duplicate, even one from another file. Only keys present in the old or new rows are recomputed, and
only monthly partitions with changed facts are rewritten. Rows are shuffled in raw form, at less
than half the size of a fact row, and in time order, which avoids repartitioning by month on write.

Each run writes its planned changes to its own directory first and updates tables only from there.
The next run can therefore resume an interrupted run, regardless of its own input.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill import storage
from ridemill.functions.codes import row_hash
from ridemill.operators.prefilters import prefilter_by_keys
from ridemill.operators.unions import union_by_name
from ridemill.plans import layouts
from ridemill.plans.changes import (
    IS_NEW_COLUMN,
    MONTH_COLUMN,
    TRIP_KEY,
    build_trip_facts,
    deduplicate_trips_by_month,
    exclude_trips_from_facts,
    taxi_rows,
)
from ridemill.schemas import DATE, TAXIS, YELLOW, Service, build_schema
from ridemill.session import run_concurrently
from ridemill.sources.journal import collect_monthly_files, get_service_months
from ridemill.sources.partitions import (
    rebalance_if_needed,
    in_partitions,
    overwrite_partitions,
    collect_partition_values,
    replace_partitions,
    unsorted_writes,
)
from ridemill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RESTATED_FACTS_TABLE = "fact_trips_restated"

_FACT_SCHEMA = build_schema(*layouts.taxi_facts_schema(), **{MONTH_COLUMN: DATE})


def restate(
    warehouse: Warehouse, reissues: Mapping[Service, DataFrame], zones: DataFrame
) -> None:
    """Apply reissued files for both taxi services, given as DataFrames with a ``file_month`` column.

    Source tables must be partitioned by file month, as written by the loads. The fact table is
    built on the first call. Each file is classified as ``new``, ``corrected`` or ``repeated`` by
    comparing its rows on the columns it provides, ignoring order. Repeated files rewrite nothing.
    """
    warehouse.claim(RESTATED_FACTS_TABLE, "restatement", zones)
    for service in TAXIS:
        warehouse.claim(service.table, "batch-load")
    run = _RestatementRun.next_in(warehouse)
    if run.has_reached("planned"):
        logger.warning("finishing the stopped restatement in %s", run.tables.root)
        run.apply(zones)
        run = _RestatementRun.next_in(warehouse)
    if not run.facts_are_current():
        fingerprint = _sources_fingerprint(warehouse)
        facts = build_trip_facts(
            deduplicate_trips_by_month(_read_source_rows(warehouse)), zones
        )
        warehouse.replace(
            RESTATED_FACTS_TABLE,
            facts,
            [MONTH_COLUMN],
            built_from=fingerprint,
            gather=False,
        )
    run.plan(reissues, zones)
    run.apply(zones)


def exports_to_reissues(
    exports: Mapping[Service, DataFrame],
) -> dict[Service, DataFrame]:
    """Derive ``file_month`` from each CSV export's directory, dropping rows with no valid month."""
    month = F.concat_ws(
        "-", F.format_string("%04d", "lake_year"), "lake_month"
    ).try_cast("date")
    return {
        service: df.filter(F.isnotnull("lake_month") & month.isNotNull()).select(
            *service.csv_schema.names, month.alias("file_month")
        )
        for service, df in exports.items()
    }


def read_restated_facts(warehouse: Warehouse) -> DataFrame:
    """Read the trip facts as of the latest restatement."""
    return warehouse.read(RESTATED_FACTS_TABLE, layouts.taxi_facts_schema())


def read_reissue_log(warehouse: Warehouse) -> DataFrame:
    """Read the reissue log: ``service``, ``file_month``, ``row_count``, ``verdict`` and ``run``."""
    return _read_all_runs(warehouse, "verdicts")


def read_trip_changes(warehouse: Warehouse) -> DataFrame:
    """Read the trips each ``run`` inserted, updated or deleted, with old and new zone and total.

    Exports do not include yellow's airport fee, so changes to that fee alone are ignored.
    """

    def mask_airport_fee(side: str) -> Column:
        fee = F.when(F.col("service_type") != YELLOW.label, F.col(f"{side}.ehail_fee"))
        return F.col(side).withField("ehail_fee", fee)

    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        _read_all_runs(warehouse, "changes")
        .filter(~mask_airport_fee("old").eqNullSafe(mask_airport_fee("new")))
        .select(
            "service_type",
            F.coalesce("old.tripid", "new.tripid").alias("tripid"),
            change_type.alias("change_type"),
            *(
                F.col(f"{side}.{name}").alias(f"{side}_{name}")
                for name in ("pickup_locationid", "total_amount")
                for side in ("old", "new")
            ),
            "run",
        )
    )


@dataclass(frozen=True)
class _RestatementRun:
    """A restatement run. Its ``tables`` hold reissued rows, file classifications and fact changes."""

    warehouse: Warehouse
    number: int

    @classmethod
    def next_in(cls, warehouse: Warehouse) -> _RestatementRun:
        applied_markers = storage.find(
            warehouse.spark, f"{_runs_folder(warehouse)}/run=*/_applied"
        )
        return cls(warehouse, len(applied_markers))

    @property
    def tables(self) -> Warehouse:
        return Warehouse(
            self.warehouse.spark, f"{_runs_folder(self.warehouse)}/run={self.number}"
        )

    def has_reached(self, step: str) -> bool:
        return storage.exists(self.warehouse.spark, f"{self.tables.root}/_{step}")

    def reach(self, step: str) -> bool:
        """Create a marker file for a step. Return False if an earlier attempt already created it."""
        return storage.create_marker(
            self.warehouse.spark, f"{self.tables.root}/_{step}"
        )

    def facts_are_current(self) -> bool:
        """Return whether the sources are unchanged since the facts were built or last restated."""
        fingerprint = _sources_fingerprint(self.warehouse)
        matches_last_run = _RestatementRun(self.warehouse, self.number - 1).has_reached(
            f"left_{fingerprint}"
        )
        return (
            matches_last_run
            or self.warehouse.built_from(RESTATED_FACTS_TABLE) == fingerprint
        )

    def plan(self, reissues: Mapping[Service, DataFrame], zones: DataFrame) -> None:
        warehouse = self.warehouse

        def store_and_classify(service: Service) -> DataFrame:
            reissued = self._store(service.table, reissues[service])
            return _classify_reissues(reissued, warehouse.trips(service), service)

        classifications = run_concurrently(warehouse.spark, store_and_classify, TAXIS)
        self._store("verdicts", union_by_name(classifications))
        is_changed = self._in_changed_files()
        added = taxi_rows(
            {s: self.tables.trips(s).filter(is_changed[s]) for s in TAXIS}
        )
        removed = taxi_rows(
            {s: warehouse.trips(s).filter(is_changed[s]) for s in TAXIS}
        )
        unchanged = taxi_rows(
            {s: warehouse.trips(s).filter(~is_changed[s]) for s in TAXIS}
        )
        affected_keys = added.select(*TRIP_KEY).union(removed.select(*TRIP_KEY))
        # Prefilter false positives are harmless: they are identical on both sides of the diff.
        prefiltered = prefilter_by_keys(
            unchanged, affected_keys, TRIP_KEY, "pickup_datetime"
        )
        with storage.temporary_table(prefiltered, "rival-rows") as candidates:
            old = removed.unionByName(candidates)
            new = added.unionByName(candidates)
            self._store("changes", _diff_facts(old, new, zones))
        self.reach("planned")

    def apply(self, zones: DataFrame) -> None:
        warehouse = self.warehouse
        is_first_attempt = self.reach("applying")
        is_changed = self._in_changed_files()

        def overwrite_source_partitions(service: Service) -> None:
            reissued = self.tables.trips(service).filter(is_changed[service])
            rebalanced = rebalance_if_needed(reissued, "file_month")
            overwrite_partitions(
                rebalanced, warehouse.path(service.table), "file_month"
            )

        with unsorted_writes(warehouse.spark):
            run_concurrently(warehouse.spark, overwrite_source_partitions, TAXIS)
        changes = self.tables.read("changes")
        months = collect_partition_values(changes, MONTH_COLUMN)
        month_filter = in_partitions(MONTH_COLUMN, months)
        if is_first_attempt:
            existing = warehouse.read(RESTATED_FACTS_TABLE, _FACT_SCHEMA).filter(
                month_filter
            )
            stale_keys = changes.filter(F.isnotnull("old.service_type")).select(
                *TRIP_KEY
            )
            remaining = exclude_trips_from_facts(existing, stale_keys, MONTH_COLUMN)
            facts = remaining.unionByName(
                changes.dropna(subset="new").select("new.*", MONTH_COLUMN)
            )
        else:
            # Rebuild these partitions, since the interrupted attempt may have left partial writes.
            facts = build_trip_facts(
                deduplicate_trips_by_month(
                    _read_source_rows(warehouse).filter(month_filter)
                ),
                zones,
            )
        with unsorted_writes(warehouse.spark):
            replace_partitions(
                facts, warehouse.path(RESTATED_FACTS_TABLE), MONTH_COLUMN, months
            )
        self.reach(f"left_{_sources_fingerprint(warehouse)}")
        self.reach("applied")

    def _in_changed_files(self) -> dict[Service, Column]:
        changed_files = collect_monthly_files(
            self.tables.read("verdicts").filter("verdict != 'repeated'")
        )
        return {
            service: in_partitions(
                "file_month", get_service_months(service, changed_files)
            )
            for service in TAXIS
        }

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(self.tables.path(name), mode="overwrite")
        return self.tables.read(name, df.schema)


def _classify_reissues(
    reissued: DataFrame, existing: DataFrame, service: Service
) -> DataFrame:
    """Classify each reissued file by comparing row counts and checksums (sums of row hashes)."""
    columns = [name for name in service.schema.names if name in reissued.columns]
    existing = existing.filter(
        in_partitions("file_month", collect_partition_values(reissued, "file_month"))
    )

    def compute_file_stats(df: DataFrame, side: str) -> DataFrame:
        checksum = F.sum(row_hash(columns).cast("decimal(20)")).alias("digest")
        stats = F.struct(F.count("*").alias("row_count"), checksum)
        return df.groupBy("file_month").agg(stats.alias(side))

    return (
        compute_file_stats(reissued, "new")
        .join(compute_file_stats(existing, "old"), "file_month", "left")
        .selectExpr(
            f"'{service.name}' AS service",
            "file_month",
            "new.row_count",
            "CASE WHEN old IS NULL THEN 'new' WHEN old = new THEN 'repeated' ELSE 'corrected' END"
            " AS verdict",
        )
    )


def _diff_facts(old: DataFrame, new: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trips whose facts differ between two sets of ``taxi_rows``.

    The ``old`` and ``new`` structs hold the full fact row, or null if it is absent on that side.
    """
    combined = old.withColumn(IS_NEW_COLUMN, F.lit(False)).unionByName(
        new.withColumn(IS_NEW_COLUMN, F.lit(True))
    )
    fact = F.struct(*layouts.taxi_facts_schema().names)
    is_new = F.col(IS_NEW_COLUMN)
    return (
        build_trip_facts(deduplicate_trips_by_month(combined, IS_NEW_COLUMN), zones)
        .groupBy(MONTH_COLUMN, *TRIP_KEY)
        .agg(
            F.max(F.when(~is_new, fact)).alias("old"),
            F.max(F.when(is_new, fact)).alias("new"),
        )
        .filter("NOT old <=> new")
        .select(*TRIP_KEY, MONTH_COLUMN, "old", "new")
    )


def _read_source_rows(warehouse: Warehouse) -> DataFrame:
    return taxi_rows({service: warehouse.trips(service) for service in TAXIS})


def _sources_fingerprint(warehouse: Warehouse) -> str:
    return warehouse.fingerprint([service.table for service in TAXIS])


def _runs_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/restatements"


def _read_all_runs(warehouse: Warehouse, table: str) -> DataFrame:
    completed_runs = range(_RestatementRun.next_in(warehouse).number)
    paths = (
        _RestatementRun(warehouse, run_number).tables.path(table)
        for run_number in completed_runs
    )
    df = warehouse.spark.read.parquet(*paths)
    run_number = F.regexp_extract("_metadata.file_path", r".*/run=([0-9]+)/", 1)
    return df.withColumn("run", run_number.cast("int"))
