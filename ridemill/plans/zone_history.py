"""SCD Type 2 history of each zone across releases of the zone lookup.

To reproduce a report as of a release, join ``get_zones_as_of`` in place of the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.operators.dedup import get_nth_row_per_key
from ridemill.operators.unions import union_by_name
from ridemill.plans.zones import zone_dimension
from ridemill.schemas import BIGINT, ZONE_SCHEMA, build_schema
from ridemill.sources.csv_lines import parse_zone_lines
from ridemill.sources.warehouse import Warehouse

HISTORY_TABLE = "zone_history"
# Stores every applied snapshot, so the history does not depend on archive retention.
# The initial snapshot has a null release number.
SNAPSHOTS_TABLE = "zone_history_lists"

_SNAPSHOT_SCHEMA = build_schema(*ZONE_SCHEMA, release_no=BIGINT)


def apply_releases(
    warehouse: Warehouse, initial_snapshot: DataFrame, zone_lines: DataFrame
) -> DataFrame:
    """Apply archived releases missing from the stored history and return the updated history.

    ``initial_snapshot`` seeds a new history. Reapplying a release is a no-op, and late-arriving
    releases are ordered by release number.
    """
    snapshots = (
        warehouse.read(SNAPSHOTS_TABLE, _SNAPSHOT_SCHEMA)
        if warehouse.has(SNAPSHOTS_TABLE)
        else initial_snapshot
    )
    snapshots = snapshots.to(_SNAPSHOT_SCHEMA)
    new_lines = zone_lines.join(snapshots, "release_no", "anti")
    if not warehouse.has(SNAPSHOTS_TABLE) or not new_lines.isEmpty():
        warehouse.replace(
            SNAPSHOTS_TABLE,
            union_by_name([snapshots, _parse_release_snapshots(new_lines)]),
        )
    fingerprint = warehouse.fingerprint([SNAPSHOTS_TABLE])
    if warehouse.built_from(HISTORY_TABLE) != fingerprint:
        warehouse.replace(
            HISTORY_TABLE,
            _versions(warehouse.read(SNAPSHOTS_TABLE)),
            built_from=fingerprint,
        )
    return warehouse.read(HISTORY_TABLE)


def get_zones_as_of(history: DataFrame, release_no: int) -> DataFrame:
    """Return the zone dimension as of the given release, inclusive."""
    has_started = F.coalesce(F.col("valid_from_release") <= release_no, F.lit(True))
    not_expired = F.col("is_current") | (F.col("valid_to_release") > release_no)
    return history.filter(has_started & not_expired).select(ZONE_SCHEMA.names)


def _parse_release_snapshots(zone_lines: DataFrame) -> DataFrame:
    """Parse each release into a snapshot, keeping the first line per zone.

    Each release also gets a placeholder row with no zone, so empty releases are still recorded.
    """
    parsed_zones = parse_zone_lines(zone_lines).dropna(subset="locationid")
    zones = get_nth_row_per_key(
        parsed_zones, ["release_no", "locationid"], ["line_no"]
    ).drop("line_no")
    return union_by_name([zones, zone_lines.select("release_no").distinct()])


def _versions(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots in which a zone is unchanged into one version row."""
    # One row per release, so a single window partition is small.
    release_window = Window.orderBy("release_no")
    releases = (
        snapshots.select("release_no")
        .distinct()
        .select(
            F.col("release_no").alias("release"),
            F.row_number().over(release_window).alias("list_no"),
            F.lead("release_no").over(release_window).alias("next_release"),
        )
    )
    # Gaps and islands: list_no minus the row number among identical rows is constant within a run.
    row_no = F.row_number().over(
        Window.partitionBy(ZONE_SCHEMA.names).orderBy("list_no")
    )
    version_no = F.row_number().over(
        Window.partitionBy("locationid").orderBy("valid_from_release")
    )
    return (
        zone_dimension(snapshots.dropna(subset="locationid"))
        .join(releases, F.expr("release_no <=> release"))
        .withColumn("run", F.col("list_no") - row_no)
        .groupBy(*ZONE_SCHEMA.names, "run")
        .agg(
            F.min_by("release", "list_no").alias("valid_from_release"),
            F.max_by("next_release", "list_no").alias("valid_to_release"),
        )
        .select(
            "locationid",
            version_no.alias("version_no"),
            *ZONE_SCHEMA.names[1:],
            "valid_from_release",
            "valid_to_release",
            F.isnull("valid_to_release").alias("is_current"),
        )
    )
