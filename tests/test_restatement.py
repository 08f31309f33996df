"""Test restatement from reissued monthly files and SCD Type 2 history for zone lookup releases."""

from ridemill.cli import main
from ridemill.ingest.warehouse_loads import backfill
from ridemill.plans import restatement, zone_history
from ridemill.plans.facts import compute_current_taxi_facts
from ridemill.schemas import GREEN, YELLOW, ZONE_LINE_SCHEMA
from ridemill.session import create_local_df
from tests.support.compare import assert_same_frames, collect_sorted_values
from tests.support.faults import stopped_at
from tests.support.tables import (
    FEBRUARY,
    JANUARY,
    MARCH,
    format_csv_line,
    list_data_files,
    write_staged_file,
    write_csv_export,
    make_trip,
    create_trips_df,
    create_zones_df,
)
from tests.support.writes import shuffles_of_writes


def test_reissue_restates_trips_across_files_and_recovers_from_failure(
    spark, warehouse, stage, raw_root
):
    def run_restatement():
        main(["restate", f"--source={raw_root}", f"--warehouse={warehouse.root}"])
        return [
            list_data_files(warehouse.path(name))
            for name in (YELLOW.table, restatement.RESTATED_FACTS_TABLE)
        ]

    def make_yellow_trip(vendor_id, total, **overrides):
        return make_trip(YELLOW, vendorid=vendor_id, total_amount=total, **overrides)

    january_trips = [
        make_yellow_trip(1, 1.0),
        make_yellow_trip(2, 2.0),
        make_yellow_trip(3, 3.0),
        make_yellow_trip(4, 4.0, airport_fee=1.25),
    ]
    write_staged_file(stage, YELLOW, JANUARY, january_trips)
    write_staged_file(stage, YELLOW, FEBRUARY, [make_yellow_trip(1, 11.0)])
    write_staged_file(stage, GREEN, JANUARY, [make_trip(GREEN)])
    warehouse.replace("zone_lookup", create_zones_df(spark))
    backfill(warehouse, stage)
    write_csv_export(
        raw_root,
        YELLOW,
        "2019/01",
        [format_csv_line(YELLOW, make_yellow_trip(n, 4.0)) for n in (3, 4)],
    )
    write_csv_export(
        raw_root, YELLOW, "2019/03", [format_csv_line(YELLOW, make_yellow_trip(5, 5.0))]
    )
    write_csv_export(
        raw_root, GREEN, "2019/01", [format_csv_line(GREEN, make_trip(GREEN))]
    )

    with stopped_at(restatement, "replace_partitions"):
        run_restatement()
    data_files = run_restatement()

    assert_same_frames(
        restatement.read_restated_facts(warehouse),
        compute_current_taxi_facts(warehouse),
    )
    changes_df = restatement.read_trip_changes(warehouse)
    assert collect_sorted_values(
        changes_df, "change_type", "old_total_amount", "new_total_amount"
    ) == [
        ("delete", 2, None),
        ("insert", None, 5),
        ("update", 1, 11),
        ("update", 3, 4),
    ]
    log_df = restatement.read_reissue_log(warehouse)
    assert collect_sorted_values(
        log_df.filter("run = 0"), "service", "file_month", "verdict"
    ) == [
        ("green", JANUARY, "repeated"),
        ("yellow", JANUARY, "corrected"),
        ("yellow", MARCH, "new"),
    ]
    assert (
        collect_sorted_values(log_df.filter("run = 1"), "verdict") == ["repeated"] * 3
    )
    assert run_restatement() == data_files


def test_restatement_shuffles_raw_rows_twice_without_shuffling_facts(
    spark, warehouse, stage
):
    trips = [make_trip(YELLOW, vendorid=vendor_id) for vendor_id in (1, 2)] + [
        make_trip(YELLOW, None)
    ]
    write_staged_file(stage, YELLOW, JANUARY, trips)
    zones_df = warehouse.replace("zone_lookup", create_zones_df(spark))
    backfill(warehouse, stage)
    reissued_trips = [trips[0], make_trip(YELLOW, None, total_amount=7.0)]
    reissues = {
        YELLOW: create_trips_df(spark, YELLOW, reissued_trips),
        GREEN: create_trips_df(spark, GREEN, []),
    }

    with shuffles_of_writes() as shuffles:
        restatement.restate(warehouse, reissues, zones_df)

    trip_shuffles = [columns for columns in shuffles if "vendorid" in columns]
    assert ["pulocationid" in columns for columns in trip_shuffles] == [True, True]
    assert collect_sorted_values(
        restatement.read_trip_changes(warehouse), "change_type"
    ) == ["delete", "update"]
    assert_same_frames(
        restatement.read_restated_facts(warehouse),
        compute_current_taxi_facts(warehouse),
    )


def test_apply_releases_expires_and_inserts_zone_versions_idempotently(
    spark, warehouse
):
    def apply_zone_releases(**releases):
        lines = [
            (int(release_name[1:]), line_number, line)
            for release_name, zone_lines in releases.items()
            for line_number, line in enumerate(["header", *zone_lines])
        ]
        initial_zones_df = create_zones_df(spark).filter("locationid <= 2")
        archive_df = create_local_df(spark, lines, ZONE_LINE_SCHEMA)
        return zone_history.apply_releases(warehouse, initial_zones_df, archive_df)

    harbour_line = "1,North,Harbour,Green Zone"
    hill_line = "2,North,Hill,Yellow Zone"
    apply_zone_releases(
        r3=[harbour_line, "2,North,Heights,Yellow Zone", hill_line], r5=[hill_line]
    )
    history_df = apply_zone_releases(r5=[hill_line], r8=[harbour_line, hill_line])
    version_columns = [
        "locationid",
        "version_no",
        "zone",
        "valid_from_release",
        "valid_to_release",
    ]
    assert collect_sorted_values(history_df, *version_columns) == [
        (1, 1, "Harbour", None, 5),
        (1, 2, "Harbour", 8, None),
        (2, 1, "Hill", None, 3),
        (2, 2, "Heights", 3, 5),
        (2, 3, "Hill", 5, None),
    ]
    assert collect_sorted_values(
        zone_history.get_zones_as_of(history_df, 4), "zone"
    ) == ["Harbour", "Heights"]
    data_files = list_data_files(warehouse.root)
    apply_zone_releases(r8=[harbour_line, hill_line])
    assert list_data_files(warehouse.root) == data_files
    assert apply_zone_releases(r9=[]).filter("is_current").isEmpty()
