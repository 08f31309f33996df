"""Tests that journal compaction reduces read cost without changing the rows returned."""

from itertools import count

import pytest

from ridemill import storage
from ridemill.cli import main
from ridemill.plans import changes, incremental_facts
from ridemill.plans.facts import compute_current_taxi_facts
from ridemill.schemas import TAXIS
from ridemill.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_same_frames,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.support.faults import stopped_at
from tests.support.tables import create_df

SCHEMA = "part int, amount bigint"


@pytest.fixture
def journal(warehouse):
    return warehouse.journal("sums", "part")


def record(journal, batches):
    for batch_id, rows in batches.items():
        entry = journal.record(create_df(journal.spark, SCHEMA, rows), batch_id)
    return entry


def history(journal, max_batch_id=100):
    return journal.read(create_df(journal.spark, SCHEMA, []).schema, max_batch_id)


def test_reads_after_compaction_return_same_rows_and_skip_obsolete_folders(journal):
    record(journal, {0: [(1, 1), (None, 2)], 2: [(1, 3)], 10: [(2, 4)]})
    rows_before = [
        collect_sorted_rows(history(journal, max_batch_id))
        for max_batch_id in (-1, 0, 100)
    ]
    obsolete_folders = journal.compact("amount")
    assert (
        obsolete_folders
        == [f"{journal.path}/batch_id={batch_id}" for batch_id in (0, 2)]
        == journal.compact()
    )
    assert [
        collect_sorted_rows(history(journal, max_batch_id))
        for max_batch_id in (-1, 0, 100)
    ] == rows_before

    entry = record(journal, {10: [(2, 5)], 11: [(1, 6)]})
    assert collect_sorted_rows(entry.earlier_rows()) == [(1, 1), (1, 3)]
    assert "PartitionFilters: [(part#" in get_physical_plan(entry.earlier_rows())
    obsolete_folders, history_df = journal.compact(), history(journal)
    assert collect_sorted_rows(history_df) == [
        (None, 2, 0),
        (1, 1, 0),
        (1, 3, 2),
        (1, 6, 11),
        (2, 5, 10),
    ]
    folder_names = {folder.rpartition("/")[2] for folder in obsolete_folders}
    assert len(folder_names) == 4
    assert not any(
        name in file.split("/")
        for name in folder_names
        for file in history_df.inputFiles()
    )


def test_interrupted_compaction_is_ignored_and_compacted_batch_is_immutable(journal):
    assert journal.compact() == []
    record(journal, {0: [(1, 1)], 1: [(1, 2)]})
    with stopped_at(storage, "create_marker"):
        journal.compact()
    record(journal, {0: []})
    assert len(journal.compact()) == 1
    assert collect_sorted_rows(history(journal)) == [(1, 2, 1)]
    with pytest.raises(ValueError, match="settled"):
        record(journal, {0: [(1, 9)]})


def test_merge_resumes_from_compacted_journal(spark, odd_dir, warehouse, capsys):
    source = Warehouse(spark, odd_dir)
    batch_ids = count()

    def merge_year(year):
        raw_trips = {
            service: source.trips(service).filter(f"year(file_month) = {year}")
            for service in TAXIS
        }
        batch_df = changes.taxi_rows(raw_trips)
        incremental_facts.merge_rows(
            warehouse, batch_df, next(batch_ids), source.zones()
        )

    merge_year(2020)
    merge_year(2021)
    assert main(["compact-journals", f"--warehouse={warehouse.root}"]) == 0
    assert capsys.readouterr().out.endswith("_journal.parquet/batch_id=0\n")
    merge_year(2019)
    assert_same_frames(
        incremental_facts.read_facts(warehouse), compute_current_taxi_facts(source)
    )
