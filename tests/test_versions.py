"""Tests for reading, restoring and expiring table versions."""

from __future__ import annotations

import pytest

from blotter.functions.times import utc
from blotter.operators import versions
from blotter.operators.versions import UnknownVersionError
from blotter.plans import time_travel
from blotter.sources.scratch import ScratchFolder
from blotter.sources.versioned import VersionedTable
from tests.builders import frame
from tests.comparing import assert_same_rows, collect_tuples, values

# Batch 3 has rows but was never committed.
OPERATIONS = {1: "append", 2: "append", 4: "append", 5: "overwrite", 6: "append"}
EXPECTED_VALUES_BY_VERSION = {1: [1], 2: [1, 2], 4: [1, 2, 4], 5: [5], 6: [5, 6]}


@pytest.fixture
def folder(spark):
    return ScratchFolder(spark, "test")


@pytest.fixture
def table(spark, folder):
    df = frame(
        spark,
        "n bigint, batch_id bigint",
        [(batch_id, batch_id) for batch_id in range(1, 7)],
    )
    log_rows = [
        (batch_id, utc(2026, 1, batch_id), operation)
        for batch_id, operation in OPERATIONS.items()
    ]
    return VersionedTable(spark, folder.path).adopt(
        df, frame(spark, "load_log", log_rows)
    )


def read_version_values(table: VersionedTable, version: int | None = None) -> list[int]:
    return sorted(values(table.read(version), "n"))


def test_version_contains_batches_committed_since_last_overwrite(table):
    assert {
        version: read_version_values(table, version)
        for version in EXPECTED_VALUES_BY_VERSION
    } == EXPECTED_VALUES_BY_VERSION
    with pytest.raises(UnknownVersionError):
        table.read(3)


def test_timestamp_lookup_is_inclusive_of_commit_time(table):
    assert table.log().at_time(utc(2026, 1, 4)) == 4
    assert table.log().at_time(utc(2026, 1, 3, 23, 59, 59)) == 2
    with pytest.raises(UnknownVersionError):
        table.log().at_time(utc(2025, 12, 31))


def test_restore_creates_new_version_and_preserves_history(spark, table):
    restored_version = table.restore(table.log().before_last_overwrite())
    appended_version = table.commit(frame(spark, "n bigint", [(80,)]))
    assert (
        read_version_values(table, restored_version),
        read_version_values(table),
    ) == ([1, 2, 4], [1, 2, 4, 80])
    assert read_version_values(table, 6) == EXPECTED_VALUES_BY_VERSION[6]
    history_df = table.log().history(table.loads.read())
    assert collect_tuples(
        history_df, ["snapshot_id", "parent_id", "operation", "total_rows"]
    )[:3] == [
        (appended_version, restored_version, "append", 4),
        (restored_version, 6, "restore", 3),
        (6, 5, "append", 2),
    ]


def test_chained_restores_are_resolved_through_commit_log(spark, table):
    table.restore(2)
    appended_version = table.commit(frame(spark, "n bigint", [(80,)]))
    table.restore(appended_version)
    table.retain(1)
    assert values(table.log().history(table.loads.read()), "total_rows")[:4] == [
        3,
        3,
        2,
        2,
    ]
    assert table.unneeded_folders() == [
        f"rows/batch_id={batch_id}" for batch_id in (3, 4, 5, 6)
    ]


def test_read_returns_same_rows_when_log_exceeds_broadcast_limit(table, monkeypatch):
    monkeypatch.setattr(versions, "_MAX_BROADCAST_LOADS", 0)
    assert read_version_values(table, 4) == EXPECTED_VALUES_BY_VERSION[4]


def test_rollback_accepts_table_path_and_target_version(spark, awkward_data, tmp_path):
    totals_df = time_travel.rollback_to_version(
        spark, awkward_data, str(tmp_path), target=3
    )
    table = VersionedTable(spark, str(tmp_path))
    assert set(values(totals_df, "restored_version")) == {3}
    assert_same_rows(table.read(), table.read(3))


def test_uncommitted_batch_is_never_visible(spark, table):
    table.loads.append(frame(spark, "n bigint, batch_id bigint", [(70, 7)]))
    assert read_version_values(table) == EXPECTED_VALUES_BY_VERSION[6]
    assert table.commit(frame(spark, "n bigint", [(80,)])) == 8
    assert read_version_values(table) == [5, 6, 80]


def test_expiry_frees_only_partitions_unreferenced_by_retained_versions(table, folder):
    table.restore(1)
    table.retain(2)
    unreferenced_dirs = table.unneeded_folders()
    assert unreferenced_dirs == [f"rows/batch_id={batch_id}" for batch_id in (2, 3, 4)]
    for relative_path in unreferenced_dirs:
        folder.remove(relative_path)
    assert (
        read_version_values(table, 6),
        read_version_values(table),
        table.unneeded_folders(),
    ) == (EXPECTED_VALUES_BY_VERSION[6], EXPECTED_VALUES_BY_VERSION[1], [])
    with pytest.raises(UnknownVersionError, match="expired"):
        table.read(5)


def test_time_travel_reads_filter_by_account_or_symbol(spark, awkward_data):
    snapshot_df = time_travel.read_as_of_version(spark, awkward_data, version=3)
    account_df = time_travel.read_as_of_version(
        spark, awkward_data, version=3, account_id="A0"
    )
    symbol_df = time_travel.read_as_of_timestamp(spark, awkward_data, symbol="ELM")
    assert 0 < account_df.count() < snapshot_df.count()
    assert_same_rows(account_df, snapshot_df.where("account_id = 'A0'"))
    assert_same_rows(symbol_df, snapshot_df.where("symbol = 'ELM'"))
