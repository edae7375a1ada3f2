"""Warehouse lifecycle tests: full runs, incremental updates, load withdrawals and rollbacks."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from blotter import cli
from blotter.layers.live import LiveLayers
from blotter.layers.stored import DELIVERY_COLUMN, PUBLISHED_TABLES, StoredLayers
from blotter.layers.upkeep import IncrementalRun
from blotter.operators.versions import UnknownVersionError
from blotter.plans.incremental import withdraw_load
from blotter.plans.life_cycle import warehouse_history
from blotter.plans.medallion import FullRun, run_all_layers
from blotter.session import run_concurrently
from blotter.sources import tables
from blotter.sources.feeds import TRADE_FEED
from blotter.sources.landing import DELIVERY_BYTES_SETTING, restore_landing
from blotter.sources.tables import IncompleteTableError, Warehouse
from blotter.statements import build_statement
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    write_landing_file,
    make_account_event,
    frame,
    make_trade,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_tuples,
    values,
    mask_checksums,
)
from tests.sessions import create_session_with_settings

RUN_METADATA_COLUMNS = ("ingestion_ts", "audit_ts", DELIVERY_COLUMN)


def stop(*_):
    raise InterruptedError("stopped by the test")


def trade_ids(layers: StoredLayers, version: int | None = None) -> list[str]:
    return sorted(values(layers.read(tables.SILVER_TRADES, version), "trade_id"))


@pytest.fixture(scope="module")
def lived(spark, awkward_data, tmp_path_factory):
    """A warehouse after a full run, two updates and a rollback, plus two reference rebuilds."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("lived")))

    def rebuild_warehouse(file_cutoff: str) -> Warehouse:
        landing = restore_landing(
            spark, awkward_data, files=F.col("source_file") < file_cutoff
        )
        return run_all_layers(spark, landing, None)

    totals_df, v2_rebuild, v3_rebuild = run_concurrently(
        spark,
        partial(
            warehouse_history, spark, awkward_data, warehouse.folder, "20260402", "3"
        ),
        partial(rebuild_warehouse, "3"),
        partial(rebuild_warehouse, "z"),
    )
    return (
        StoredLayers(warehouse),
        totals_df,
        {2: v2_rebuild, 3: v3_rebuild, 4: v2_rebuild},
    )


@pytest.mark.parametrize("name", tables.LAYER_TABLES)
def test_each_version_matches_rebuild_from_source_files(lived, name):
    layers, _, rebuilds = lived
    for version, rebuild in rebuilds.items():
        expected_df = rebuild.read(name).drop(*RUN_METADATA_COLUMNS)
        actual_df = layers.read(name, version).select(*expected_df.columns)
        assert sorted(map(repr, collect_tuples(actual_df))) == sorted(
            map(repr, collect_tuples(expected_df))
        )


@pytest.mark.parametrize("name", PUBLISHED_TABLES)
def test_published_tables_are_readable_as_plain_parquet(spark, lived, name):
    layers, _, rebuilds = lived
    parquet_df = spark.read.parquet(layers.warehouse.path(name))
    assert parquet_df.dtypes == rebuilds[4].read(name).dtypes
    assert_same_rows(
        parquet_df.drop(*RUN_METADATA_COLUMNS),
        rebuilds[4].read(name).drop(*RUN_METADATA_COLUMNS),
    )


def test_version_history_and_time_travel_by_timestamp(lived):
    layers, totals_df, rebuilds = lived
    history_df = layers.log.history()
    assert collect_tuples(history_df, ["version", "parent_version", "operation"]) == [
        (4, 3, "rollback"),
        (3, 2, "update"),
        (2, 1, "update"),
        (1, None, "overwrite"),
    ]
    commit_times = values(history_df, "committed_at")[::-1]
    epsilon = timedelta(microseconds=1)
    assert commit_times == sorted(set(commit_times))
    row_counts = {
        (v, name): n
        for v, name, n in collect_tuples(
            totals_df, ["version", "table_name", "row_count"]
        )
    }
    bronze = tables.BRONZE_TRADES
    assert (
        len(row_counts) == 28
        and 0 < row_counts[1, bronze] < row_counts[2, bronze] < row_counts[3, bronze]
    )
    assert (
        layers.read(bronze, instant=commit_times[2]).count()
        == rebuilds[3].read(bronze).count()
    )
    assert (
        layers.read(bronze, instant=commit_times[1] - epsilon).count()
        == row_counts[1, bronze]
    )
    for invalid_kwargs in ({"version": 5}, {"instant": commit_times[0] - epsilon}):
        with pytest.raises(UnknownVersionError):
            layers.read(bronze, **invalid_kwargs)


def test_backlog_is_committed_as_multiple_versions(spark, tmp_path):
    session = create_session_with_settings(spark, {DELIVERY_BYTES_SETTING: "1"})
    run = IncrementalRun(Warehouse(session, str(tmp_path / "warehouse")))
    for name, quantity in [("a.json", 9), ("b.json", 1)]:
        write_landing_file(
            tmp_path, TRADE_FEED, name, [make_trade(1, quantity=quantity)]
        )
    run.update(str(tmp_path))
    assert run.stored.log.latest().version == 2
    assert values(run.stored.read(tables.SILVER_TRADES), "quantity") == [1]


def test_bad_full_run_can_be_rolled_back(spark, warehouse, tmp_path):
    good_dir = tmp_path / "good"
    bad_dir = tmp_path / "bad"
    layers = StoredLayers(warehouse)
    for seq, landing in enumerate([good_dir, bad_dir], start=1):
        write_landing_file(landing, TRADE_FEED, "a.json", [make_trade(seq)])
        (landing / "account_events").mkdir()
    run_all_layers(spark, str(good_dir), warehouse.folder)
    FullRun(str(bad_dir), warehouse).run(through=tables.SILVER_TRADES)
    assert trade_ids(layers) == ["T1"]
    with pytest.raises(IncompleteTableError, match="finish the full run"):
        IncrementalRun(warehouse)
    run_all_layers(spark, str(bad_dir), warehouse.folder)

    cli.main(["rollback", "1", "--warehouse", warehouse.folder])
    write_landing_file(good_dir, TRADE_FEED, "b.json", [make_trade(3)])
    IncrementalRun(warehouse).update(str(good_dir))
    assert [trade_ids(layers, version) for version in (1, 2, 3, 4)] == [
        ["T1"],
        ["T2"],
        ["T1"],
        ["T1", "T3"],
    ]
    assert sorted(values(warehouse.read(tables.BRONZE_TRADES), "trade_id")) == [
        "T1",
        "T3",
    ]


def test_load_withdrawal_matches_rebuild_without_load(strained, awkward_data, tmp_path):
    feeds = {
        name: generate_edge_case_tables()[name]
        for name in ("trade_events", "account_events")
    }
    filtered_feeds = {
        name: [row for row in rows if row["batch_id"] != 6]
        for name, rows in feeds.items()
    }
    reference_dir = write_tables(tmp_path / "without", **filtered_feeds)
    layers = StoredLayers(Warehouse(strained, str(tmp_path / "warehouse")))

    positions_df = withdraw_load(
        strained, awkward_data, layers.warehouse.folder, load=6
    )
    refined_df = layers.read(tables.SILVER_TRADES).drop(
        DELIVERY_COLUMN, "corrupt_record", "extra_fields"
    )
    audit_df = mask_checksums(layers.read(tables.AUDIT_RESULTS)).drop("audit_ts")
    results = {
        "account_position_summary": positions_df,
        "refined_trades": refined_df,
        "account_history": layers.read(tables.SILVER_ACCOUNT_HISTORY),
        "daily_trade_summary": layers.read(tables.GOLD_DAILY_SUMMARY),
        "standard_checks": audit_df,
    }
    for name, result_df in results.items():
        assert_matches_sql(result_df, reference_dir, build_statement(name))
    ingested_df = layers.delivered(tables.BRONZE_TRADES, layers.log.latest())
    assert (
        ingested_df.count()
        == len(feeds["trade_events"])
        > len(filtered_feeds["trade_events"])
    )


def test_load_withdrawal_is_atomic_and_idempotent(spark, warehouse, monkeypatch):
    trade_events = [
        make_trade(1),
        make_trade(2, trade_id="T1", quantity=7, batch_id=2),
        make_trade(3, batch_id=2),
    ]
    account_events = [
        make_account_event(1),
        make_account_event(2, "2026-01-02", status="REVIEW", batch_id=2),
    ]
    run = IncrementalRun(warehouse)
    run.seed(
        frame(spark, "trade_events", trade_events),
        frame(spark, "account_events", account_events),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LiveLayers, "refresh_positions", stop)
        run.withdraw(2)
    assert trade_ids(run.stored) == ["T1", "T3"]

    for batch_id in (2, 2, 77):
        run.withdraw(batch_id)
    positions_df = warehouse.read(tables.GOLD_ACCOUNT_POSITIONS)
    assert collect_tuples(positions_df) == [("A1", "C1", "NORTH", "ACTIVE", 1, 25, 25)]
    assert len(list(Path(warehouse.path("_versions/log")).glob("*.json"))) == 2
