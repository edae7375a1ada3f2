"""Tests for file compaction, mirror table repair and schema evolution."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from blotter.layers import trades
from blotter.plans.evolution import schema_evolution_run
from blotter.plans.layout import compact_trade_files
from blotter.quality.repair import MIRROR_COPY, REPAIR_AUDIT, MirrorTable
from blotter.sources import daily_files, tables
from blotter.sources.daily_files import CompactionError, DailyFiles
from tests.builders import list_data_files, frame, make_trade, write_tables
from tests.comparing import assert_same_rows, collect_dicts, collect_tuples, values


def stop(*_):
    raise InterruptedError("stopped by the test")


def losing_a_row(path, rows, partition_by):
    tables.replace_folder(path, rows.offset(1), partition_by)


def test_compaction_is_atomic_and_rewrites_only_fragmented_partitions(
    spark, tmp_path, monkeypatch
):
    def make_batch(*rows: dict):
        return trades.refine(frame(spark, "trade_events", rows))

    table = DailyFiles(spark, str(tmp_path))
    undated_trades = [make_trade(seq, trade_ts=None, batch_id=seq) for seq in (4, 5)]
    table.append(
        make_batch(
            make_trade(1),
            make_trade(2, batch_id=2),
            make_trade(3, trade_ts="2026-02-01"),
            *undated_trades,
        )
    )
    original_rows = collect_tuples(table.read())

    with monkeypatch.context() as patch, pytest.raises(CompactionError):
        patch.setattr(daily_files, "replace_folder", losing_a_row)
        table.compact()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily_files, "write_text", stop)
        table.compact()
    assert_same_rows(table.read(), original_rows)
    assert table.unneeded_folders() == []

    assert table.compact() == 2
    assert table.compact() == 0
    assert_same_rows(table.read(), original_rows)
    assert values(table.files_by_day(), "files") == [1, 1, 1]
    assert not list(tmp_path.glob("merged/*/trade_day=2026-02-01"))

    with pytest.raises(ValueError, match="compacted"):
        table.append(make_batch(make_trade(6, batch_id=2)))
    table.append(make_batch(make_trade(6, batch_id=6)))
    assert table.compact() == 1
    assert table.read().count() == 6
    assert "merged/compaction=1/trade_day=2026-01-05" in table.unneeded_folders()


def test_compacted_file_count_is_bounded_by_target_size(spark, awkward_data):
    daily_stats = collect_dicts(
        compact_trade_files(spark, awkward_data, target_bytes=10_000)
    )
    assert any(day["files_after"] < day["files_before"] for day in daily_stats)
    for day in daily_stats:
        assert day["loads"] <= day["files_before"]
        target_file_count = -(-day["bytes_before"] // 10_000)
        assert 1 <= day["files_after"] <= min(day["files_before"], target_file_count)


def test_repair_rewrites_only_mismatched_batches_and_logs_once(
    spark, warehouse, monkeypatch
):
    duplicate = make_trade(2, batch_id=2)
    extra = make_trade(9, batch_id=9)
    source_df = frame(
        spark,
        "trade_events",
        [make_trade(1), duplicate, duplicate, make_trade(3, batch_id=3)],
    )
    mirror = MirrorTable(warehouse)
    mirror.store(frame(spark, "trade_mirror", [make_trade(1), duplicate, extra]))
    in_sync_files = list_data_files(warehouse.path(f"{MIRROR_COPY}/batch_id=1"))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(mirror.copy, "append_load", stop)
        mirror.repair(source_df)
    mirror.repair(source_df)
    files_after_repair = list_data_files(warehouse.path("mirror"))
    mirror.repair(source_df)

    assert (
        in_sync_files < files_after_repair == list_data_files(warehouse.path("mirror"))
    )
    assert_same_rows(mirror.copy.read(), source_df.select(*mirror.copy.read().columns))
    log_df = mirror.log.read().select("source_seq", "change", "occurrences")
    assert_same_rows(log_df, [(2, "ADDED", 1), (3, "ADDED", 1), (9, "REMOVED", 1)])
    assert values(warehouse.read(REPAIR_AUDIT), "status") == ["PASS", "PASS"]


def test_schema_evolution_adds_typed_columns_for_unknown_fields(
    spark, warehouse, tmp_path
):
    records = [
        {
            "trade_id": "T1",
            "fee": 1.25,
            "tier": 1,
            "Tier": True,
            "tags": ["a"],
            "notional": "own",
        },
        {
            "trade_id": "T1",
            "fee": 10**20,
            "tier": "gold",
            "never": None,
            "a.b `c`": {"x": [1]},
        },
        {"trade_id": "T2", "SIDE": {}},
    ]
    # A duplicate JSON key takes its last value. The final payload is deliberately truncated.
    payloads = [
        *map(json.dumps, records),
        '{"trade_id": "T3", "n": "x", "n": 2}',
        '{"lost": 1',
    ]
    lines = [
        ("a.json", line_number, payload)
        for line_number, payload in enumerate(payloads, start=1)
    ]
    data_dir = write_tables(tmp_path / "data", trade_lines=lines)

    actual = collect_tuples(schema_evolution_run(spark, data_dir, warehouse.folder))
    fields = {
        "fee": ("number", 2, 1),
        "tier": ("string", 2, 1),
        "Tier": ("boolean", 1, 0),
        "tags": ("array", 1, 0),
        "notional": ("string", 1, 0),
        "never": ("string", 0, 0),
        "a.b `c`": ("object", 1, 1),
        "SIDE": ("object", 1, 1),
        "n": ("number", 1, 1),
    }
    expected_bronze = [
        (tables.BRONZE_TRADES, name, dtype, n, 5)
        for name, (dtype, n, _) in fields.items()
    ]
    expected_silver = [
        (tables.SILVER_TRADES, name, dtype, n, 4)
        for name, (dtype, _, n) in fields.items()
    ]
    assert_same_rows(actual, expected_bronze + expected_silver)
    fees = values(warehouse.read(tables.BRONZE_TRADES).dropna(subset="fee"), "fee")
    assert sorted(fees) == [Decimal("1.25"), 10**20]
