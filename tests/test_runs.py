"""Tests for full and incremental runs over JSON files, crash recovery, and the CLI."""

from __future__ import annotations

import gzip
import shutil
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from blotter import cli
from blotter.catalog import get_all_jobs
from blotter.functions.times import utc
from blotter.layers import curated
from blotter.layers.live import LiveLayers
from blotter.layers.stored import StoredLayers
from blotter.layers.upkeep import IncrementalRun
from blotter.plans import export, incremental, medallion
from blotter.reports.standard import REPORTS
from blotter.session import run_concurrently
from blotter.sources import tables
from blotter.sources.feeds import ACCOUNT_FEED, TRADE_FEED
from blotter.sources.tables import IncompleteTableError, Warehouse
from blotter.statements import build_statement
from tests.builders import (
    list_data_files,
    write_landing_file,
    make_account_event,
    frame,
    make_trade,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    run_reference_query,
    collect_tuples,
    values,
    mask_checksums,
)
from tests.plain_ingest import write_reference_load

EXPECTED_POSITIONS = [
    ("A1", "C1", "NORTH", "ACTIVE", 2, Decimal("-55.00"), Decimal("105.00")),
    ("A1", "C1", "NORTH", "REVIEW", 1, Decimal("50.00"), Decimal("50.00")),
    ("A2", None, None, None, 1, Decimal("25.00"), Decimal("25.00")),
]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*_):
    raise SimulatedCrash


def write_initial_landing_files(landing_dir: Path) -> str:
    def to_legacy_schema(row: dict) -> dict:
        return {name: row[name] for name in TRADE_FEED.fields[:7]}

    february_ts = "2026-02-02T10:00:00Z"
    legacy_rows = [make_trade(1), make_trade(2, side="SELL", quantity="4", price=20)]
    # The last line is deliberately truncated.
    new_rows = [
        make_trade(3, trade_ts=february_ts),
        make_trade(4, account_id="A2"),
        "",
        '{"trade_id": "T5", "acc',
    ]
    write_landing_file(
        landing_dir, TRADE_FEED, "01.json", map(to_legacy_schema, legacy_rows)
    )
    write_landing_file(landing_dir, TRADE_FEED, "02 new+100%.json", new_rows)
    write_landing_file(
        landing_dir,
        TRADE_FEED,
        "03.json",
        [make_trade(3, trade_ts=february_ts, quantity=20.9)],
    )
    write_landing_file(landing_dir, TRADE_FEED, "04.json.partial", [make_trade(9)])
    write_landing_file(
        landing_dir,
        ACCOUNT_FEED,
        "01.json",
        [make_account_event(1), make_account_event(2, february_ts, status="REVIEW")],
    )
    return str(landing_dir)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("finished")
    write_initial_landing_files(base_dir / "landing")
    landing_uri, warehouse_uri = (
        (base_dir / name).as_uri() for name in ("landing", "warehouse")
    )
    cli.main(["run", "--input", landing_uri, "--warehouse", warehouse_uri])
    return Warehouse(spark, warehouse_uri)


def test_full_run_writes_all_seven_tables(finished):
    assert_same_rows(finished.read(tables.GOLD_ACCOUNT_POSITIONS), EXPECTED_POSITIONS)
    control_totals = [
        (6, None),
        (2, None),
        (5, 20),
        (2, None),
        (4, 20),
        (3, 20),
        (5, None),
    ]
    expected = [
        (name, *totals) for name, totals in zip(tables.LAYER_TABLES, control_totals)
    ]
    assert_same_rows(medallion.compute_control_totals(finished.read), expected)


def test_failed_checks_are_recorded(finished):
    audit_results = {
        row["check_name"]: row
        for row in collect_dicts(finished.read(tables.AUDIT_RESULTS))
    }
    assert audit_results.pop("checksum_match")["status"] == "PASS"
    assert {
        name: (row["status"], row["metric_value"])
        for name, row in audit_results.items()
    } == {
        "row_count_match": ("FAIL", "6:5"),
        "primary_key_duplicates": ("PASS", "0"),
        "null_threshold": ("FAIL", "0.600000"),
        "balance_validation": ("WARN", "20.00"),
    }


def test_lineage_columns_record_source_file_and_run_timestamp(finished):
    (run_ts,) = set(collect_tuples(finished.read(tables.AUDIT_RESULTS), ["audit_ts"]))
    file_names = ("01.json", "02 new+100%.json", "03.json")
    for table in (tables.BRONZE_TRADES, tables.SILVER_TRADES):
        lineage = collect_tuples(
            finished.read(table), ["source_file", "source_name", "ingestion_ts"]
        )
        assert set(lineage) == {(name, "trade_events", *run_ts) for name in file_names}


def test_stream_rejects_warehouse_managed_by_full_runs(finished, tmp_path):
    path_args = ["--inbox", str(tmp_path), "--warehouse", finished.folder]
    with pytest.raises(ValueError, match="kept by full runs"):
        cli.main(["stream", "daily_summary", *path_args])


def test_reports_require_only_gold_and_audit_tables(
    spark, finished, warehouse, tmp_path
):
    source_dir = tmp_path / "bare"
    for layer in ("gold", "audit"):
        shutil.copytree(Path(urlparse(finished.folder).path, layer), source_dir / layer)
    original_paths = set(source_dir.rglob("*"))
    cli.main(["report", "--warehouse", str(source_dir), "--output", warehouse.folder])
    assert set(source_dir.rglob("*")) == original_paths

    assert collect_tuples(warehouse.read("buy_sell_imbalance")) == [
        ("OAK", 100, 80, 20)
    ]
    assert collect_tuples(warehouse.read("exposure_watchlist")) == [
        EXPECTED_POSITIONS[1]
    ]
    assert sorted(values(warehouse.read("daily_symbol_notional"), "trade_count")) == [
        1,
        1,
        2,
    ]
    assert sorted(values(warehouse.read("audit_exceptions"), "status")) == [
        "FAIL",
        "FAIL",
        "WARN",
    ]
    for name in REPORTS:
        report_df = get_all_jobs()[name](
            spark, "no data folder", from_warehouse=str(source_dir)
        )
        assert_same_rows(report_df, warehouse.read(name))


def test_runs_accept_custom_globs_and_retain_promoted_fields(warehouse, tmp_path):
    glob_args = ["--trades", f"{tmp_path}/t-*", "--accounts", f"{tmp_path}/a-*"]
    (tmp_path / "t-1.gz").write_bytes(
        gzip.compress(b'{"trade_id": "T1", "urgent": true}')
    )
    cli.main(
        [
            "run",
            *glob_args,
            "--warehouse",
            warehouse.folder,
            "--promote",
            "urgent boolean",
        ]
    )
    # Corrupt the ingested file so the update fails if it reads the file again.
    (tmp_path / "t-1.gz").write_text("not gzip")
    (tmp_path / "t-2.log").write_text('{"trade_id": "T2", "urgent": false}')
    cli.main(["update", *glob_args, "--warehouse", warehouse.folder])
    silver_df = StoredLayers(warehouse).read(tables.SILVER_TRADES)
    assert_same_rows(
        silver_df.select("trade_id", "urgent"), [("T1", True), ("T2", False)]
    )


def test_exports_match_target_schema_and_share_load_timestamp(finished, warehouse):
    for _ in range(2):
        cli.main(
            ["export", "--warehouse", finished.folder, "--output", warehouse.folder]
        )
    load_timestamps = set()
    for name, table in export.EXPORT_SOURCES.items():
        source_df = finished.read(table)
        exported_df = warehouse.read(name)
        assert exported_df.columns == [*map(str.upper, source_df.columns), "LOADED_AT"]
        assert not {"timestamp", "decimal(38,2)"} & set(
            dict(exported_df.dtypes).values()
        )
        assert exported_df.count() == source_df.count()
        load_timestamps.update(collect_tuples(exported_df, ["LOADED_AT"]))
    assert len(load_timestamps) == 1


def test_load_staged_matches_columns_by_name(spark, warehouse):
    warehouse.write(
        "one", frame(spark, "Trade_Count int, extra int, SYMBOL string", [(3, 0, "A")])
    )
    warehouse.write(
        "two", frame(spark, "symbol string, avg_price double", [("B", 1.23455)])
    )
    staged_paths = [warehouse.path("one"), warehouse.path("two")]
    loaded_df = export.load_staged(staged_paths, export.DAILY_EXPORT, warehouse)
    expected = [("A", 3, None), ("B", None, Decimal("1.2346"))]
    assert_same_rows(loaded_df.select("SYMBOL", "TRADE_COUNT", "AVG_PRICE"), expected)


@pytest.mark.parametrize(
    "view", ["ACCOUNT_POSITION_SUMMARY", "curated.account_position_summary"]
)
def test_sql_command_queries_warehouse_tables(spark, finished, tmp_path, view):
    query = f"SELECT account_id, SUM(trade_count) AS trades FROM {view} GROUP BY 1;"
    cli.main(
        [
            "sql",
            query,
            "--warehouse",
            finished.folder,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), [("A1", 3), ("A2", 1)])


def test_job_command_accepts_parameters(spark, small_data, tmp_path):
    output_dir = str(tmp_path / "out")
    job_param = "instant=2026-01-10"
    cli.main(
        [
            "job",
            "state_as_of",
            "--data",
            small_data,
            "--set",
            job_param,
            "--output",
            output_dir,
        ]
    )
    job = get_all_jobs()["state_as_of"]
    assert_same_rows(
        spark.read.parquet(output_dir), job(spark, small_data, utc(2026, 1, 10))
    )
    with pytest.raises(SystemExit, match="no parameter"):
        cli.parse_parameters(job, ["moment=2026-01-10"])


def test_list_command_prints_every_job_with_description(capsys):
    cli.main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == get_all_jobs().keys()


def test_restart_skips_completed_tables_and_rerun_overwrites_them(
    spark, warehouse, tmp_path, monkeypatch
):
    landing_dir = write_initial_landing_files(tmp_path / "landing")
    silver_dir = warehouse.path("silver")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(curated, "summarize_positions", stop)
        medallion.run_all_layers(spark, landing_dir, warehouse.folder)
    with pytest.raises(IncompleteTableError):
        warehouse.read(tables.GOLD_ACCOUNT_POSITIONS)
    for command in (["export", "--output", str(tmp_path / "out")], ["sql", "SELECT 1"]):
        with pytest.raises(IncompleteTableError, match="did not finish"):
            cli.main([*command, "--warehouse", warehouse.folder])
    original_files = list_data_files(silver_dir)

    medallion.run_all_layers(spark, landing_dir, warehouse.folder)
    assert list_data_files(silver_dir) == original_files
    assert_same_rows(warehouse.read(tables.GOLD_ACCOUNT_POSITIONS), EXPECTED_POSITIONS)

    medallion.run_all_layers(spark, landing_dir, warehouse.folder)
    assert not list_data_files(silver_dir) & original_files
    assert_same_rows(warehouse.read(tables.GOLD_ACCOUNT_POSITIONS), EXPECTED_POSITIONS)


def test_restart_rebuilds_when_input_files_change(spark, warehouse, tmp_path):
    landing_dir = write_initial_landing_files(tmp_path / "landing")
    medallion.FullRun(landing_dir, warehouse).run(through=tables.BRONZE_ACCOUNT_EVENTS)
    write_landing_file(Path(landing_dir), TRADE_FEED, "05.json", [make_trade(6)])
    medallion.FullRun(landing_dir, warehouse).run(through=tables.BRONZE_ACCOUNT_EVENTS)
    assert warehouse.read(tables.BRONZE_TRADES).count() == 7


def test_incremental_update_is_atomic_and_idempotent(warehouse, tmp_path, monkeypatch):
    landing_dir = write_initial_landing_files(tmp_path / "landing")
    cli.main(["update", "--input", landing_dir, "--warehouse", warehouse.folder])
    run = IncrementalRun(warehouse)
    assert_same_rows(run.stored.read(tables.GOLD_ACCOUNT_POSITIONS), EXPECTED_POSITIONS)

    # A later batch takes precedence even if its file name sorts first.
    write_landing_file(
        Path(landing_dir), TRADE_FEED, "00.json", [make_trade(3, quantity=0)]
    )
    write_landing_file(
        Path(landing_dir),
        ACCOUNT_FEED,
        "00.json",
        [make_account_event(3, account_id="A2")],
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(LiveLayers, "refresh_positions", stop)
        run.update(landing_dir)
    assert_same_rows(run.stored.read(tables.GOLD_ACCOUNT_POSITIONS), EXPECTED_POSITIONS)
    assert 0 not in values(run.stored.read(tables.SILVER_TRADES), "quantity")
    for _ in range(2):
        IncrementalRun(warehouse).update(landing_dir)

    expected = [EXPECTED_POSITIONS[0], ("A2", "C1", "NORTH", "ACTIVE", 1, 25, 25)]
    assert_same_rows(run.stored.read(tables.GOLD_ACCOUNT_POSITIONS), expected)
    assert [run.stored.read(name).count() for name in tables.LAYER_TABLES] == [
        7,
        3,
        5,
        3,
        3,
        2,
        5,
    ]
    audit_statuses = dict(
        collect_tuples(run.stored.read(tables.AUDIT_RESULTS), ["check_name", "status"])
    )
    assert (
        audit_statuses["checksum_match"]
        == audit_statuses["primary_key_duplicates"]
        == "PASS"
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_runs_over_archived_files_match_reference_load(request, spark, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    full_df, audit_df, restart_df, incremental_df = run_concurrently(
        spark,
        lambda: medallion.medallion_full_run(spark, data_dir),
        lambda: medallion.full_run_audit(spark, data_dir),
        lambda: medallion.medallion_restart(spark, data_dir),
        lambda: incremental.medallion_incremental_run(spark, data_dir),
    )
    files_only_dir = write_reference_load(
        data_dir, tmp_path / "files", keep_loaded=False
    )
    all_data_dir = write_reference_load(data_dir, tmp_path / "all", keep_loaded=True)
    assert_matches_sql(
        full_df, files_only_dir, build_statement("account_position_summary")
    )
    assert_matches_sql(
        incremental_df, all_data_dir, build_statement("account_position_summary")
    )
    audit_df = mask_checksums(audit_df)
    assert_matches_sql(
        audit_df, files_only_dir, build_statement("standard_checks"), ["audit_ts"]
    )

    row_counts = dict(collect_tuples(restart_df, ["table_name", "row_count"]))
    reference_queries = {
        tables.SILVER_TRADES: "refined_trades",
        tables.SILVER_ACCOUNT_HISTORY: "account_history",
        tables.GOLD_DAILY_SUMMARY: "daily_trade_summary",
        tables.GOLD_ACCOUNT_POSITIONS: "account_position_summary",
    }
    for table, query_name in reference_queries.items():
        assert row_counts[table] == len(run_reference_query(files_only_dir, query_name))
