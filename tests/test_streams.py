"""Tests that streams match a full rebuild regardless of batching, ordering, replays or crashes."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from blotter import cli
from blotter.catalog import STREAMS
from blotter.functions.times import utc
from blotter.sources.feeds import ACCOUNT_FEED, SCHEMAS, TRADE_FEED
from blotter.sources.journal import JournalTable
from blotter.sources.landing import DELIVERY_BYTES_SETTING
from blotter.sources.tables import Warehouse
from blotter.statements import build_statement
from blotter.streaming.bursts import BurstStream
from blotter.streaming.ingest import read_ingested
from blotter.streaming.job import StreamJob
from blotter.streaming.mirror import MirrorStream
from blotter.streaming.quality import QualityMonitorStream
from blotter.streaming.runner import await_queries
from blotter.streaming.volume import HourlyVolumeStream
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    write_landing_file,
    write_inbox_file,
    frame,
    make_trade,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_tuples, values
from tests.sessions import started_ahead, create_session_with_settings

# Maps each stream to its reference SQL statement and a getter for the last table a batch writes.
EXPECTED_OUTPUTS = {
    "refined_trades": ("refined_trades", lambda job: job.layers.trades),
    "account_history": ("account_history", lambda job: job.layers.history),
    "daily_summary": ("daily_trade_summary", lambda job: job.layers.daily),
    "account_positions": ("account_position_summary", lambda job: job.layers.positions),
    "hourly_volume": ("hourly_volume", lambda job: job.hours),
    "quality_monitor": ("arrival_quality", lambda job: job.table),
    "mirror_reconciliation": ("open_breaks", lambda job: job.table),
    "trading_bursts": ("trading_bursts", lambda job: job.table),
}


def feed(stream: StreamJob, inbox: Path, table: str, rows: list[dict]) -> list[tuple]:
    """Write rows to the inbox, run the stream until they are processed, and return its result."""
    write_inbox_file(inbox, table, rows)
    await_queries(stream.start(str(inbox)))
    return collect_tuples(stream.result())


def inject_journal_crash(journal: JournalTable, crash_after_commit: bool) -> None:
    original_post = journal.post

    def post_with_crash(*args) -> None:
        if crash_after_commit:
            original_post(*args)
        raise InterruptedError("stopped by the test")

    journal.post = post_with_crash


def run_roughly(name: str, spark, folder: Path) -> StreamJob:
    """Stream rows in three random batches, crashing once before and once after the last write."""
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    inbox = folder / "inbox"
    tables = generate_edge_case_tables()
    get_last_table = EXPECTED_OUTPUTS[name][1]
    for batch_index, crash_after_commit in enumerate([None, False, True]):
        for table in STREAMS[name].inputs:
            rows = Random(table).sample(tables[table], len(tables[table]))
            write_inbox_file(inbox, table, rows[batch_index::3])
        if crash_after_commit is not None:
            failing_stream = STREAMS[name](warehouse)
            inject_journal_crash(get_last_table(failing_stream), crash_after_commit)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                await_queries(failing_stream.start(str(inbox)))
        await_queries(STREAMS[name](warehouse).start(str(inbox)))
    return STREAMS[name](warehouse)


@pytest.fixture(scope="module")
def rough_runs(request, spark, tmp_path_factory):
    def make_task(name: str):
        return partial(run_roughly, name, spark, tmp_path_factory.mktemp(name))

    with started_ahead(request, make_task) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAMS)
def test_stream_tolerates_out_of_order_rows_and_crashes(
    rough_runs, request, awkward_data, name
):
    job = rough_runs[request.node.name].result()
    assert_matches_sql(
        job.result(), awkward_data, build_statement(EXPECTED_OUTPUTS[name][0])
    )


def test_ingest_loads_each_file_once_and_preserves_unknown_fields(warehouse, tmp_path):
    command = ["ingest", "--input", str(tmp_path), "--warehouse", warehouse.folder]
    # The second line is deliberately truncated.
    for name, line in [
        ("b.json", '{"trade_id": "T1", "tier": 2.50}'),
        ("a.json", '{"trade_'),
    ]:
        write_landing_file(tmp_path, TRADE_FEED, name, [line])
        cli.main(command)
    cli.main(command)
    assert read_ingested(warehouse, ACCOUNT_FEED).count() == 0
    ingested_df = read_ingested(warehouse, TRADE_FEED).orderBy("source_file")
    assert collect_tuples(
        ingested_df, ["trade_id", "extra_fields", "corrupt_record"]
    ) == [
        (None, None, '{"trade_'),
        ("T1", [("tier", "2.50")], None),
    ]


def test_stream_runs_from_cli(spark, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    write_inbox_file(
        inbox, "trade_events", [make_trade(1), make_trade(2, trade_id="T1")]
    )
    path_args = [
        "--inbox",
        str(inbox),
        "--warehouse",
        warehouse.folder,
        "--output",
        output_dir,
    ]
    cli.main(["stream", "refined_trades", *path_args])
    assert values(spark.read.parquet(output_dir), "source_seq") == [2]


def test_polling_stream_processes_files_as_they_arrive(warehouse, tmp_path):
    stream = QualityMonitorStream(warehouse)
    query = stream.start(str(tmp_path / "inbox"), interval="100 milliseconds")
    try:
        for seq in (1, 2):
            write_inbox_file(tmp_path / "inbox", "trade_events", [make_trade(seq)])
            query.processAllAvailable()
            assert values(stream.result(), "row_count") == [seq]
    finally:
        query.stop()


def test_backfill_is_idempotent(warehouse, small_data):
    first_result = collect_tuples(
        QualityMonitorStream(warehouse).replay(small_data, deliveries=2)
    )
    assert_same_rows(
        QualityMonitorStream(warehouse).replay(small_data, deliveries=2), first_result
    )


@pytest.fixture(scope="module")
def grown_backfills(request, spark, awkward_data, tmp_path_factory):
    # The initial tables omit the later batches, as well as some rows from the remaining ones.
    initial_tables = {
        name: [
            row for index, row in enumerate(rows) if row["batch_id"] < 6 and index % 5
        ]
        for name, rows in generate_edge_case_tables().items()
        if name in SCHEMAS
    }
    initial_data_dir = write_tables(
        tmp_path_factory.mktemp("earlier"), **initial_tables
    )

    def backfill_twice(name: str, warehouse: Warehouse):
        STREAMS[name](warehouse).replay(initial_data_dir, deliveries=1)
        return STREAMS[name](warehouse).replay(awkward_data, deliveries=1)

    def make_task(name: str):
        return partial(
            backfill_twice, name, Warehouse(spark, str(tmp_path_factory.mktemp(name)))
        )

    with started_ahead(request, make_task) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAMS)
def test_backfill_with_new_source_rows_matches_full_rebuild(
    grown_backfills, request, awkward_data, name
):
    result_df = grown_backfills[request.node.name].result()
    assert_matches_sql(
        result_df, awkward_data, build_statement(EXPECTED_OUTPUTS[name][0])
    )


def test_backlog_is_processed_in_size_limited_micro_batches(spark, tmp_path):
    session = create_session_with_settings(spark, {DELIVERY_BYTES_SETTING: "1"})
    stream = STREAMS["refined_trades"](Warehouse(session, str(tmp_path / "warehouse")))
    for seq in (1, 2, 3):
        write_inbox_file(tmp_path / "inbox", "trade_events", [make_trade(seq)])
    assert stream.catch_up(str(tmp_path / "inbox")).count() == 3
    assert stream.layers.trades.position() == (3,)


def test_late_trade_merges_two_sessions_into_burst(warehouse, tmp_path):
    def send_trades(*minutes: int) -> list[tuple]:
        rows = [
            make_trade(minute, trade_ts=f"2026-01-05T10:{minute:02d}:00Z")
            for minute in minutes
        ]
        return feed(BurstStream(warehouse), tmp_path, "trade_events", rows)

    assert send_trades(0, 1, 11, 12, 18) == []
    assert send_trades(6, 1) == [
        ("A1", utc(2026, 1, 5, 10), utc(2026, 1, 5, 10, 12), 5)
    ]


def test_reconciliation_break_closes_on_match_and_reopens_on_mismatch(
    warehouse, tmp_path
):
    send_rows = partial(feed, MirrorStream(warehouse), tmp_path)
    assert send_rows("trade_events", [make_trade(1)]) == [(1, "MISSING_IN_MIRROR", 1)]
    assert send_rows("trade_mirror", [make_trade(1), make_trade(1)]) == []
    assert send_rows("trade_mirror", [make_trade(1, batch_id=0)]) == [
        (1, "VALUE_MISMATCH", 1)
    ]


@pytest.mark.parametrize("kind", [BurstStream, MirrorStream])
def test_history_is_not_kept_in_state_store(warehouse, tmp_path, kind):
    stream = kind(warehouse)
    feed(stream, tmp_path, "trade_events", [make_trade(1)])
    assert Path(stream.checkpoint, "offsets").exists()
    assert not Path(stream.checkpoint, "state").exists()


def test_invalid_event_times_are_quarantined_without_making_other_rows_late(
    spark, warehouse
):
    stream = HourlyVolumeStream(warehouse)
    stream.apply(frame(spark, "trade_events", [make_trade(1, trade_ts="2062-01-01")]))
    cutoff_ts = "2026-01-03T23:00:00Z"
    late_ts = "2026-01-03T22:59:59Z"
    rows = [
        make_trade(2, trade_ts=cutoff_ts),
        make_trade(3, trade_ts=late_ts),
        make_trade(4, trade_ts=None),
    ]
    stream.apply(frame(spark, "trade_events", rows))
    assert collect_tuples(stream.result()) == [(utc(2026, 1, 3, 23), "OAK", 1, 10, 25)]
    assert sorted(values(stream.untimely.read(), "source_seq")) == [1, 3, 4]
