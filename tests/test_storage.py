"""Tests for table overwrites, appends, schema evolution, journal writes, and scratch storage."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from blotter.layers import trades
from blotter.layers.live import LiveLayers
from blotter.operators.totals import SIGN_COLUMN, IncrementalTotals, as_insertions
from blotter.session import run_concurrently
from blotter.sources.archive import TradeArchive
from blotter.sources.entries import EntryStore
from blotter.sources.files import resolve_hadoop_path
from blotter.sources.journal import JournalTable
from blotter.sources.loads import LoadPartitionedTable
from blotter.sources.scratch import ScratchFolder, materialize, temporary_steps
from blotter.sources.tables import IncompleteTableError, Warehouse
from tests.builders import list_data_files, frame, make_trade
from tests.comparing import assert_same_rows, collect_tuples, values
from tests.sessions import create_session_with_settings

ENTRIES_SCHEMA = "key string, revision int"


def inject_failure(df):
    """Return the DataFrame with a filter that fails the Spark job when evaluated."""
    return df.repartition(1).where(F.assert_true(F.spark_partition_id() < 0).isNull())


def make_refined_trades(spark, *rows):
    return trades.refine(frame(spark, "trade_events", rows)).select(
        *trades.CORE_COLUMNS
    )


def test_write_overwrites_table_and_read_rejects_partial_write(spark, warehouse):
    warehouse.write("numbers", spark.range(5))
    assert warehouse.write("numbers", spark.range(3)).count() == 3
    with pytest.raises(PySparkException):
        warehouse.write("numbers", inject_failure(spark.range(9)))
    with pytest.raises(IncompleteTableError):
        warehouse.read("numbers")


def test_reloaded_batch_overwrites_only_its_own_partition(spark, tmp_path):
    make_df = partial(frame, spark, "note string, batch_id bigint")
    table = LoadPartitionedTable(spark, str(tmp_path))
    table.append(make_df([("a", 1), ("b", 2), ("b", 2)]))
    unaffected_files = list_data_files(tmp_path / table.folder_of(2))
    with pytest.raises(PySparkException):
        table.append(inject_failure(make_df([("lost", 2)])))
    table.append(make_df([("again", 1), (None, 3)]))
    assert_same_rows(table.read(), [("again", 1), ("b", 2), ("b", 2), (None, 3)])
    assert unaffected_files < list_data_files(tmp_path)


def test_add_column_is_idempotent_and_does_not_rewrite_files(spark, tmp_path):
    old_df = make_refined_trades(spark, make_trade(1))
    new_df = make_refined_trades(spark, make_trade(2)).withColumn("algo", F.lit("SLOW"))
    archive = TradeArchive(spark, str(tmp_path)).create(old_df.schema)
    archive.append(old_df, "old")
    old_files = list_data_files(tmp_path)
    for _ in range(2):
        archive.add_column("algo", StringType())
    archive.append(new_df, "new")
    assert_same_rows(
        archive.read().select("trade_id", "algo"), [("T1", None), ("T2", "SLOW")]
    )
    assert old_files < list_data_files(tmp_path)
    with pytest.raises(ValueError, match="algo is string"):
        archive.add_column("algo", IntegerType())


def test_filtered_read_prunes_partitions_in_both_layouts(spark, tmp_path):
    def make_batch(start_seq: int):
        other_trades = make_trade(start_seq + 1, symbol=""), make_trade(
            start_seq + 2, symbol=None, trade_ts="2026-02-01"
        )
        return make_refined_trades(
            spark, make_trade(start_seq, symbol=None), *other_trades
        )

    archive = TradeArchive(spark, str(tmp_path)).create(make_batch(1).schema)
    archive.append(make_batch(1), "first")
    old_files = list_data_files(tmp_path)
    archive.add_month_level()
    archive.append(make_batch(4), "second")
    assert old_files < list_data_files(tmp_path)
    assert all(
        "trade_month=" in str(path) for path in list_data_files(tmp_path) - old_files
    )

    # Corrupt the files in all other partitions so the read fails unless they are pruned.
    for path in list_data_files(tmp_path):
        if "trade_day=2026-01-05/symbol_key=no_symbol" not in path.as_posix():
            path.write_text("not Parquet")
    result_df = archive.read(days=(date(2026, 1, 1), date(2026, 1, 31)), symbols=[None])
    assert sorted(values(result_df, "trade_id")) == ["T1", "T4"]


def test_archive_partition_discovery_runs_in_one_job(spark, tmp_path):
    session = create_session_with_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "2"}
    )
    days = ["2026-01-05", "2026-01-06", "2026-02-05", "2026-02-06"]
    trades_df = make_refined_trades(
        session,
        *(make_trade(n, trade_ts=days[n % 4], symbol=f"S{n}") for n in range(12)),
    )
    archive = TradeArchive(session, str(tmp_path)).create(trades_df.schema)
    archive.add_month_level()
    archive.append(trades_df, "first")

    def read_in_job_group():
        spark.sparkContext.setJobGroup(tmp_path.name, "listing")
        return archive.read()

    (result_df,) = run_concurrently(session, read_in_job_group)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(tmp_path.name)) == 1
    assert result_df.count() == 12


def test_only_large_partitions_are_split_into_multiple_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("blotter.sources.archive._PIECE_ROWS", 10)
    trades_df = make_refined_trades(
        spark, *(make_trade(n, symbol="OAK" if n < 80 else "ELM") for n in range(90))
    )
    archive = TradeArchive(spark, str(tmp_path)).create(trades_df.schema)
    archive.overwrite(trades_df)
    partition_dirs = [path.parent.name for path in list_data_files(tmp_path)]
    assert (
        partition_dirs.count("symbol_key=ELM")
        == 1
        < partition_dirs.count("symbol_key=OAK")
    )
    assert_same_rows(archive.read().select(*trades_df.columns), trades_df)


def test_archive_overwrite_clears_previous_partition_layout(strained, tmp_path):
    initial_df = make_refined_trades(strained, make_trade(1))
    archive = TradeArchive(strained, str(tmp_path)).create(initial_df.schema)
    archive.overwrite(initial_df)
    archive.add_month_level()
    archive.overwrite(make_refined_trades(strained, make_trade(2, trade_ts=None)))
    assert values(archive.read(), "trade_id") == ["T2"]


def test_archive_writes_are_recoverable_and_idempotent(spark, tmp_path):
    first_df = make_refined_trades(spark, make_trade(1))
    second_df = make_refined_trades(spark, make_trade(2))
    archive = TradeArchive(spark, str(tmp_path)).create(first_df.schema)
    archive.append(first_df, "first")
    archive.append(second_df, "second")
    # Simulate the second append crashing after writing its files but before committing.
    next(tmp_path.rglob("*=second/_SUCCESS")).unlink()
    assert values(archive.read(), "trade_id") == ["T1"]
    archive.add_month_level()
    archive.append(first_df, "first")
    archive.append(second_df, "second")
    assert sorted(values(archive.read(), "trade_id")) == ["T1", "T2"]

    with pytest.raises(PySparkException):
        archive.overwrite(inject_failure(second_df))
    with pytest.raises(IncompleteTableError):
        archive.read()
    archive.overwrite(second_df)
    assert values(archive.read(), "trade_id") == ["T2"]


def test_small_key_lookup_reads_full_rows_only_from_matching_files(strained, tmp_path):
    journal = JournalTable(EntryStore(strained, str(tmp_path / "a b")), ["id"])
    journal.post(
        as_insertions(
            strained.range(800, numPartitions=8).withColumn("wide", F.lit("x"))
        )
    )
    matched_df = journal.read(matching=strained.range(250, 253))
    assert len(matched_df.inputFiles()) == 1 and len(journal.read().inputFiles()) == 8
    assert_same_rows(matched_df, [(250, "x"), (251, "x"), (252, "x")])
    assert journal.read(matching=strained.range(-3, 0)).count() == 0


def test_multi_megabyte_table_is_prefiltered_by_default(spark, tmp_path):
    journal = JournalTable(EntryStore(spark, str(tmp_path)), ["id"])
    df = spark.range(100_000).withColumn(
        "wide", F.sha2(F.col("id").cast("string"), 256)
    )
    journal.post(as_insertions(df))
    keys_df = spark.range(5).select(F.col("id").cast("int"))
    assert 5 <= journal.screened(df, keys_df).count() < 1000
    assert_same_rows(journal.read(matching=keys_df), df.where("id < 5"))


def test_upsert_writes_non_conflicting_rows_without_shuffle(spark, tmp_path):
    journal = JournalTable(EntryStore(spark, str(tmp_path)), ["id"])
    for start_id in (0, 2000):
        batch_df = spark.range(start_id, start_id + 2000, numPartitions=4)
        journal.upsert(batch_df.withColumn("part", F.expr("id div 500")), ["part"])
    files_df = (
        spark.read.parquet(f"{tmp_path}/entry-*")
        .select(F.input_file_name(), "part")
        .distinct()
    )
    assert len({file for file, _ in collect_tuples(files_df)}) == files_df.count() == 8
    assert sorted(values(journal.read(), "id")) == list(range(4000))


def test_journal_reads_current_rows_with_previous_values(spark, tmp_path):
    journal = JournalTable(EntryStore(spark, str(tmp_path)), ["key"])
    batches = [
        [("kept", 5), (None, 1)],
        [("kept", 4), (None, 2), ("twice", 1)],
        [(None, 3), ("twice", 2), ("new", 1), ("new", 1)],
    ]
    for rows in batches:
        journal.upsert(frame(spark, ENTRIES_SCHEMA, rows), [F.desc("revision")])
    expected = [("kept", 5, 5), (None, 3, 1), ("twice", 2, None), ("new", 1, None)]
    assert_same_rows(journal.read_beside((1,), "revision", "before"), expected)


def test_accumulate_evaluates_input_rows_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("date")
    def to_date_and_count(row_id):
        read_count.add(1)
        return date(2026, 1, 1 + row_id % 2)

    journal = JournalTable(
        EntryStore(spark, str(tmp_path)), ["day"], dated_by=F.col("day")
    )
    totals = IncrementalTotals(["day"], {})
    delta_df = totals.of(spark.range(10).select(to_date_and_count("id").alias("day")))
    for position in (1, 2):
        journal.accumulate(totals, delta_df, (position,))
    assert read_count.value == 20
    assert_same_rows(journal.read(), [(date(2026, 1, 1), 10), (date(2026, 1, 2), 10)])


def test_daily_refresh_reads_only_affected_date_partitions(spark, warehouse):
    layers = LiveLayers(warehouse)
    other_trades = [make_trade(2, trade_ts="2026-02-01"), make_trade(3, trade_ts=None)]
    layers.merge_trades(frame(spark, "trade_events", [make_trade(1), *other_trades]))
    layers.refresh_daily()
    first_entry_dir = Path(layers.daily.entries.path, "entry-000001")
    (unaffected_file,) = list_data_files(first_entry_dir / "filed_under=2026-02-01")
    original_bytes = unaffected_file.read_bytes()

    # Temporarily corrupt this partition's file so the refresh fails if it reads the file.
    unaffected_file.write_text("not Parquet")
    layers.merge_trades(
        frame(spark, "trade_events", [make_trade(4), make_trade(5, trade_ts=None)])
    )
    layers.refresh_daily()
    unaffected_file.write_bytes(original_bytes)
    counts = dict(collect_tuples(layers.daily_summary(), ["trade_date", "trade_count"]))
    assert counts == {date(2026, 1, 5): 2, date(2026, 2, 1): 1, None: 2}


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_journal_keeps_latest_revision_across_compactions(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    journal = JournalTable(EntryStore(spark, str(tmp_path)), ["key"], balance_after=2)
    batches = [
        [("a", 5), (None, 1)],
        [("a", 4), (None, 2), ("", 1)],
        [("a", 6), (None, 2)],
    ]
    for rows in batches:
        journal.upsert(frame(spark, ENTRIES_SCHEMA, rows), [F.desc("revision")])

    reopened_journal = JournalTable(EntryStore(spark, str(tmp_path)), ["key"])
    assert_same_rows(reopened_journal.read(), [("a", 6), (None, 2), ("", 1)])
    assert_same_rows(reopened_journal.read(at=(1,)), batches[0])
    changes_df = reopened_journal.changes((2,), (3,)).select(
        "key", "revision", SIGN_COLUMN
    )
    assert_same_rows(changes_df, [("a", 5, -1), ("a", 6, 1)])


def test_large_journal_is_not_compacted_for_small_changes(spark, tmp_path):
    journal = JournalTable(EntryStore(spark, str(tmp_path)), ["id"], balance_after=2)
    journal.insert_new(spark.range(100_000))
    journal.insert_new(spark.range(-5, 0))
    assert not list(tmp_path.glob("balance-*"))
    journal.insert_new(spark.range(130_000))
    assert all("balance-" in path for path in journal.read().inputFiles())
    assert journal.read().count() == 130_005


def test_upsert_adds_new_columns_to_journal_schema(spark, tmp_path):
    journal = JournalTable(EntryStore(spark, str(tmp_path)), ["key"])
    latest_first = [F.desc("revision")]
    journal.upsert(frame(spark, ENTRIES_SCHEMA, [("a", 1)]), latest_first)
    journal.upsert(
        frame(spark, f"{ENTRIES_SCHEMA}, note string", [("b", 1, "new")]), latest_first
    )
    journal.upsert(
        frame(spark, ENTRIES_SCHEMA, [("c", revision) for revision in range(5)]),
        latest_first,
    )
    assert_same_rows(journal.read(), [("a", 1, None), ("b", 1, "new"), ("c", 4, None)])


def test_failed_write_leaves_journal_unchanged(spark, tmp_path):
    journal = JournalTable(EntryStore(spark, str(tmp_path)), ["key"])
    with pytest.raises(IncompleteTableError):
        journal.read()
    journal.insert_new(frame(spark, ENTRIES_SCHEMA, [("a", 1), ("a", 1)]))
    incoming_df = frame(spark, ENTRIES_SCHEMA, [("a", 1), ("a", None)])
    with pytest.raises(PySparkException):
        journal.replace(incoming_df.select("key"), inject_failure(incoming_df))
    assert_same_rows(journal.read(), [("a", 1)])
    for _ in range(2):
        journal.insert_new(incoming_df)
    assert_same_rows(journal.read(), incoming_df)


def test_materialize_uses_checkpoint_dir_and_temporary_steps_are_cleaned_up(spark):
    def get_data_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    retained_dir = get_data_dir(materialize(spark.range(3)))
    with temporary_steps():
        (temp_dir,) = map(
            get_data_dir, run_concurrently(spark, partial(materialize, spark.range(3)))
        )
        assert temp_dir.exists()
    assert retained_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert retained_dir.exists() and not temp_dir.exists()


def test_only_library_managed_output_dirs_are_deleted_on_exit(spark, tmp_path):
    def was_marked_for_deletion(directory: str) -> bool:
        file_system, hadoop_path = resolve_hadoop_path(spark, directory)
        return file_system.cancelDeleteOnExit(hadoop_path)

    assert was_marked_for_deletion(Warehouse(spark).folder)
    assert not was_marked_for_deletion(Warehouse(spark, str(tmp_path)).folder)


@pytest.mark.parametrize("inner", ["", "..", "/elsewhere", "rows/../.."])
def test_remove_rejects_paths_outside_scratch_folder(spark, inner):
    with pytest.raises(ValueError, match="inside"):
        ScratchFolder(spark, "test").remove(inner)
