"""Incremental jobs that update the stored layers at a cost proportional to the changed data."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.compare import first_matching_label
from blotter.functions.times import utc
from blotter.layers import curated, inputs
from blotter.layers.live import LiveLayers
from blotter.layers.raw import split_by_ingestion_time
from blotter.layers.upkeep import IncrementalRun
from blotter.operators.joins import lookup
from blotter.session import run_concurrently
from blotter.sources import tables
from blotter.sources.landing import restore_landing
from blotter.sources.tables import Warehouse

# The first journal entry is always the initial snapshot, regardless of later reruns.
_INITIAL_POSITION = (1,)
# Position, in batch_id order, of the load to withdraw when none is specified.
_DEFAULT_LOAD_ORDINAL = 48


def medallion_incremental_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Seed the layers from the raw tables, ingest the archived files, and return the positions."""
    warehouse = Warehouse(spark, warehouse_dir)
    run = IncrementalRun(warehouse)
    raw_tables = (
        inputs.read_raw_trades(spark, data_dir),
        inputs.read_raw_account_events(spark, data_dir),
    )
    _, input_dir = run_concurrently(
        spark, partial(run.seed, *raw_tables), partial(restore_landing, spark, data_dir)
    )
    run.update(input_dir)
    return warehouse.read(tables.GOLD_ACCOUNT_POSITIONS)


def withdraw_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: int | None = None,
) -> DataFrame:
    """Seed the layers from the raw tables, revert one bad load, and return the positions.

    Later loads are kept. Trade messages and account states that the load superseded are restored.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw_trades = inputs.read_raw_trades(spark, data_dir)
    run = IncrementalRun(warehouse)
    run.seed(raw_trades, inputs.read_raw_account_events(spark, data_dir))
    if load is None:
        batch_ids = raw_trades.select("batch_id").distinct().orderBy("batch_id")
        load = batch_ids.limit(_DEFAULT_LOAD_ORDINAL).agg(F.max("batch_id")).first()[0]
    if load is not None:
        run.withdraw(load)
    return warehouse.read(tables.GOLD_ACCOUNT_POSITIONS)


def silver_trades_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = utc(2026, 3, 1),
    delayed_until: datetime = utc(2026, 3, 16),
) -> DataFrame:
    """Write the trades ingested before `cutoff`, upsert the rest, and report each merge action.

    Loads between `cutoff` and `delayed_until` are merged last, to simulate out-of-order arrival.
    """
    layers = LiveLayers(Warehouse(spark, warehouse_dir))
    initial, remaining = split_by_ingestion_time(
        inputs.read_raw_trades(spark, data_dir), cutoff
    )
    delayed, later = split_by_ingestion_time(remaining, delayed_until)
    layers.merge_trades(initial)
    layers.merge_trades(later)
    layers.merge_trades(delayed)

    actions = {
        "INSERTED": F.isnull("_start_seq"),
        "UPDATED": F.col("_start_seq") != F.col("source_seq"),
    }
    joined = layers.trades.read_beside(_INITIAL_POSITION, "source_seq", "_start_seq")
    return joined.withColumn(
        "merge_action", first_matching_label(actions, "KEPT")
    ).drop("_start_seq")


def account_scd2_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = utc(2026, 3, 1),
) -> DataFrame:
    """Build account history from events ingested before `cutoff`, then merge new and late ones."""
    layers = LiveLayers(Warehouse(spark, warehouse_dir))
    for batch in split_by_ingestion_time(
        inputs.read_raw_account_events(spark, data_dir), cutoff
    ):
        layers.merge_account_events(batch)
    return layers.history.read()


def daily_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = utc(2026, 3, 1),
) -> DataFrame:
    """Build the daily summary from loads before `cutoff`, refresh it, and flag changed groups."""
    layers = LiveLayers(Warehouse(spark, warehouse_dir))
    # A previous run may have stopped after its first merge but before writing the initial summary.
    layers.refresh_daily()
    for batch in split_by_ingestion_time(
        inputs.read_raw_trades(spark, data_dir), cutoff
    ):
        layers.merge_trades(batch)
        layers.refresh_daily()

    before = layers.daily_summary(_INITIAL_POSITION)
    after = layers.daily_summary()
    measures = F.struct(
        *(name for name in after.columns if name not in curated.DAILY_KEYS)
    )
    baseline = before.select(*curated.DAILY_KEYS, measures.alias("_before"))
    joined = lookup(after, baseline, curated.DAILY_KEYS)
    return joined.withColumn("changed", ~measures.eqNullSafe(F.col("_before"))).drop(
        "_before"
    )
