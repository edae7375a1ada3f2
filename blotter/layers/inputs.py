"""Inputs for reports and checks: layer tables computed on demand from a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.layers import accounts, curated, trades
from blotter.layers.stored import StoredLayers
from blotter.session import run_concurrently
from blotter.sources.feeds import read_input
from blotter.sources.scratch import materialize
from blotter.sources.tables import GOLD_ACCOUNT_POSITIONS, GOLD_DAILY_SUMMARY, Warehouse


def read_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trade table, with one row per message."""
    return read_input(spark, data_dir, "trade_events")


def read_raw_account_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw account table, with one row per full-state event."""
    return read_input(spark, data_dir, "account_events")


def read_typed_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all trade messages with typed columns, notional amounts and validation status."""
    return trades.parse_trade_messages(read_raw_trades(spark, data_dir))


def refined_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refined trades, deduplicated to the latest message per trade."""
    return trades.refine(read_raw_trades(spark, data_dir))


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of all accounts."""
    return accounts.build_history(read_raw_account_events(spark, data_dir))


def daily_summary(
    spark: SparkSession, data_dir: str, from_warehouse: str | None = None
) -> DataFrame:
    """Compute the curated daily summary, or read the committed table at `from_warehouse`."""
    if from_warehouse:
        return read_committed_table(spark, from_warehouse, GOLD_DAILY_SUMMARY)
    return curated.build_daily_summary(refined_trades(spark, data_dir))


def load_trades_and_history(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> list[DataFrame]:
    """Materialize the refined trades and the account history for an as-of join.

    Trades are projected to the columns required for positions, plus `extra_columns`.
    """
    columns = [*curated.POSITION_INPUTS, *extra_columns]
    return run_concurrently(
        spark,
        lambda: materialize(refined_trades(spark, data_dir).select(*columns)),
        lambda: materialize(account_history(spark, data_dir).drop("state_hash")),
    )


def position_summary(
    spark: SparkSession, data_dir: str, from_warehouse: str | None = None
) -> DataFrame:
    """Compute the curated position summary, or read the committed table at `from_warehouse`."""
    if from_warehouse:
        return read_committed_table(spark, from_warehouse, GOLD_ACCOUNT_POSITIONS)
    return curated.summarize_positions(*load_trades_and_history(spark, data_dir))


def read_committed_table(
    spark: SparkSession, warehouse_dir: str, table_name: str
) -> DataFrame:
    """A stored table of a warehouse. One whose last run did not finish is refused."""
    return StoredLayers(Warehouse(spark, warehouse_dir)).read_finished(table_name)
