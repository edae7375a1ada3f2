"""Silver layer jobs, and views for inspecting individual transformation steps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.times import utc
from blotter.layers import accounts, inputs, trades
from blotter.operators.temporal import as_of, filter_state_changes
from blotter.sources.feeds import ACCOUNT_FEED, read_input
from blotter.sources.tables import SILVER_ACCOUNT_HISTORY, SILVER_TRADES, Warehouse


def refine_trades(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver trade table: one typed, priced and validated row per trade."""
    refined = inputs.refined_trades(spark, data_dir)
    return Warehouse(spark, warehouse_dir).write(SILVER_TRADES, refined)


def account_scd2(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 account dimension: one version per state change."""
    history = inputs.account_history(spark, data_dir)
    return Warehouse(spark, warehouse_dir).write(SILVER_ACCOUNT_HISTORY, history)


def state_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = utc(2026, 2, 15)
) -> DataFrame:
    """Return each account's state as of `instant`, accounting for late-arriving events."""
    return as_of(inputs.account_history(spark, data_dir), instant)


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current (open-ended) account versions."""
    return inputs.account_history(spark, data_dir).where("current_flag")


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each silver trade to its account's state at trade time."""
    refined, history = inputs.load_trades_and_history(spark, data_dir, ["symbol"])
    facts = refined.select(
        "trade_id",
        "account_id",
        "symbol",
        "trade_ts",
        "signed_notional",
        "validation_status",
    )
    return accounts.with_account_state(facts, history)


def type_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, price and validate every raw trade message; unparseable values become null."""
    return inputs.read_typed_trade_messages(spark, data_dir)


def notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's notional: its quantity times its rounded price."""
    messages = inputs.read_typed_trade_messages(spark, data_dir)
    return messages.select("source_seq", "quantity", "price", "notional")


def signed_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's signed notional; the sign is positive only if side is exactly BUY."""
    messages = inputs.read_typed_trade_messages(spark, data_dir)
    return messages.select("source_seq", "side", "notional", "signed_notional")


def validate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's validation status with the columns that determine it."""
    messages = inputs.read_typed_trade_messages(spark, data_dir)
    return messages.select(
        "source_seq", "trade_id", "side", "quantity", "price", "validation_status"
    )


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of the message retained for each trade after deduplication."""
    refined = inputs.refined_trades(spark, data_dir)
    return refined.select(
        "trade_id", "source_seq", "source_file", "ingestion_ts", "batch_id"
    )


def split_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid silver trades that feed the gold layer."""
    return trades.filter_valid(inputs.refined_trades(spark, data_dir))


def default_ingestion_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the second site's trade mirror, backfilling ingestion time and newer fields."""
    return trades.backfill_defaults(read_input(spark, data_dir, "trade_mirror"))


def type_account_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every raw account event to typed columns; unparseable values become null."""
    return accounts.cast_events(inputs.read_raw_account_events(spark, data_dir))


def state_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account event's tracked attributes and their hash."""
    events = type_account_events(spark, data_dir)
    return events.select(
        "event_seq", "account_id", *accounts.TRACKED_COLUMNS, accounts.hash_state()
    )


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account events that start a new version, with their sequence numbers."""
    timelines = accounts.build_event_timelines(
        inputs.read_raw_account_events(spark, data_dir)
    )
    changes = filter_state_changes(timelines, accounts.serialize_state())
    return changes.rows.select("event_seq", *ACCOUNT_FEED.fields)


def validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each account version."""
    return inputs.account_history(spark, data_dir).select(
        "account_id", "valid_from", "valid_to"
    )
