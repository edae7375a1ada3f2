"""Detect bursts of rapid trading by one account, such as those from a runaway algorithm."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.times import floor_timestamp, micros_between, to_micros, utc_date
from blotter.layers import trades
from blotter.operators.joins import lookup
from blotter.sources.journal import JournalTable, entries_of
from blotter.sources.scratch import materialize
from blotter.sources.tables import Warehouse
from blotter.streaming.job import UpsertStream

MAX_GAP = timedelta(minutes=5)
MIN_TICKS = 5

_GAP_MICROS = to_micros(MAX_GAP)
_TICK_COLUMNS = ("account_id", "trade_id", "trade_ts")
_SESSION_KEYS = ("account_id", "first_ts")


def build_partial_sessions(ticks: DataFrame) -> DataFrame:
    """Pre-aggregate ticks into `MAX_GAP`-wide time buckets, whose ticks always share a session.

    This yields at most one row per account and bucket, regardless of trade volume.
    """
    time_bucket = floor_timestamp(
        F.col("trade_ts"), int(MAX_GAP.total_seconds())
    ).alias("_period")
    sessions = ticks.groupBy("account_id", time_bucket).agg(
        F.min("trade_ts").alias("first_ts"),
        F.max("trade_ts").alias("last_ts"),
        F.count("*").alias("tick_count"),
    )
    return sessions.drop("_period")


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each account's sessions that overlap or are at most `MAX_GAP` apart."""
    # An account has at most one new and one stored session per bucket, which bounds this window.
    account_window = Window.partitionBy("account_id").orderBy("first_ts", "last_ts")
    previous_end = F.max("last_ts").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "_after_gap", micros_between(previous_end, "first_ts") > _GAP_MICROS
        )
        .withColumn("_run", F.count_if("_after_gap").over(account_window))
        .groupBy("account_id", "_run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("tick_count").alias("tick_count"),
        )
        .drop("_run")
    )


class BurstStream(UpsertStream):
    """Stores every session, since a late trade can turn a short one into a burst or merge two.

    A tick is a distinct (account, trade ID, timestamp) from the valid messages. A session window
    would need a watermark, which drops late trades. Ticks and sessions are instead stored in
    date-partitioned Parquet, and each micro-batch reads only the partitions it affects.
    """

    name = "trading_bursts"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        trade_date, start_date, end_date = (
            utc_date(F.col(name)) for name in ("trade_ts", "first_ts", "last_ts")
        )
        self.ticks = JournalTable(
            entries_of(warehouse, "monitor/ticks"), _TICK_COLUMNS, trade_date
        )
        # The few sessions that span midnight go in the null partition, which every batch reads.
        session_date = F.when(start_date == end_date, start_date)
        self.table = JournalTable(
            entries_of(warehouse, "monitor/runs"), _SESSION_KEYS, session_date
        )

    def apply(self, raw_df: DataFrame) -> None:
        self.ticks.insert_new(
            trades.filter_valid(
                trades.parse_trade_messages(raw_df), having=_TICK_COLUMNS
            ).select(*_TICK_COLUMNS)
        )
        processed_position = self.table.position()
        latest_position = self.ticks.position()
        ticks = self.ticks.changes(processed_position, latest_position)
        new_sessions = build_partial_sessions(ticks)
        adjacent_sessions = (
            materialize(self._runs_near(ticks))
            if processed_position
            else new_sessions.where(F.lit(False))
        )
        self.table.replace(
            adjacent_sessions,
            merge_sessions(new_sessions.unionByName(adjacent_sessions)),
            latest_position,
        )

    def result(self) -> DataFrame:
        return self.table.read().where(F.col("tick_count") >= MIN_TICKS)

    def _runs_near(self, ticks: DataFrame) -> DataFrame:
        """Return stored sessions within `MAX_GAP` of the time range of each account's new ticks."""
        time_ranges = ticks.groupBy("account_id").agg(
            F.min("trade_ts").alias("_from"), F.max("trade_ts").alias("_to")
        )
        gap_micros = F.greatest(
            micros_between("last_ts", "_from"), micros_between("_to", "first_ts")
        )
        boundary_dates = (
            utc_date(F.col("trade_ts") + F.lit(offset))
            for offset in (-MAX_GAP, MAX_GAP)
        )
        stored_sessions = self.table.read(
            dates=ticks.select(F.explode(F.array(*boundary_dates, F.lit(None))))
        )
        return lookup(
            stored_sessions,
            time_ranges,
            ["account_id"],
            "left_semi",
            gap_micros <= _GAP_MICROS,
        )


def stream_trading_bursts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the raw trades and return each session with at least `MIN_TICKS` ticks."""
    return BurstStream(Warehouse(spark, warehouse_dir)).replay(data_dir)
