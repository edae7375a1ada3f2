"""Streams that incrementally update the refined and curated layers to match a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.layers.live import LiveLayers
from blotter.sources.tables import GOLD_ACCOUNT_POSITIONS, GOLD_DAILY_SUMMARY, Warehouse
from blotter.streaming.job import UpsertStream


class LayerStream(UpsertStream):
    """Streams into `LiveLayers`. Only one is allowed per warehouse because they share tables."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        warehouse.claim(f"the {self.name} stream")
        self.layers = LiveLayers(warehouse)


class RefinedTradeStream(LayerStream):
    """Upserts raw trades into the refined table."""

    name = "refined_trades"

    def apply(self, raw_df: DataFrame) -> None:
        self.layers.merge_trades(raw_df)

    def result(self) -> DataFrame:
        return self.layers.trades.read()


class AccountHistoryStream(LayerStream):
    """Merges account events into the SCD Type 2 history."""

    name = "account_history"
    inputs = ("account_events",)

    def apply(self, raw_df: DataFrame) -> None:
        self.layers.merge_account_events(raw_df)

    def result(self) -> DataFrame:
        return self.layers.history.read()


class DailySummaryStream(LayerStream):
    """Maintains the daily summary, retracting rows superseded by corrections or cancellations."""

    name = "daily_summary"
    published_as = GOLD_DAILY_SUMMARY

    def apply(self, raw_df: DataFrame) -> None:
        self.layers.merge_trades(raw_df)
        self.layers.refresh_daily()

    def result(self) -> DataFrame:
        return self.layers.daily_summary()


class PositionStream(LayerStream):
    """Maintains the position summary from the trade and account feeds, even if either one lags."""

    name = "account_positions"
    inputs = ("trade_events", "account_events")
    published_as = GOLD_ACCOUNT_POSITIONS

    def apply(self, raw_trades_df: DataFrame, raw_events_df: DataFrame) -> None:
        self.layers.merge(raw_trades_df, raw_events_df)
        self.layers.refresh_positions()

    def result(self) -> DataFrame:
        return self.layers.position_summary()


def stream_refine_trades(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream each trade's latest version into the refined table, regardless of arrival order."""
    return RefinedTradeStream(Warehouse(spark, warehouse_dir)).replay(data_dir)


def stream_account_scd2(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream account events into the SCD2 history. Late events may split or remove versions."""
    return AccountHistoryStream(Warehouse(spark, warehouse_dir)).replay(data_dir)


def stream_daily_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream raw trades into the curated daily summary table."""
    return DailySummaryStream(Warehouse(spark, warehouse_dir)).replay(data_dir)


def stream_account_positions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream both feeds into positions, reassigning trades when account events arrive late."""
    return PositionStream(Warehouse(spark, warehouse_dir)).replay(data_dir)
