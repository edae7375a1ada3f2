"""Streaming data quality metrics for the trade feed, by ingestion date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.decimals import total
from blotter.functions.times import utc_date
from blotter.layers import trades
from blotter.operators.checks import WARN, status_from_condition
from blotter.sources.entries import Position
from blotter.sources.tables import Warehouse
from blotter.streaming.job import StatefulStream


def compute_daily_quality_metrics(raw_df: DataFrame) -> DataFrame:
    """Count bad records and run null and balance checks on all rows, per UTC ingestion date."""
    null_currency_count = F.count_if(F.isnull("currency"))
    net_notional = total("signed_notional")
    return (
        trades.parse_trade_messages(raw_df)
        .groupBy(utc_date(F.col("ingestion_ts")).alias("ingestion_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~trades.is_valid()).alias("invalid_count"),
            F.count_if(F.isnull("trade_ts")).alias("undated_count"),
            null_currency_count.alias("null_currency_count"),
            status_from_condition(null_currency_count == 0).alias("null_status"),
            net_notional.alias("net_signed_notional"),
            status_from_condition(net_notional == 0, otherwise=WARN).alias(
                "balance_status"
            ),
        )
    )


class QualityMonitorStream(StatefulStream):
    """Keeps one state row per ingestion date and upserts the dates each micro-batch updates."""

    name = "quality_monitor"
    table_name = "monitor/quality"
    table_keys = ("ingestion_date",)
    # Each shuffle partition commits its own state store, so use only a few for this small state.
    settings = {"spark.sql.shuffle.partitions": "4"}

    def track(self, raw_df: DataFrame) -> DataFrame:
        return compute_daily_quality_metrics(raw_df)

    def publish(self, updates_df: DataFrame, position: Position) -> None:
        self.table.replace(updates_df.select(*self.table_keys), updates_df, position)

    def result(self) -> DataFrame:
        return self.table.read()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream raw trades into the daily quality report. Failed checks do not stop the stream."""
    return QualityMonitorStream(Warehouse(spark, warehouse_dir)).replay(data_dir)
