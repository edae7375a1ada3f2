"""Provisional hourly trade volume, updated as trades arrive."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.decimals import TOTAL_TYPE, UNITS_TYPE
from blotter.functions.times import (
    SECONDS_PER_HOUR,
    floor_timestamp,
    micros_between,
    to_micros,
    utc_date,
)
from blotter.layers import trades
from blotter.operators.totals import ROW_COUNT_COLUMN, IncrementalTotals, nullable_sum
from blotter.session import run_concurrently
from blotter.sources.journal import JournalTable, entries_of
from blotter.sources.tables import Warehouse
from blotter.streaming.job import UpsertStream

MAX_DELAY = timedelta(hours=48)
MAX_CLOCK_SKEW = timedelta(hours=1)

_HOUR_KEYS = ("window_start", "symbol")
_ARRIVAL_ORDER_COLUMNS = ("ingestion_ts", "source_seq")


def is_timely() -> Column:
    """Return whether `trade_ts` is within the allowed delay and clock skew of `ingestion_ts`.

    Each row is compared with its own `ingestion_ts`. A watermark would track the maximum event
    time, so a single trade dated far in the future would make all subsequent rows late.
    """
    delay = micros_between("trade_ts", "ingestion_ts")
    return F.coalesce(
        delay.between(-to_micros(MAX_CLOCK_SKEW), to_micros(MAX_DELAY)), F.lit(False)
    )


class HourlyVolumeStream(UpsertStream):
    """Aggregates each trade's first valid, timely message. Untimely rows go to a separate table."""

    name = "hourly_volume"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.untimely = JournalTable(
            entries_of(warehouse, "monitor/untimely"), ["source_seq"]
        )
        self.counted = JournalTable(
            entries_of(warehouse, "monitor/counted"), ["trade_id"]
        )
        window_date = utc_date(F.col("window_start"))
        self.hours = JournalTable(
            entries_of(warehouse, "monitor/hourly_volume"), _HOUR_KEYS, window_date
        )

    def apply(self, raw_df: DataFrame) -> None:
        parsed_df = trades.parse_trade_messages(raw_df)
        run_concurrently(
            self.spark,
            partial(self.untimely.insert_new, parsed_df.where(~is_timely())),
            partial(self._count, trades.filter_valid(parsed_df).where(is_timely())),
        )

    def result(self) -> DataFrame:
        return self.hours.read().select(
            *_HOUR_KEYS,
            F.col(ROW_COUNT_COLUMN).alias("trade_count"),
            nullable_sum("total_quantity").try_cast("bigint").alias("total_quantity"),
            nullable_sum("gross_notional"),
        )

    def _count(self, timely_df: DataFrame) -> None:
        window_start = floor_timestamp(F.col("trade_ts"), SECONDS_PER_HOUR).alias(
            "window_start"
        )
        messages_df = timely_df.select(
            "trade_id",
            window_start,
            "symbol",
            "quantity",
            "notional",
            *_ARRIVAL_ORDER_COLUMNS,
        )
        self.counted.upsert(messages_df, _ARRIVAL_ORDER_COLUMNS)

        measures = {
            "total_quantity": F.col("quantity").cast(UNITS_TYPE),
            "gross_notional": F.col("notional").cast(TOTAL_TYPE),
        }
        totals = IncrementalTotals(_HOUR_KEYS, measures)
        latest_position = self.counted.position()
        changes_df = self.counted.changes(self.hours.position(), latest_position)
        self.hours.accumulate(totals, totals.of(changes_df), latest_position)


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream raw trades into hourly volume per symbol, ignoring replays and corrections."""
    return HourlyVolumeStream(Warehouse(spark, warehouse_dir)).replay(data_dir)
