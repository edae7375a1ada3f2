"""Jobs for the partitioned trade archive: loading, schema and partition evolution, compaction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from blotter.functions.decimals import total
from blotter.functions.times import utc
from blotter.layers import inputs
from blotter.layers.raw import split_by_ingestion_time
from blotter.layers.trades import CORE_COLUMNS
from blotter.operators.joins import lookup
from blotter.sources.archive import BY_DAY, BY_MONTH, TradeArchive
from blotter.sources.daily_files import TARGET_FILE_BYTES, DailyFiles
from blotter.sources.loads import LoadPartitionedTable
from blotter.sources.scratch import ScratchFolder, materialize
from blotter.sources.tables import Warehouse

ARCHIVE = "archive/trades"
APPEND_TABLE = "archive/trade_loads"


def partitioned_trades(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the archive with silver trades partitioned by day and symbol, and read it back."""
    refined = materialize(inputs.refined_trades(spark, data_dir).select(*CORE_COLUMNS))
    return (
        _populate_archive(Warehouse(spark, warehouse_dir), refined)
        .read()
        .drop("layout")
    )


def add_column(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    added_at: datetime = utc(2026, 3, 15),
) -> DataFrame:
    """Add execution_algo for trades ingested from `added_at` on, without rewriting older files."""
    refined = inputs.refined_trades(spark, data_dir).select(
        *CORE_COLUMNS, "execution_algo"
    )
    earlier, later = split_by_ingestion_time(materialize(refined), added_at)
    table = LoadPartitionedTable(
        spark, Warehouse(spark, warehouse_dir).path(APPEND_TABLE), "write_no"
    )
    table.append_load(1, earlier.select(*CORE_COLUMNS))
    table.add_column("execution_algo", StringType())
    table.append_load(2, later)
    return table.read().drop(table.load)


def partition_evolution(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    changed_at: datetime = utc(2026, 3, 1),
) -> DataFrame:
    """Add month partitioning for trades ingested from `changed_at` on; count rows per layout."""
    refined = inputs.refined_trades(spark, data_dir).select(*CORE_COLUMNS)
    earlier, later = split_by_ingestion_time(materialize(refined), changed_at)
    archive = _populate_archive(Warehouse(spark, warehouse_dir), earlier)
    archive.add_month_level()
    archive.append(later, "later_loads")
    return count_by_layout(archive)


def count_by_layout(archive: TradeArchive) -> DataFrame:
    """Return the trade count in each partition layout and the total notional, by day and symbol."""
    return (
        archive.read()
        .groupBy("trade_day", "symbol")
        .agg(
            F.trunc("trade_day", "month").alias("trade_month"),
            F.count_if(F.col("layout") == BY_DAY).alias("old_layout_rows"),
            F.count_if(F.col("layout") == BY_MONTH).alias("new_layout_rows"),
            total("notional").alias("total_notional"),
        )
    )


def compact_trade_files(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write the silver trades per load, compact each day's small files, and return daily stats."""
    scratch = ScratchFolder(spark, "trade-files").remove_at_exit()
    table = DailyFiles(spark, scratch.path)
    table.append(inputs.refined_trades(spark, data_dir))
    files_before = materialize(
        table.files_by_day().toDF("trade_day", "files_before", "bytes_before")
    )
    table.compact(target_bytes)
    for folder in table.unneeded_folders():
        scratch.remove(folder)

    daily_stats = (
        table.read()
        .groupBy("trade_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("batch_id").alias("loads"),
            total("signed_notional").alias("net_signed_notional"),
        )
    )
    files_after = table.files_by_day().select(
        "trade_day", F.col("files").alias("files_after")
    )
    return lookup(
        daily_stats, lookup(files_before, files_after, ["trade_day"]), ["trade_day"]
    )


def _populate_archive(warehouse: Warehouse, trades: DataFrame) -> TradeArchive:
    archive = TradeArchive(warehouse.spark, warehouse.path(ARCHIVE)).create(
        trades.schema
    )
    archive.overwrite(trades, BY_DAY)
    return archive
