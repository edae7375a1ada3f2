"""Gold and audit layer jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.times import now
from blotter.layers import audit, inputs
from blotter.sources import tables
from blotter.sources.tables import Warehouse


def daily_trade_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the gold summary of valid trades by date, symbol, side and currency."""
    summary = inputs.daily_summary(spark, data_dir)
    return Warehouse(spark, warehouse_dir).write(tables.GOLD_DAILY_SUMMARY, summary)


def account_position_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the gold summary of exposure by account and account state at trade time."""
    summary = inputs.position_summary(spark, data_dir)
    return Warehouse(spark, warehouse_dir).write(tables.GOLD_ACCOUNT_POSITIONS, summary)


def reconciliation_suite(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the silver trades, run the five standard checks on that table and write the results."""
    warehouse = Warehouse(spark, warehouse_dir)
    silver_trades, checksum = audit.store_with_checksum(
        warehouse, inputs.refined_trades(spark, data_dir)
    )
    results = audit.standard_checks(
        inputs.read_raw_trades(spark, data_dir), silver_trades, checksum, now()
    )
    return warehouse.write(tables.AUDIT_RESULTS, results)
