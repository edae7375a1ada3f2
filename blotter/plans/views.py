"""Spark SQL views over the seven warehouse tables."""

from __future__ import annotations

from datetime import datetime

from blotter.layers.stored import StoredLayers
from blotter.plans.export import EXPORT_SOURCES
from blotter.sources import tables
from blotter.sources.tables import Warehouse

# Curated and audit views share their exports' names, so the same query runs against either.
VIEWS = {
    "bronze_trades": tables.BRONZE_TRADES,
    "bronze_account_events": tables.BRONZE_ACCOUNT_EVENTS,
    "silver_trades": tables.SILVER_TRADES,
    "account_scd2": tables.SILVER_ACCOUNT_HISTORY,
    "daily_trade_summary": tables.GOLD_DAILY_SUMMARY,
    "account_position_summary": tables.GOLD_ACCOUNT_POSITIONS,
    "reconciliation_results": tables.AUDIT_RESULTS,
}


def register_views(
    warehouse: Warehouse, version: int | None = None, instant: datetime | None = None
) -> None:
    """Register the tables as temporary views, optionally as of a version or commit time.

    Exported tables also get global temporary views, whose schema is named `curated` in the
    recommended settings.
    """
    layers = StoredLayers(warehouse)
    is_current = version is None and instant is None
    for view, table in VIEWS.items():
        df = (
            layers.read_finished(table)
            if is_current
            else layers.read(table, version, instant)
        )
        df.createOrReplaceTempView(view)
        if table in EXPORT_SOURCES.values():
            df.createOrReplaceGlobalTempView(view)
