"""The four standard reports, built only from a warehouse's persisted curated and audit tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.layers.curated import POSITION_KEYS
from blotter.layers.stored import StoredLayers
from blotter.plans.medallion import run_all_layers
from blotter.quality.incidents import list_exceptions
from blotter.reports.exposure import select_watchlist
from blotter.reports.market import aggregate_across_sides, rank_imbalances
from blotter.session import run_concurrently
from blotter.sources import tables
from blotter.sources.landing import restore_landing
from blotter.sources.tables import Warehouse

_SYMBOL_DAY_KEYS = ("trade_date", "symbol", "currency")

# Maps each report name to its source table and transformation.
REPORTS = {
    "daily_symbol_notional": (
        tables.GOLD_DAILY_SUMMARY,
        lambda daily_df: aggregate_across_sides(daily_df).orderBy(*_SYMBOL_DAY_KEYS),
    ),
    "exposure_watchlist": (tables.GOLD_ACCOUNT_POSITIONS, select_watchlist),
    "buy_sell_imbalance": (tables.GOLD_DAILY_SUMMARY, rank_imbalances),
    "audit_exceptions": (tables.AUDIT_RESULTS, list_exceptions),
}


def publish_reports(source: Warehouse, target: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the reports in `target` and return the written tables, keyed by report name.

    `source` is never modified. Raises if its last run or update did not complete.
    """
    read_table = StoredLayers(source).read_finished
    reports = {
        name: transform(read_table(table))
        for name, (table, transform) in REPORTS.items()
    }
    written_dfs = run_concurrently(
        target.spark, *(partial(target.write, *item) for item in reports.items())
    )
    return dict(zip(reports, written_dfs))


def warehouse_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all layers over the archived files, publish the four reports, and return their union."""
    warehouse = run_all_layers(spark, restore_landing(spark, data_dir), warehouse_dir)
    reports = publish_reports(warehouse, Warehouse(spark, warehouse.path("reports")))
    labelled_dfs = (
        df.withColumn("report", F.lit(name)) for name, df in reports.items()
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
    ordered_columns = dict.fromkeys(
        ["report", *_SYMBOL_DAY_KEYS, *POSITION_KEYS, *union_df.columns]
    )
    return union_df.select(*ordered_columns)
