"""A pipeline run with automatic schema evolution: every incoming field becomes a column."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import now
from blotter.layers import drift, trades
from blotter.layers.raw import to_raw
from blotter.layers.stored import DELIVERY_COLUMN
from blotter.session import run_concurrently
from blotter.sources import tables
from blotter.sources.feeds import FEEDS, Feed
from blotter.sources.landing import LandingPaths, read_lines, restore_landing
from blotter.sources.progress import ProgressTracker
from blotter.sources.scratch import materialize, temporary_steps
from blotter.sources.tables import Warehouse

EVOLVING_TABLES = (
    tables.BRONZE_TRADES,
    tables.BRONZE_ACCOUNT_EVENTS,
    tables.SILVER_TRADES,
)


def run_with_schema_evolution(
    landing: LandingPaths,
    warehouse: Warehouse,
    source_names: Mapping[Feed, str] | None = None,
) -> None:
    """Overwrite both bronze tables and the silver trades, adding a typed column per unknown field.

    Lines are parsed once. The bronze tables also keep the original line text, so casting loses no
    data. That text is also the tiebreaker for messages that are equal in all known fields.
    """
    warehouse.claim("runs with drifted fields")
    spark = warehouse.spark
    run_ts = now()
    progress = ProgressTracker(warehouse.spark, warehouse.folder)

    @temporary_steps()
    def ingest(feed: Feed) -> DataFrame:
        lines = read_lines(spark, landing, feed).withColumn(
            drift.LINE_TEXT, F.col("payload")
        )
        source_name = F.lit((source_names or {}).get(feed, feed.source_name))
        raw = materialize(
            to_raw(lines, feed, run_ts).withColumn("source_name", source_name)
        )
        reserved_names = [
            *raw.columns,
            *trades.REFINED_COLUMNS,
            feed.arrival_number,
            DELIVERY_COLUMN,
        ]
        drifted_fields = drift.find_drifted_fields(raw, reserved_names)
        return warehouse.write(
            feed.raw_table, drift.with_drifted_columns(raw, drifted_fields)
        )

    progress.begin()
    raw_trades, _ = run_concurrently(spark, *(partial(ingest, feed) for feed in FEEDS))
    warehouse.write(
        tables.SILVER_TRADES, trades.refine(raw_trades).drop(drift.LINE_TEXT)
    )
    progress.finish()


def schema_evolution_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the archived files with schema evolution and describe the added columns."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_with_schema_evolution(restore_landing(spark, data_dir), warehouse)

    def describe_drift(table_name: str) -> DataFrame:
        drifted_columns = drift.describe_drifted_columns(warehouse.read(table_name))
        return drifted_columns.select(F.lit(table_name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(describe_drift, EVOLVING_TABLES))
