"""Full pipeline run: build the seven medallion tables from two directories of JSON files."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.decimals import total
from blotter.functions.times import now
from blotter.layers import accounts, audit, curated, trades
from blotter.layers.raw import promote, to_raw
from blotter.layers.stored import WAREHOUSE_OWNER, StoredLayers
from blotter.operators.versions import OVERWRITE
from blotter.session import run_concurrently
from blotter.sources import files, tables
from blotter.sources.commits import Commit
from blotter.sources.feeds import ACCOUNT_FEED, TRADE_FEED, Feed
from blotter.sources.landing import (
    LandingPaths,
    fingerprint,
    read_lines,
    restore_landing,
)
from blotter.sources.tables import Warehouse

logger = logging.getLogger(__name__)

_RUNS_DIR = "_runs"
_START_MARKER = "start"


class FullRun:
    """A full refresh of all seven tables. Each layer is computed once and read back by the next.

    A run writes a completion marker under `_runs/` for each stored table. If the last run did not
    finish and its input is unchanged, this one resumes it and skips those tables. The last step
    commits a version. `promoted` lists extra fields to extract as typed columns; see `promote`.
    """

    def __init__(
        self, landing: LandingPaths, warehouse: Warehouse, promoted: str | None = None
    ) -> None:
        warehouse.claim(WAREHOUSE_OWNER)
        self.spark = warehouse.spark
        self.landing = landing
        self.warehouse = warehouse
        self._stored = StoredLayers(warehouse)
        version = self._stored.log.latest().version + 1
        self._draft = Commit(
            version,
            OVERWRITE,
            spans=[(version, version)],
            on_full_run=True,
            promoted=promoted,
        )
        self._receipts = self._open_or_resume()
        self.run_ts = datetime.fromisoformat(self._receipt(_START_MARKER)["run_ts"])

    def run(self, through: str = tables.AUDIT_RESULTS) -> Warehouse:
        """Build the tables in `LAYER_TABLES` order, up to and including `through`."""
        target_tables = tables.LAYER_TABLES[: tables.LAYER_TABLES.index(through) + 1]
        layers: list[dict[str, Callable[[], dict | None]]] = [
            {
                feed.raw_table: partial(self._ingest, feed)
                for feed in (TRADE_FEED, ACCOUNT_FEED)
            },
            {
                tables.SILVER_TRADES: self._refine,
                tables.SILVER_ACCOUNT_HISTORY: self._historize,
            },
            {
                tables.GOLD_DAILY_SUMMARY: self._summarize_days,
                tables.GOLD_ACCOUNT_POSITIONS: self._summarize_positions,
                tables.AUDIT_RESULTS: self._audit,
            },
        ]
        for layer in layers:
            steps = [
                partial(self._once, name, layer[name])
                for name in layer
                if name in target_tables
            ]
            run_concurrently(self.spark, *steps)
        if target_tables == tables.LAYER_TABLES:
            self._commit()
        return self.warehouse

    def _ingest(self, feed: Feed) -> None:
        raw = to_raw(read_lines(self.spark, self.landing, feed), feed, self.run_ts)
        self._stored.deliveries(feed.raw_table, self._draft).append_load(
            self._draft.delivery, raw
        )

    def _raw(self, feed: Feed) -> DataFrame:
        return self._stored.deliveries(feed.raw_table, self._draft).read()

    def _refine(self) -> dict:
        refined = trades.refine(self._raw(TRADE_FEED))
        if self._draft.promoted:
            refined = promote(refined, self._draft.promoted)
        return {"checksum": audit.store_with_checksum(self.warehouse, refined)[1]}

    def _historize(self) -> None:
        history = accounts.build_history(self._raw(ACCOUNT_FEED))
        self.warehouse.write(tables.SILVER_ACCOUNT_HISTORY, history)

    def _summarize_days(self) -> None:
        summary = curated.build_daily_summary(self.warehouse.read(tables.SILVER_TRADES))
        self.warehouse.write(tables.GOLD_DAILY_SUMMARY, summary)

    def _summarize_positions(self) -> None:
        silver_tables = map(
            self.warehouse.read, (tables.SILVER_TRADES, tables.SILVER_ACCOUNT_HISTORY)
        )
        self.warehouse.write(
            tables.GOLD_ACCOUNT_POSITIONS, curated.summarize_positions(*silver_tables)
        )

    def _audit(self) -> None:
        raw = self._raw(TRADE_FEED)
        silver_trades = self.warehouse.read(tables.SILVER_TRADES)
        checksum = self._receipt(tables.SILVER_TRADES)["checksum"]
        results = audit.standard_checks(raw, silver_trades, checksum, self.run_ts)
        self.warehouse.write(tables.AUDIT_RESULTS, results)

    def _commit(self) -> None:
        checksum = self._receipt(tables.SILVER_TRADES)["checksum"]
        self._stored.log.add(
            replace(self._draft, tally={audit.COMPUTED_CHECKSUM: str(checksum)})
        )
        self._stored.progress.finish()

    def _once(self, table: str, build: Callable[[], dict | None]) -> None:
        marker_path = _marker_path(self._receipts, table)
        if not files.exists(self.spark, marker_path):
            files.write_text(self.spark, marker_path, json.dumps(build() or {}))

    def _receipt(self, name: str) -> dict:
        return json.loads(
            files.read_text(self.spark, _marker_path(self._receipts, name))
        )

    def _open_or_resume(self) -> str:
        """Resume the last run or start a new one, and return its marker directory."""
        inputs = [
            fingerprint(self.spark, self.landing),
            self._draft.promoted,
            self._draft.version,
        ]
        last_run_dir = max(
            files.glob(self.spark, self.warehouse.path(f"{_RUNS_DIR}/*")), default=None
        )
        if last_run_dir and self._can_resume(last_run_dir, inputs):
            logger.info("resuming the unfinished run %s", last_run_dir)
            return last_run_dir
        self._stored.progress.begin()
        self._stored.set_aside(tables.LAYER_TABLES)
        run_number = int(last_run_dir.rpartition("/")[2]) + 1 if last_run_dir else 1
        run_dir = self.warehouse.path(f"{_RUNS_DIR}/{run_number:06d}")
        run_metadata = {"inputs": inputs, "run_ts": now().isoformat()}
        files.write_text(
            self.spark, _marker_path(run_dir, _START_MARKER), json.dumps(run_metadata)
        )
        return run_dir

    def _can_resume(self, run_dir: str, inputs: list) -> bool:
        def has_marker(name: str) -> bool:
            return files.exists(self.spark, _marker_path(run_dir, name))

        completed_tables = list(filter(has_marker, tables.LAYER_TABLES))
        if not completed_tables:
            return False
        run_metadata = json.loads(
            files.read_text(self.spark, _marker_path(run_dir, _START_MARKER))
        )
        return run_metadata["inputs"] == inputs and all(
            map(self.warehouse.is_complete, completed_tables)
        )


def _marker_path(run_dir: str, name: str) -> str:
    return files.join_path(run_dir, f"{name}.json")


def run_all_layers(
    spark: SparkSession,
    landing: LandingPaths,
    warehouse_dir: str | None,
    promoted: str | None = None,
) -> Warehouse:
    """Build all seven tables from the JSON files of both feeds.

    `landing` is a directory with `trades/*.json` and `account_events/*.json`, or a glob pattern per
    feed. All may be paths or URIs. Failed checks are recorded but do not block writes.
    """
    return FullRun(landing, Warehouse(spark, warehouse_dir), promoted).run()


def compute_control_totals(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return the row count and, where applicable, net signed notional of each layer table."""
    amount_columns = {
        tables.SILVER_TRADES: F.col("signed_notional"),
        tables.GOLD_DAILY_SUMMARY: F.col("net_signed_notional"),
        tables.GOLD_ACCOUNT_POSITIONS: F.col("net_signed_notional"),
    }
    table_totals = (
        read_table(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            total(amount_columns.get(name, F.lit(None))).alias("net_signed_notional"),
        )
        for name in tables.LAYER_TABLES
    )
    return reduce(DataFrame.unionByName, table_totals)


def medallion_full_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all layers over the archived files, and return the stored account positions."""
    warehouse = run_all_layers(spark, restore_landing(spark, data_dir), warehouse_dir)
    return warehouse.read(tables.GOLD_ACCOUNT_POSITIONS)


def full_run_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all layers over the archived files, and return the results of the five audit checks."""
    warehouse = run_all_layers(spark, restore_landing(spark, data_dir), warehouse_dir)
    return warehouse.read(tables.AUDIT_RESULTS)


def medallion_restart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Test recovery: stop a run between the gold tables, resume it, and return control totals."""
    input_dir = restore_landing(spark, data_dir)
    partial_warehouse = FullRun(input_dir, Warehouse(spark, warehouse_dir)).run(
        tables.GOLD_DAILY_SUMMARY
    )
    return compute_control_totals(
        run_all_layers(spark, input_dir, partial_warehouse.folder).read
    )
