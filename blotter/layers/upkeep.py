"""Incremental warehouse maintenance: ingesting new files, withdrawing batches and rolling back.

Each change is staged alongside the existing data, committed as a version, and then published. A
failure before the commit leaves the previous version current, and a retry completes the work.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from blotter.functions.times import now
from blotter.layers import audit
from blotter.layers.live import LiveLayers
from blotter.layers.raw import EXTRA_FIELDS, promote, to_raw
from blotter.layers.stored import DELIVERY_COLUMN, WAREHOUSE_OWNER, StoredLayers
from blotter.operators.joins import lookup
from blotter.operators.schema import add_missing_columns
from blotter.operators.totals import ROW_COUNT_COLUMN
from blotter.operators.versions import OVERWRITE
from blotter.session import run_concurrently
from blotter.sources import tables
from blotter.sources.commits import ROLLBACK, UPDATE, WITHDRAW, Commit
from blotter.sources.feeds import FEEDS, Feed
from blotter.sources.landing import (
    LandingPaths,
    list_files,
    max_delivery_bytes,
    create_empty_lines_df,
    read_lines,
)
from blotter.sources.scratch import temporary_steps
from blotter.sources.tables import Warehouse

_LOADED_FILES = "loaded_files"
_FILE_KEYS = ("feed", "source_file")
_MAX_DELIVERY_FILES = 10_000

# (feed, base name) pairs. Never larger than the listing Spark itself builds to read the files.
Files = Sequence[tuple[str, str]]


class IncrementalRun:
    """Keeps all seven tables current, whether they were created by a full run, seed or update.

    Each update is one numbered delivery, whose rows take precedence over all earlier deliveries.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        warehouse.claim(WAREHOUSE_OWNER)
        self.spark = warehouse.spark
        self.stored = StoredLayers(warehouse)
        if self.stored.is_being_replaced():
            raise tables.IncompleteTableError(
                f"finish the full run on {warehouse.folder} first"
            )

    def seed(self, raw_trades: DataFrame, raw_events: DataFrame) -> None:
        """Initialize the tables from previously loaded rows, unless the tables already exist."""
        if not self.stored.log.latest().version:
            self._deliver(self._begin(OVERWRITE), [raw_trades, raw_events], files=[])
        self._finish()

    def update(self, landing: LandingPaths, as_one_version: bool = False) -> None:
        """Ingest files missing from the current version, identified by feed and base name.

        A backlog is loaded in file name order as several versions of bounded size. An existing
        warehouse gets no new version if there are no new files. With `as_one_version`, exactly one
        version is committed in either case.
        """
        must_commit = as_one_version or not self.stored.log.latest().version
        self._adopt_full_run()
        has_more = True
        while has_more:
            new_files = self._new_files(landing)
            files, has_more = (
                _collect_all_files(new_files)
                if as_one_version
                else _collect_next_file_batch(new_files)
            )
            if files or must_commit:
                run_ts = now()
                raw_dfs = [
                    to_raw(self._lines(landing, feed, files), feed, run_ts)
                    for feed in FEEDS
                ]
                self._deliver(self._begin(UPDATE), raw_dfs, files)
        self._finish()

    def withdraw(self, batch_id: int) -> None:
        """Soft-delete the rows of one `batch_id` from both feeds and all layers.

        The trade messages and account states it superseded are restored. Its raw rows remain
        readable through `StoredLayers.delivered`. Withdrawing a batch with no active rows is a no-op.
        """
        raw_dfs = [self.stored.read(feed.raw_table) for feed in FEEDS]
        defaults = {"batch_id": F.lit(None).cast("bigint")}
        withdrawn_dfs = [
            add_missing_columns(df, defaults).where(F.col("batch_id") == batch_id)
            for df in raw_dfs
        ]
        if not all(df.isEmpty() for df in withdrawn_dfs):
            draft = self._begin(WITHDRAW)
            draft = replace(draft, withdrawn=[*draft.withdrawn, batch_id])
            # Overwrite any data an aborted update left under this version so it never becomes visible.
            self._append(
                draft, [df.drop(DELIVERY_COLUMN).limit(0) for df in raw_dfs], files=[]
            )
            layers = self.stored.layers(draft, is_draft=True)
            remaining = _apply_promoted_fields(
                self.stored.read_at(tables.BRONZE_TRADES, draft), draft
            )
            get_changes = partial(layers.withdrawal_changes, batch_id, remaining)
            self._commit(
                draft,
                layers,
                get_changes,
                partial(layers.withdraw_account_events, withdrawn_dfs[1]),
            )
        self._finish()

    def rollback(self, target_version: int) -> None:
        """Commit a new version that restores all tables to `target_version`. No version is deleted.

        Files loaded after the target version are treated as new again.
        """
        restored = self.stored.log.get(target_version)
        draft = self._begin(ROLLBACK)
        if restored.base != draft.base:
            self.stored.set_aside(tables.LAYER_TABLES)
        self.stored.log.add(
            replace(
                restored,
                version=draft.version,
                operation=ROLLBACK,
                restored_version=target_version,
            )
        )
        self._finish()

    def _begin(self, operation: str) -> Commit:
        self.stored.progress.begin()
        return self.stored.log.latest().followed_by(operation)

    def _finish(self) -> None:
        if self.stored.progress.is_unfinished():
            self.stored.publish()

    def _adopt_full_run(self) -> None:
        """Backfill the loaded-files and account event tables once; a full run does not need them."""
        latest = self.stored.log.latest()
        if (
            not latest.on_full_run
            or (layers := self.stored.layers(latest)).events.position()
        ):
            return
        raw_dfs = [self.stored.read_at(feed.raw_table, latest) for feed in FEEDS]
        file_dfs = (
            df.select(F.lit(feed.label).alias("feed"), "source_file")
            for feed, df in zip(FEEDS, raw_dfs)
        )
        manifest = self.stored.deliveries(
            self.stored.private(_LOADED_FILES, latest), latest
        )
        manifest.append_load(0, reduce(DataFrame.union, file_dfs).distinct())
        layers.store_account_events(raw_dfs[1], (latest.base,))

    def _new_files(self, landing: LandingPaths) -> DataFrame:
        landing_files = list_files(self.spark, landing)
        latest = self.stored.log.latest()
        if not latest.version:
            return landing_files
        loaded_files = self.stored.delivered(
            self.stored.private(_LOADED_FILES, latest), latest
        )
        return lookup(landing_files, loaded_files, _FILE_KEYS, "left_anti")

    def _lines(self, landing: LandingPaths, feed: Feed, files: Files) -> DataFrame:
        file_names = [name for label, name in files if label == feed.label]
        if not file_names:
            return create_empty_lines_df(self.spark)
        # source_file comes from file metadata, so Spark prunes all other files from the scan.
        return read_lines(self.spark, landing, feed).where(
            F.col("source_file").isin(file_names)
        )

    def _deliver(
        self, draft: Commit, raw_dfs: Sequence[DataFrame], files: Files
    ) -> None:
        raw_trades, raw_events = self._append(draft, raw_dfs, files)
        layers = self.stored.layers(draft, is_draft=True)
        get_changes = partial(
            layers.trade_changes, _apply_promoted_fields(raw_trades, draft)
        )
        self._commit(
            draft, layers, get_changes, partial(layers.merge_account_events, raw_events)
        )

    def _append(
        self, draft: Commit, raw_dfs: Sequence[DataFrame], files: Files
    ) -> list[DataFrame]:
        """Append each feed's delivery, record the file names, and return the stored raw rows."""

        def append_delivery(table_name: str, df: DataFrame) -> DataFrame:
            table = self.stored.deliveries(table_name, draft)
            table.append_load(draft.delivery, df)
            return table.read().where(F.col(DELIVERY_COLUMN) == draft.delivery)

        file_array = F.from_json(F.lit(json.dumps(files)), "array<array<string>>")
        files_df = (
            self.spark.tvf.explode(file_array)
            .selectExpr("col[0]", "col[1]")
            .toDF(*_FILE_KEYS)
        )
        writes = {
            feed.raw_table: _conform_to_raw_schema(df, feed)
            for feed, df in zip(FEEDS, raw_dfs)
        }
        writes[self.stored.private(_LOADED_FILES, draft)] = files_df
        return run_concurrently(
            self.spark, *(partial(append_delivery, *write) for write in writes.items())
        )[:-1]

    @temporary_steps()
    def _commit(
        self,
        draft: Commit,
        layers: LiveLayers,
        get_trade_changes: Callable[[], DataFrame],
        apply_account_changes: Callable[[], None],
    ) -> None:
        """Apply the changes, refresh the curated tables, run an incremental audit, and commit."""
        observation = Observation()
        start_position = layers.trades.position()

        def apply_trade_changes() -> None:
            layers.trades.post(
                get_trade_changes().observe(observation, audit.checksum_delta())
            )

        def run_audit() -> Mapping[str, str]:
            end_position = layers.trades.position()
            # A full run records only its checksum, so its row totals are computed once, here.
            changes = layers.trades.changes(
                start_position if ROW_COUNT_COLUMN in draft.tally else (), end_position
            )
            raw_count_delta = self._raw_row_changes(draft)
            totals = audit.update_audit_totals(
                draft.tally, raw_count_delta, changes, observation.get
            )
            # The first journal entry affects every key, so no key filter is needed.
            changed_ids = (
                layers.trades.changes(start_position, end_position).select("trade_id")
                if start_position
                else None
            )
            results = audit.build_checks_from_totals(
                totals, layers.trades.read(matching=changed_ids), now()
            )
            table_name = self.stored.private(
                f"{tables.AUDIT_RESULTS}/{draft.version}", draft
            )
            self.stored.warehouse.write(table_name, results)
            return totals

        run_concurrently(self.spark, apply_trade_changes, apply_account_changes)
        totals, *_ = run_concurrently(
            self.spark, run_audit, layers.refresh_daily, layers.refresh_positions
        )
        self.stored.log.add(replace(draft, tally=totals))

    def _raw_row_changes(self, draft: Commit) -> int:
        """Return the change in the active raw trade count since the draft's inherited totals."""
        raw_df = self.stored.delivered(tables.BRONZE_TRADES, draft)
        if draft.operation == WITHDRAW:
            return -raw_df.where(F.col("batch_id") == draft.withdrawn[-1]).count()
        has_row_count = ROW_COUNT_COLUMN in draft.tally
        return (
            raw_df.where(F.col(DELIVERY_COLUMN) == draft.delivery)
            if has_row_count
            else raw_df
        ).count()


def _collect_all_files(new_files: DataFrame) -> tuple[Files, bool]:
    return [tuple(row) for row in new_files.select(*_FILE_KEYS).collect()], False


def _collect_next_file_batch(new_files: DataFrame) -> tuple[Files, bool]:
    """Return the next files, in name order, that fit in one delivery, and whether more remain."""
    pending = new_files.orderBy("source_file", "feed").take(_MAX_DELIVERY_FILES + 1)
    batch = []
    remaining_bytes = max_delivery_bytes(new_files.sparkSession)
    for feed, name, size in pending[:_MAX_DELIVERY_FILES]:
        remaining_bytes -= size
        if batch and remaining_bytes < 0:
            break
        batch.append((feed, name))
    return batch, len(batch) < len(pending)


def _apply_promoted_fields(raw_trades: DataFrame, commit: Commit) -> DataFrame:
    return promote(raw_trades, commit.promoted) if commit.promoted else raw_trades


def _conform_to_raw_schema(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Conform previously loaded rows and rows read from files to a common raw schema."""
    lineage = {
        feed.arrival_number: F.lit(None).cast("bigint"),
        "batch_id": F.lit(None).cast("bigint"),
        "corrupt_record": F.lit(None).cast("string"),
        EXTRA_FIELDS: F.lit(None).cast("map<string,string>"),
    }
    string_casts = {
        name: F.col(name).cast("string")
        for name in feed.fields
        if name in raw_df.columns
    }
    return add_missing_columns(raw_df.withColumns(string_casts), lineage)
