"""Versioned storage and time travel for the seven warehouse tables that runs maintain.

A full run writes all seven as plain Parquet. Later versions append raw deliveries and journal
entries, and republish the curated and audit tables. Data that a version would overwrite is first
archived in `_replaced/`, so earlier commits are immutable.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.layers.live import LiveLayers
from blotter.session import run_concurrently
from blotter.sources import files, tables
from blotter.sources.commits import Commit, CommitLog
from blotter.sources.entries import ENTRY, EntryStore, Position
from blotter.sources.journal import JOURNALS_DIR
from blotter.sources.loads import LoadPartitionedTable
from blotter.sources.progress import ProgressTracker
from blotter.sources.tables import IncompleteTableError, Warehouse

WAREHOUSE_OWNER = "full runs and updates"
# Partition column of the raw tables, holding the delivery number; see `Commit.delivery`.
DELIVERY_COLUMN = "delivery_no"

RAW_TABLES = (tables.BRONZE_TRADES, tables.BRONZE_ACCOUNT_EVENTS)
REFINED_TABLES = (tables.SILVER_TRADES, tables.SILVER_ACCOUNT_HISTORY)
PUBLISHED_TABLES = (
    tables.GOLD_DAILY_SUMMARY,
    tables.GOLD_ACCOUNT_POSITIONS,
    tables.AUDIT_RESULTS,
)


class StoredLayers:
    """Reads tables by version and provides the write locations for the next version."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.log = CommitLog(self.spark, warehouse.path("_versions/log"))
        self.progress = ProgressTracker(self.spark, warehouse.folder)

    def read(
        self, name: str, version: int | None = None, instant: datetime | None = None
    ) -> DataFrame:
        """Read a table as of a version or commit timestamp, defaulting to the latest commit."""
        if version is not None:
            return self.read_at(name, self.log.get(version))
        return self.read_at(
            name, self.log.at_time(instant) if instant else self.log.latest()
        )

    def read_finished(self, name: str) -> DataFrame:
        """Read the current table, failing if the last run is unfinished. Opens no other table."""
        self.progress.require_finished()
        return (
            self.warehouse.read(name) if name in PUBLISHED_TABLES else self.read(name)
        )

    def read_at(self, name: str, commit: Commit) -> DataFrame:
        """Read a table as of the given commit."""
        if not commit.spans:
            raise IncompleteTableError(
                f"no run on {self.warehouse.folder} has committed"
            )
        if name in RAW_TABLES:
            df = self.delivered(name, commit)
            is_withdrawn = F.col("batch_id").isin(*commit.withdrawn).eqNullSafe(True)
            return df.where(~is_withdrawn) if commit.withdrawn else df
        if commit.on_full_run and commit.last_write == commit.base:
            return self.warehouse.read(self._kept(name, commit))
        if name == tables.AUDIT_RESULTS:
            return self.warehouse.read(
                self.private(f"{name}/{commit.last_write}", commit)
            )
        layers = self.layers(commit)
        readers = {
            tables.SILVER_TRADES: layers.trades.read,
            tables.SILVER_ACCOUNT_HISTORY: layers.history.read,
            tables.GOLD_DAILY_SUMMARY: layers.daily_summary,
            tables.GOLD_ACCOUNT_POSITIONS: layers.position_summary,
        }
        return readers[name]()

    def delivered(self, name: str, commit: Commit) -> DataFrame:
        """Read the table's deliveries that are visible in a commit, including withdrawn batches."""
        version = F.col(DELIVERY_COLUMN) + commit.base
        is_visible = reduce(or_, (version.between(*span) for span in commit.spans))
        return self.deliveries(name, commit).read().where(is_visible)

    def deliveries(self, name: str, commit: Commit) -> LoadPartitionedTable:
        """Return the delivery-partitioned table, to which each version appends a partition."""
        return LoadPartitionedTable(
            self.spark, self.warehouse.path(self._kept(name, commit)), DELIVERY_COLUMN
        )

    def private(self, name: str, commit: Commit) -> str:
        """Return the name of an internal table. Each full run starts a new set of them."""
        return f"{JOURNALS_DIR}/{commit.base:06d}/{name}"

    def layers(self, commit: Commit, is_draft: bool = False) -> LiveLayers:
        """Return the journals as of a commit. For a draft commit, they accept new entries."""

        def create_entry_store(name: str) -> EntryStore:
            has_snapshot = commit.on_full_run and name in REFINED_TABLES
            snapshot_path = (
                self.warehouse.path(self._kept(name, commit)) if has_snapshot else None
            )
            path = self.warehouse.path(self.private(name, commit))
            return _CommittedEntries(self.spark, path, commit, is_draft, snapshot_path)

        return LiveLayers(self.warehouse, create_entry_store)

    def publish(self) -> None:
        """Write the latest commit's curated and audit tables as plain Parquet and finish the run."""
        commit = self.log.latest()
        if commit.on_full_run:
            self.set_aside([*REFINED_TABLES, *PUBLISHED_TABLES])
        # After a rollback past a full run, restore the earlier raw tables from the archive.
        for name in RAW_TABLES:
            self._move(_get_archive_path(name, commit), name)

        def write_table(name: str) -> None:
            self.warehouse.write(name, self.read_at(name, commit))

        run_concurrently(
            self.spark, *(partial(write_table, name) for name in PUBLISHED_TABLES)
        )
        self.progress.finish()

    def set_aside(self, table_names: Sequence[str]) -> None:
        """Archive tables that committed versions depend on, unless they are already archived."""
        commit = self.log.latest()
        for name in table_names if commit.spans else ():
            self._move(name, _get_archive_path(name, commit))

    def is_being_replaced(self) -> bool:
        """Return whether a full run has started writing tables but has not yet committed."""
        commit = self.log.latest()
        return bool(commit.spans) and any(
            self._exists(name) and self._exists(_get_archive_path(name, commit))
            for name in RAW_TABLES
        )

    def _move(self, name: str, target: str) -> None:
        if self._exists(name) and not self._exists(target):
            files.move(
                self.spark, self.warehouse.path(name), self.warehouse.path(target)
            )

    def _exists(self, name: str) -> bool:
        return files.exists(self.spark, self.warehouse.path(name))

    def _kept(self, name: str, commit: Commit) -> str:
        return (
            _get_archive_path(name, commit)
            if self._exists(_get_archive_path(name, commit))
            else name
        )


def _get_archive_path(name: str, commit: Commit) -> str:
    return f"_replaced/{commit.base:06d}/{name}"


class _CommittedEntries(EntryStore):
    """Journal entries numbered by version, excluding aborted and rolled-back versions.

    `snapshot_path` points to a table from a full run, used as the first entry without copying it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        commit: Commit,
        is_draft: bool,
        snapshot_path: str | None,
    ) -> None:
        super().__init__(spark, path)
        self._commit = commit
        self._opening = snapshot_path
        self._draft = commit.version if is_draft else None
        self._written: set[Position] = set()

    def last_final(self) -> Position:
        return next(
            (
                position
                for position in self.counted(ENTRY)
                if position[0] != self._draft
            ),
            (),
        )

    def following(self) -> Position:
        return (self._commit.version,)

    def written(self, position: Position) -> None:
        self._written.add(position)

    def counted(
        self, kind: str, after: Position = (), through: Position | None = None
    ) -> Iterator[Position]:
        for position in super().counted(kind, after, through):
            if (
                position in self._written
                or position[0] != self._draft
                and self._commit.shows(position[0])
            ):
                yield position
        if self._opening and kind == ENTRY and not after:
            yield (self._commit.base,)

    def folder(self, kind: str, position: Position) -> str:
        is_base_snapshot = self._opening and (kind, position) == (
            ENTRY,
            (self._commit.base,),
        )
        return self._opening if is_base_snapshot else super().folder(kind, position)
