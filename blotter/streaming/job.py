"""Base classes for upsert and stateful streaming jobs, with backfill from stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import count, takewhile, zip_longest
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.joins import partition_filter
from blotter.session import default_settings, run_concurrently
from blotter.sources.entries import Position
from blotter.sources.feeds import SCHEMAS, read_input
from blotter.sources.files import join_path, make_folder
from blotter.sources.journal import JournalTable, entries_of
from blotter.sources.landing import UNLIMITED_FILE_AGE, max_delivery_bytes
from blotter.sources.scratch import materialize, temporary_steps
from blotter.sources.tables import Warehouse
from blotter.streaming import runner

REPLAY_INBOX = "_inbox"


class StreamJob(ABC):
    """Base class for jobs that update warehouse tables from incoming Parquet files."""

    name: ClassVar[str]
    inputs: ClassVar[Sequence[str]] = ("trade_events",)
    # For curated results, the table where `catch_up` writes a plain Parquet snapshot.
    published_as: ClassVar[str | None] = None

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.checkpoint = warehouse.path(f"_checkpoints/{self.name}")

    @abstractmethod
    def start(self, inbox_dir: str, interval: str | None = None) -> StreamingQuery:
        """Stream each input from `<inbox_dir>/<input>`. See `runner.start` for `interval`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def watch(self, inbox_dir: str, table: str) -> DataFrame:
        """Read an input table as a stream, using its declared schema."""
        table_dir = join_path(inbox_dir, table)
        make_folder(self.spark, table_dir)
        limits = {
            "maxFileAge": UNLIMITED_FILE_AGE,
            "maxBytesPerTrigger": max_delivery_bytes(self.spark),
        }
        reader = self.spark.readStream.schema(SCHEMAS[table])
        return reader.options(**limits, recursiveFileLookup=True).parquet(table_dir)

    def catch_up(self, inbox_dir: str) -> DataFrame:
        """Process all available data in size-limited micro-batches and return the result."""
        runner.await_queries(self.start(inbox_dir))
        if self.published_as is None:
            return self.result()
        return self.warehouse.write(self.published_as, self.result())

    def replay(self, data_dir: str, deliveries: int = 3) -> DataFrame:
        """Backfill the job from the tables in `data_dir` and return its result.

        Each table is split into `deliveries` batches in ingestion order. The stream stops after
        each batch and resumes from its checkpoint, as a scheduled job would. A rerun replays only
        the rows that earlier runs missed, whether they were interrupted or the tables have grown.
        """
        inbox = Warehouse(
            self.spark, self.warehouse.path(f"{REPLAY_INBOX}/{self.name}")
        )

        def build_write_tasks(table: str) -> list[partial]:
            batch_names = (f"{table}/delivery_{index}" for index in count())
            delivered_paths = [
                inbox.path(name) for name in takewhile(inbox.is_complete, batch_names)
            ]
            pending_df = _find_undelivered_rows(
                read_input(self.spark, data_dir, table), delivered_paths
            )
            order_column = (
                "ingestion_ts" if "ingestion_ts" in pending_df.columns else "batch_id"
            )
            batches = enumerate(
                split_by_range(pending_df, order_column, deliveries),
                len(delivered_paths),
            )
            if delivered_paths and pending_df.isEmpty():
                return []
            return [
                partial(inbox.write, f"{table}/delivery_{i}", batch_df)
                for i, batch_df in batches
            ]

        for index, write_tasks in enumerate(
            zip_longest(*map(build_write_tasks, self.inputs))
        ):
            if index:
                runner.await_queries(self.start(inbox.folder))
            run_concurrently(self.spark, *filter(None, write_tasks))
        return self.catch_up(inbox.folder)


class UpsertStream(StreamJob):
    """Upserts each micro-batch into stored tables, which hold all of the job's state."""

    @abstractmethod
    def apply(self, *batch_dfs: DataFrame) -> None:
        """Process one micro-batch, given one DataFrame per input. Must be idempotent."""

    def start(self, inbox_dir: str, interval: str | None = None) -> StreamingQuery:
        streams = [self.watch(inbox_dir, table) for table in self.inputs]
        return runner.start_micro_batch_query(
            streams,
            lambda _, *batch_dfs: self.apply(*batch_dfs),
            self.checkpoint,
            interval,
        )


class StatefulStream(StreamJob):
    """Keeps bounded state in Spark's state store and commits each micro-batch's updates."""

    table_name: ClassVar[str]
    table_keys: ClassVar[Sequence[str]]
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = JournalTable(
            entries_of(warehouse, self.table_name), self.table_keys
        )

    @abstractmethod
    def track(self, *streams: DataFrame) -> DataFrame:
        """Build the stateful query over the input streams. It runs in update mode."""

    @abstractmethod
    def publish(self, updates_df: DataFrame, position: Position) -> None:
        """Idempotently commit one micro-batch's updates to the table at `position`."""

    def start(self, inbox_dir: str, interval: str | None = None) -> StreamingQuery:
        updates_df = self.track(
            *(self.watch(inbox_dir, table) for table in self.inputs)
        )
        writer = updates_df.writeStream.outputMode("update").foreachBatch(
            self._publish_once
        )
        with default_settings(self.spark, self.settings):
            return runner.start(writer, self.checkpoint, interval)

    def _publish_once(self, updates_df: DataFrame, batch_id: int) -> None:
        position = (batch_id + 1,)
        with temporary_steps():
            # Evaluate the micro-batch even if it was already committed, to advance the state store.
            materialized_df = materialize(updates_df)
            if self.table.position() < position:
                self.publish(materialized_df, position)


def split_by_range(df: DataFrame, by: Column | str, parts: int) -> list[DataFrame]:
    """Split `df` into equal-width ranges of `by`, a non-null integer or timestamp column."""
    split_column = F.col(by) if isinstance(by, str) else by
    min_value, max_value = df.agg(F.min(split_column), F.max(split_column)).first()
    if min_value is None:
        return [df] * parts
    splits = []
    for index in range(1, parts):
        upper_bound = min_value + (max_value - min_value) * index // parts
        splits.append(df.where(split_column <= upper_bound))
        df = df.where(split_column > upper_bound)
    return [*splits, df]


def _find_undelivered_rows(df: DataFrame, deliveries: Sequence[str]) -> DataFrame:
    """Return rows not in the `deliveries` paths, comparing only batches whose row counts differ."""
    if not deliveries:
        return df
    delivered_df = df.sparkSession.read.schema(df.schema).parquet(*deliveries)
    mismatched_df = (
        df.groupBy("batch_id")
        .count()
        .subtract(delivered_df.groupBy("batch_id").count())
    )
    batch_filter = partition_filter(F.col("batch_id"), mismatched_df.select("batch_id"))
    return materialize(
        df.where(batch_filter).exceptAll(delivered_df.where(batch_filter))
    )
