"""Parquet tables that are overwritten in full, and the warehouse folder that contains them."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.files import exists, join_path, read_text, write_text
from blotter.sources.scratch import resolve_output_folder

logger = logging.getLogger(__name__)

BRONZE_TRADES = "bronze/trades"
BRONZE_ACCOUNT_EVENTS = "bronze/account_events"
SILVER_TRADES = "silver/trades"
SILVER_ACCOUNT_HISTORY = "silver/account_scd2"
GOLD_DAILY_SUMMARY = "gold/daily_trade_summary"
GOLD_ACCOUNT_POSITIONS = "gold/account_position_summary"
AUDIT_RESULTS = "audit/reconciliation_results"
LAYER_TABLES = (
    BRONZE_TRADES,
    BRONZE_ACCOUNT_EVENTS,
    SILVER_TRADES,
    SILVER_ACCOUNT_HISTORY,
    GOLD_DAILY_SUMMARY,
    GOLD_ACCOUNT_POSITIONS,
    AUDIT_RESULTS,
)

# The marker file that Spark adds to a folder as the last step of a write.
_COMMIT_MARKER = "_SUCCESS"
_WRITE_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_OWNER_MARKER = "_keeper"


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or the job that wrote it did not complete."""


def replace_folder(path: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
    """Overwrite `path` with `df` as Parquet, writing `_SUCCESS` regardless of cluster config."""
    writer = df.write.options(
        **{_WRITE_MARKER_OPTION: True}, partitionOverwriteMode="static"
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    logger.info("stored %s", path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the last `replace_folder` on `path` completed."""
    return exists(spark, join_path(path, _COMMIT_MARKER))


def mark_committed(spark: SparkSession, path: str) -> None:
    """Add the commit marker to a folder whose parts were written separately."""
    if not is_committed(spark, path):
        write_text(spark, join_path(path, _COMMIT_MARKER), "")


class Warehouse:
    """A folder or URI containing named Parquet tables. Defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return join_path(self.folder, name)

    def keeper(self) -> str | None:
        """Return the job type that owns the layer tables, if any."""
        marker_path = self.path(_OWNER_MARKER)
        return (
            read_text(self.spark, marker_path)
            if exists(self.spark, marker_path)
            else None
        )

    def claim(self, owner: str) -> None:
        """Reserve the layer tables for one job type, since each uses its own storage layout."""
        current_owner = self.keeper()
        if current_owner is None:
            write_text(self.spark, self.path(_OWNER_MARKER), owner)
        elif current_owner != owner:
            raise ValueError(
                f"{self.folder} is kept by {current_owner}, not by {owner}"
            )

    def is_complete(self, name: str) -> bool:
        """Return whether the last write to a table completed."""
        return is_committed(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back, so downstream steps do not recompute it."""
        replace_folder(self.path(name), df)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table, raising `IncompleteTableError` rather than returning partial data."""
        if not self.is_complete(name):
            raise IncompleteTableError(f"no complete table at {self.path(name)}")
        return self.spark.read.parquet(self.path(name))
