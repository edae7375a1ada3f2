"""Time travel over two plain tables: a data table tagged with `batch_id`, and a commit log.

The log has one row per version: batch_id, committed_at and operation. An overwrite supersedes all
earlier loads; a restore reverts to the snapshot of `restored_version`; any other operation
appends. A load missing from the log is uncommitted and is never visible.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.decimals import null_to_zero
from blotter.operators.joins import salted_lookup
from blotter.operators.ordered import OrderedGroups, PreviousNonNull, SumBefore
from blotter.operators.schema import add_missing_columns
from blotter.sources.scratch import materialize

APPEND = "append"
OVERWRITE = "overwrite"
RESTORE = "restore"
_MAX_BROADCAST_LOADS = 5_000_000


class UnknownVersionError(ValueError):
    """A version was never committed, or is no longer retained."""


class VersionLog:
    """Query interface for a commit log. Versions below `retained_from` can no longer be read."""

    def __init__(self, entries: DataFrame, retained_from: int | None = None) -> None:
        self.entries = add_missing_columns(
            entries, {"restored_version": F.lit(None).cast("bigint")}
        )
        self.retained_from = retained_from

    def latest(self) -> int:
        """Return the latest version."""
        return self._one(self.entries, F.max("batch_id"), "the log is empty")

    def nth(self, n: int) -> int:
        """Return the `n`-th oldest version, or the newest if there are fewer than `n`."""
        oldest = self.entries.orderBy("batch_id").limit(n)
        return self._one(oldest, F.max("batch_id"), "the log is empty")

    def nth_newest(self, n: int) -> int:
        """Return the `n`-th newest version, or the oldest if there are fewer than `n`."""
        newest = self.entries.orderBy(F.desc("batch_id")).limit(n)
        return self._one(newest, F.min("batch_id"), "the log is empty")

    def at_time(self, instant: datetime) -> int:
        """Return the highest version committed at or before `instant`."""
        committed = self.entries.where(F.col("committed_at") <= instant)
        return self._one(
            committed, F.max("batch_id"), f"nothing had committed at {instant}"
        )

    def before_last_overwrite(self) -> int:
        """Return the version preceding the last overwrite, or the latest if there is none."""
        overwrites = self.entries.where(F.col("operation") == OVERWRITE)
        last_overwrite = overwrites.agg(F.max("batch_id")).first()[0]
        previous = F.max(
            F.when(F.col("batch_id") < F.lit(last_overwrite), F.col("batch_id"))
        )
        return self._one(
            self.entries, F.coalesce(previous, F.max("batch_id")), "the log is empty"
        )

    def read(self, df: DataFrame, version: int) -> DataFrame:
        """Return the rows visible at `version`, pushing the `batch_id` filter down to the scan."""
        return self.committed(df.where(self.reaches(version)))

    def committed(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to committed loads."""
        loads = self.entries.where(F.isnull("restored_version")).select("batch_id")
        if self._size <= _MAX_BROADCAST_LOADS:
            return df.join(F.broadcast(loads), "batch_id", "left_semi").select(
                *df.columns
            )
        return salted_lookup(
            df, loads, ["batch_id"], F.to_json(F.struct("*")), "left_semi"
        )

    def reaches(self, version: int) -> Column:
        """Return a `batch_id` predicate for loads visible at `version`, assuming they committed."""
        if self.retained_from is not None and version < self.retained_from:
            raise UnknownVersionError(f"version {version} has expired")
        return self._reaches(version)

    def reached_since(self, version: int) -> DataFrame:
        """Return the `batch_id` of each logged load visible at `version` or any later version."""
        ranges = self._stretches(self.entries.withColumn("added_rows", F.lit(0)))
        visible_ranges = _resolve_restored_ranges(
            ranges.where(F.col("batch_id") >= version), ranges
        )
        range_ends = visible_ranges.groupBy("start").agg(
            F.max("batch_id").alias("_furthest")
        )
        visible_loads = ranges.join(range_ends, "start").where(
            F.col("batch_id") <= F.col("_furthest")
        )
        return visible_loads.select("batch_id")

    def history(self, df: DataFrame) -> DataFrame:
        """Return one row per version, newest first, with its parent, added rows and total rows."""
        load_counts = df.groupBy("batch_id").agg(F.count("*").alias("added_rows"))
        written_rows = null_to_zero(
            F.when(F.isnull("restored_version"), F.col("added_rows"))
        )
        with_counts = self.entries.join(load_counts, "batch_id", "left").withColumn(
            "added_rows", written_rows
        )
        added_rows = F.nvl2("restored_version", "total_rows", "added_rows")
        count_columns = added_rows.alias("added_rows"), "total_rows"
        return (
            self._with_totals(self._stretches(with_counts))
            .withColumnRenamed("batch_id", "snapshot_id")
            .select(
                "committed_at", "snapshot_id", "parent_id", "operation", *count_columns
            )
            .orderBy(F.desc("committed_at"), F.desc("snapshot_id"))
        )

    def _with_totals(self, ranges: DataFrame) -> DataFrame:
        if self.entries.where(F.isnotnull("restored_version")).isEmpty():
            return ranges.withColumn("total_rows", F.col("stretch_rows"))
        by_version = _resolve_restored_ranges(ranges, ranges).groupBy(
            F.expr("version AS batch_id")
        )
        return ranges.join(
            by_version.agg(F.sum("stretch_rows").alias("total_rows")), "batch_id"
        )

    @cached_property
    def _size(self) -> int:
        return self.entries.count()

    @staticmethod
    def _stretches(entries: DataFrame) -> DataFrame:
        """Add the `start` of each version's append range and the running row count within it."""
        boundary = F.when(
            _is_overwrite_or_restore(),
            F.struct("batch_id", "restored_version", "_earlier"),
        )
        versions = (
            OrderedGroups.of(materialize(entries), [], ["batch_id"])
            .scan(
                parent_id=PreviousNonNull(F.col("batch_id")),
                _earlier=SumBefore(F.col("added_rows")),
            )
            .scan(_opening=PreviousNonNull(boundary))
            .rows
        )
        start = F.coalesce(boundary, "_opening")
        rows_since_start = (
            F.col("_earlier") + F.col("added_rows") - null_to_zero(start["_earlier"])
        )
        start_struct = F.struct(
            start["batch_id"].alias("first"), start["restored_version"].alias("shows")
        )
        return versions.withColumns(
            {"start": start_struct, "stretch_rows": rows_since_start}
        )

    def _reaches(self, version: int) -> Column:
        batch_id = F.col("batch_id")
        bounds = (
            self.entries.where(batch_id <= version)
            .agg(
                F.max(batch_id).alias("version"),
                F.max(
                    F.when(
                        _is_overwrite_or_restore(),
                        F.struct(batch_id, "restored_version"),
                    )
                ).alias("start"),
            )
            .first()
        )
        if bounds.version != version:
            raise UnknownVersionError(f"version {version} is not in the log")
        if bounds.start is None:
            return batch_id <= version
        in_range = batch_id.between(bounds.start.batch_id, version)
        if bounds.start.restored_version is None:
            return in_range
        return in_range | self._reaches(bounds.start.restored_version)

    @staticmethod
    def _one(entries: DataFrame, agg_expr: Column, otherwise: str) -> int:
        version = entries.agg(agg_expr).first()[0]
        if version is None:
            raise UnknownVersionError(otherwise)
        return version


def _is_overwrite_or_restore() -> Column:
    return (F.col("operation") == OVERWRITE) | F.isnotnull("restored_version")


def _resolve_restored_ranges(versions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each given version's own append range and the ranges it inherits through restores.

    All restores are resolved together, so there is one join per level of nested restores.
    """
    columns = ["version", "batch_id", "start", "stretch_rows"]
    resolved = frontier = versions.withColumn("version", F.col("batch_id")).select(
        *columns
    )
    target_columns = "version", F.col("start.shows").alias("batch_id")
    while not (targets := frontier.select(*target_columns).dropna()).isEmpty():
        frontier = materialize(targets.join(ranges, "batch_id").select(*columns))
        resolved = resolved.unionByName(frontier)
    return resolved
