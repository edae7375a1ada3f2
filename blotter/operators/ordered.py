"""Skew-tolerant running sums and lag/lead values over ordered groups.

Normal-sized groups always use a single window. Hot groups are materialized separately and split
into slices. Each slice is windowed independently, and one summary row per slice propagates results
across slice boundaries. The boundaries affect only how work is distributed; results are exact.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from blotter.functions.decimals import null_to_zero
from blotter.operators.joins import lookup
from blotter.operators.slices import SLICE_COLUMN, SlicePartitioner
from blotter.sources.scratch import materialize


@dataclass(frozen=True)
class Scan(ABC):
    """A window computation over `value` that can be evaluated per slice and then combined."""

    value: Column

    @abstractmethod
    def over(self, window: WindowSpec, order_by: Sequence[str]) -> Column:
        """Build the window expression, used both within a slice and across slice summaries."""

    @abstractmethod
    def summarize(self, sort_key: Column) -> Column:
        """Build the aggregate expression that reduces a slice to a single summary value."""

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        """Merge a row's within-slice result with the result computed across slices."""
        return F.coalesce(within_slice, across_slices)


class PreviousNonNull(Scan):
    """The last non-null value before the current row."""

    def over(self, window: WindowSpec, order_by: Sequence[str]) -> Column:
        preceding = window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(self.value, ignorenulls=True).over(preceding)

    def summarize(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))


class NextValue(Scan):
    """The value in the next row. `value` must not be null; wrap nullable values in a struct."""

    def over(self, window: WindowSpec, order_by: Sequence[str]) -> Column:
        return F.lead(self.value).over(window.orderBy(*order_by))

    def summarize(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)


class SumBefore(Scan):
    """The sum over all preceding rows, or 0 for the first row."""

    def over(self, window: WindowSpec, order_by: Sequence[Column | str]) -> Column:
        preceding = window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
        return null_to_zero(F.sum(self.value).over(preceding))

    def summarize(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        return within_slice + null_to_zero(across_slices)


class SumAfter(SumBefore):
    """The sum over all following rows, or 0 for the last row."""

    def over(self, window: WindowSpec, order_by: Sequence[Column | str]) -> Column:
        # Spark recomputes an unbounded-following frame for every row. Reversing the sort gives an
        # expanding frame, which is computed incrementally.
        return super().over(window, [F.desc(name) for name in order_by])


class GroupSum(Scan):
    """The sum over the whole group."""

    def over(self, window: WindowSpec, order_by: Sequence[str]) -> Column:
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        return F.sum(self.value).over(
            window.orderBy(*order_by).rowsBetween(*full_frame)
        )

    def summarize(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        return F.coalesce(across_slices, within_slice)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order` (ascending, nulls first). Create with `of`."""

    ordinary: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: DataFrame | None = None
    has_hot_ties: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group `df` and split groups that are too large for one task; see `SlicePartitioner`.

        `df` is read more than once, so pass a materialized table or a projection of one.
        """
        partitioner = SlicePartitioner(df, keys, order_by)
        if not partitioner.has_cuts:
            return cls(df, tuple(keys), tuple(order_by))
        is_hot = partitioner.in_hot_group()
        hot_df = df.where(is_hot).withColumn(SLICE_COLUMN, partitioner.number())
        return cls(
            df.where(~is_hot),
            tuple(keys),
            tuple(order_by),
            hot_df,
            partitioner.has_hot_ties,
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added by scans."""
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop(SLICE_COLUMN))

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by `condition`. Later scans reuse the shuffle and sort of earlier ones."""
        return self._with_both(lambda df: df.where(condition))

    def drop(self, *columns: str) -> OrderedGroups:
        """Drop the given columns."""
        return self._with_both(lambda df: df.drop(*columns))

    def ignoring_copies(self) -> OrderedGroups:
        """Allow deduplication. Use only when duplicate rows do not affect the result.

        Identical rows cannot be split across slices, so hot groups are deduplicated up front if
        enough rows tie to fill a slice.
        """
        return replace(self, hot=self.hot.distinct()) if self.has_hot_ties else self

    def reordered(self, df: DataFrame, order_by: Sequence[str]) -> OrderedGroups:
        """Return the same groups in a new sort order. `df` must map one-to-one to these rows."""
        if self.hot is not None:
            return OrderedGroups.of(materialize(df), self.keys, order_by)
        return OrderedGroups(df, self.keys, tuple(order_by))

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column for each named scan."""
        hot_df = (
            None
            if self.hot is None
            else self._scan_slices(materialize(self.hot), scans)
        )
        ordinary_df = _apply_window_scans(self.ordinary, self.keys, self.order, scans)
        return replace(self, ordinary=ordinary_df, hot=hot_df)

    def _scan_slices(self, hot_df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Run the scans within each slice and combine the results across slices.

        `hot_df` is read twice. It must be materialized so chained scans do not double the plan.
        """
        slice_keys = (*self.keys, SLICE_COLUMN)
        summary_cols = {name: f"_outside_{name}" for name in scans}
        sort_key = F.struct(*self.order)
        summary_df = hot_df.groupBy(*slice_keys).agg(
            *(
                scan.summarize(sort_key).alias(summary_cols[name])
                for name, scan in scans.items()
            )
        )
        summary_scans = {
            summary_cols[name]: replace(scan, value=F.col(summary_cols[name]))
            for name, scan in scans.items()
        }
        # One row per slice of a hot group, so `slices.MAX_SLICES` bounds the broadcast size.
        cross_slice_df = F.broadcast(
            _apply_window_scans(summary_df, self.keys, [SLICE_COLUMN], summary_scans)
        )
        joined_df = lookup(
            _apply_window_scans(hot_df, slice_keys, self.order, scans),
            cross_slice_df,
            slice_keys,
        )
        results = {
            name: scan.combine(F.col(name), F.col(summary_cols[name]))
            for name, scan in scans.items()
        }
        return joined_df.withColumns(results).drop(*summary_cols.values())

    def _with_both(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        hot_df = None if self.hot is None else transform(self.hot)
        return replace(self, ordinary=transform(self.ordinary), hot=hot_df)


def _apply_window_scans(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {name: scan.over(window, order_by) for name, scan in scans.items()}
    )
