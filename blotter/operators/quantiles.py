"""Exact percentiles without collecting all of a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.ordered import GroupSum, OrderedGroups, SumBefore
from blotter.sources.scratch import materialize


def count_frequencies(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each value per key as `count`, and materialize the result."""
    return materialize(df.groupBy(*keys, value_col).count())


def exact_percentiles(
    frequencies_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute each key's non-null count n and named percentiles from `count_frequencies` output.

    Uses the nearest-rank method: percentile p is the value at rank ceil(p * n / 100) in ascending
    order. Ranks come from a cumulative count, so each distinct value needs only one row.
    """
    count = F.col("count")
    groups = OrderedGroups.of(
        frequencies_df.where(F.isnotnull(value_col)), keys, [value_col]
    )
    ranked_df = groups.scan(_below=SumBefore(count), _all=GroupSum(count)).rows
    scaled_rank = (F.col("_below") + count) * 100
    return ranked_df.groupBy(*keys).agg(
        F.sum(count).alias("count"),
        *(
            F.min(
                F.when(scaled_rank >= F.col("_all") * percentile, F.col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
