"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: SortOrder, order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, with a 1-based rank in `rank_col`.

    Spark applies a `row_number` limit both before and after the shuffle (for limits up to 1000),
    so even a heavily skewed key shuffles at most `limit` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def first_per_key(df: DataFrame, keys: SortOrder, order_by: SortOrder) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Null is a valid key value."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def desc_nulls_last_order(columns: Sequence[str]) -> list[Column]:
    """Build descending, nulls-last sort expressions for `columns`."""
    return [F.desc(name) for name in columns]
