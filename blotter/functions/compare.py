"""Column expressions for comparing rows and labeling mismatches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.decimals import null_to_zero


def row_hash(columns: Sequence[str]) -> Column:
    """Return a null-aware 64-bit hash of the given columns.

    Spark's hash skips nulls, so (null, a) and (a, null) would collide. Each value is therefore
    preceded by a null flag.
    """
    return F.xxhash64(
        *(part for name in columns for part in (F.isnull(name), F.col(name)))
    )


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate that sums the row hashes, or 0 for empty input.

    The checksum is order-independent but sensitive to duplicates. The 38-digit sum cannot
    overflow below 10**19 rows.
    """
    return null_to_zero(F.sum(row_hash(columns).cast("decimal(38,0)")))


def has_multiple_values(column: str) -> Column:
    """Return an aggregate that is true if a group has multiple distinct values, including null."""
    has_nulls = F.count(column) < F.count("*")
    return (F.count(column) > 0) & (has_nulls | (F.min(column) != F.max(column)))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions, in order, as a comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )
