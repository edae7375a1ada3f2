"""Grouped totals maintained incrementally through insertions and retractions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.decimals import null_to_zero

# In a changeset, +1 marks an insertion and -1 marks a retraction.
SIGN_COLUMN = "_sign"
ROW_COUNT_COLUMN = "row_count"


def as_insertions(df: DataFrame) -> DataFrame:
    """Mark every row as an insertion."""
    return df.withColumn(SIGN_COLUMN, F.lit(1))


def as_retractions(df: DataFrame) -> DataFrame:
    """Mark every row as a retraction."""
    return df.withColumn(SIGN_COLUMN, F.lit(-1))


@dataclass(frozen=True)
class IncrementalTotals:
    """An incrementally maintained row count and named sums, grouped by `keys`.

    Each sum is stored with its non-null count, so it can revert to null when its last value is
    retracted. Use exact numeric types: decimals or integers.
    """

    keys: Sequence[str]
    sums: Mapping[str, Column]

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate plain rows into totals, or a signed changeset into net deltas."""
        sign = F.col(SIGN_COLUMN) if SIGN_COLUMN in df.columns else F.lit(1)
        measures = [F.sum(sign).alias(ROW_COUNT_COLUMN)]
        for name, value in self.sums.items():
            measures.append(
                null_to_zero(F.sum(F.when(sign > 0, value).otherwise(-value))).alias(
                    name
                )
            )
            measures.append(
                F.sum(sign * value.isNotNull().cast("int")).alias(f"{name}_terms")
            )
        return df.groupBy(*self.keys).agg(*measures)

    def changes(self, current_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Return the signed changeset that applies `delta_df` to the totals in `current_df`.

        Each changed group is retracted and then reinserted, unless it has no rows left.
        """
        measures = [field for field in delta_df.schema if field.name not in self.keys]
        combined_df = current_df.withColumn("_held", F.lit(True)).unionByName(
            delta_df, allowMissingColumns=True
        )

        def sum_measures(condition: Column) -> Column:
            sums = (
                null_to_zero(F.sum(F.when(condition, F.col(field.name))))
                for field in measures
            )
            return F.struct(
                *(s.cast(f.dataType).alias(f.name) for s, f in zip(sums, measures))
            )

        def build_change(sign: int, state_col: str) -> Column:
            return F.struct(
                F.lit(sign).alias(SIGN_COLUMN), F.col(state_col).alias("_state")
            )

        return (
            combined_df.groupBy(*self.keys)
            .agg(
                sum_measures(F.col("_held")).alias("_before"),
                sum_measures(F.lit(True)).alias("_after"),
            )
            .where(F.col("_before") != F.col("_after"))
            .select(
                *self.keys,
                F.inline(
                    F.array(build_change(-1, "_before"), build_change(1, "_after"))
                ),
            )
            .select(*self.keys, "_state.*", SIGN_COLUMN)
            .where(F.col(ROW_COUNT_COLUMN) > 0)
        )


def non_null_count(name: str) -> Column:
    """Return the number of non-null values in the named `IncrementalTotals` sum."""
    return F.col(f"{name}_terms")


def nullable_sum(name: str) -> Column:
    """Return the named `IncrementalTotals` sum, or null if it has no non-null values, as in SQL."""
    return F.when(non_null_count(name) > 0, F.col(name)).alias(name)
