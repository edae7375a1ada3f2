"""Split ordered groups that are too large for one task into slices of consecutive rows.

A window sorts each group in a single task, which becomes a straggler when, say, one account holds a
third of all rows. Partitioning by group and slice effectively range-partitions such hot groups.
Slice boundaries are sampled once and embedded in the plan as literals, so a task retried after
executor loss assigns every row to the same slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from blotter.session import shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.blotter.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 16_000
# Caps the sample size and the number of slice boundaries, regardless of input size.
MAX_SLICES = 32_768
SLICE_COLUMN = "_slice"

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
_BOUNDARY_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class SlicePartitioner:
    """Range partitioner for the hot groups of `df`, grouped by `keys` and ascending by `order_by`.

    The constructor eagerly counts and samples `df`. Rows that tie on `order_by` stay in the same
    slice, so end the sort order with a tiebreaker column.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self._order = list(order_by)
        self._group = F.xxhash64(*keys) if keys else F.lit(0)
        sort_keys_df = df.select(self._position({}).alias("position"))
        self._position_type = sort_keys_df.schema["position"].dataType
        self._hot_groups, self._cuts = _find_slice_boundaries(sort_keys_df)

    @property
    def has_cuts(self) -> bool:
        """Whether any group is large enough to be split."""
        return bool(self._cuts)

    @property
    def has_hot_ties(self) -> bool:
        """Whether enough rows share a single sort key to fill a slice."""
        return len(set(self._cuts)) < len(self._cuts)

    def in_hot_group(self) -> Column:
        """Return a predicate that is true for rows in a hot group."""
        return self._group.isin(self._hot_groups)

    def number(self, **overrides: Column) -> Column:
        """Return each row's slice index, using `overrides` in place of the named sort columns.

        The slices of a hot group are numbered consecutively. All other groups use slice 0.
        """
        if not self._cuts:
            return F.lit(0)
        bounds_json = F.lit(f"[{','.join(self._cuts)}]")
        bounds = F.sort_array(
            F.from_json(
                bounds_json, ArrayType(self._position_type), _BOUNDARY_JSON_OPTIONS
            )
        )
        slice_index = _bisect(bounds, len(self._cuts), self._position(overrides))
        return F.when(self.in_hot_group(), slice_index).otherwise(0)

    def _position(self, overrides: dict[str, Column]) -> Column:
        sort_cols = (
            overrides.get(name, F.col(name)).alias(name) for name in self._order
        )
        return F.struct(self._group.alias("_group"), *sort_cols)


def _find_slice_boundaries(sort_keys_df: DataFrame) -> tuple[list[int], list[str]]:
    """Return the hashes of groups larger than two slices, and their slice boundaries as JSON."""
    spark = sort_keys_df.sparkSession
    num_partitions = shuffle_partitions(spark)
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    row_count = sort_keys_df.count()
    rows_per_slice = max(
        min_slice_rows,
        row_count // min(MAX_SLICES, num_partitions * _SLICES_PER_PARTITION),
    )
    if row_count <= 2 * rows_per_slice:
        return [], []

    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    window = Window.partitionBy("group")
    boundaries = (
        sort_keys_df.sample(fraction=stride / rows_per_slice, seed=0)
        .withColumn("group", F.col("position._group"))
        .withColumn("number", F.row_number().over(window.orderBy("position")))
        .withColumn("sampled", F.count("*").over(window))
        .where((F.col("sampled") > 2 * stride) & (F.col("number") % stride == 0))
        .select(
            "group", F.to_json("position", _BOUNDARY_JSON_OPTIONS).alias("position")
        )
        .collect()
    )
    return sorted({row.group for row in boundaries}), [
        row.position for row in boundaries
    ]


def _bisect(bounds: Column, num_bounds: int, sort_key: Column) -> Column:
    """Count the sorted `bounds` that are less than or equal to `sort_key`, using binary search."""
    steps = F.array(
        *(F.lit(1 << power) for power in reversed(range(num_bounds.bit_length())))
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
