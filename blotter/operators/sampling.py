"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.joins import lookup

# Each stratum is divided into at most 2**16 hash buckets for counting.
_BAND_BITS = 16


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_col: str,
    sample_size: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Sample exactly `sample_size(n)` of each stratum's n rows; add stratum_rows and sample_rows.

    Selects the rows with the lowest hashes of `id_col`, which must be unique. Row counts per hash
    bucket identify the buckets that contain sampled rows, so only those are sorted, each in its
    own window partition. `df` is read twice.
    """
    row_hash = F.xxhash64(F.lit(seed), id_col)
    bucketed_df = df.withColumn("_band", F.shiftright(row_hash, 64 - _BAND_BITS))
    stratum_window = Window.partitionBy(*strata)
    selected_buckets_df = (
        bucketed_df.groupBy(*strata, "_band")
        .agg(F.count("*").alias("_n"))
        .withColumn("stratum_rows", F.sum("_n").over(stratum_window))
        .withColumn(
            "_lower", F.sum("_n").over(stratum_window.orderBy("_band")) - F.col("_n")
        )
        .withColumn("sample_rows", sample_size(F.col("stratum_rows")).cast("bigint"))
        .where(F.col("_lower") < F.col("sample_rows"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*strata, "_band").orderBy(row_hash, id_col)
    )
    return (
        lookup(bucketed_df, selected_buckets_df, [*strata, "_band"], "inner")
        .withColumn("_place", F.col("_lower") + rank_in_bucket)
        .where(F.col("_place") <= F.col("sample_rows"))
        .select(*df.columns, "stratum_rows", "sample_rows")
    )
