"""Stratified sampling of trades for manual audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.layers import inputs
from blotter.layers.trades import trade_date
from blotter.operators.sampling import stratified_sample
from blotter.sources.scratch import materialize


def draw_sample(
    refined: DataFrame, one_in_n: int = 100, min_per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Sample trades at a rate of 1 / `one_in_n`, stratified by validation status and month.

    Each stratum contributes at least `min_per_stratum` trades, or all of them if it has fewer.
    """

    def compute_sample_size(row_count: Column) -> Column:
        return F.least(
            row_count, F.greatest(F.lit(min_per_stratum), F.ceil(row_count / one_in_n))
        )

    month = F.trunc(trade_date(), "month").alias("trade_month")
    candidates = refined.where(F.isnotnull("trade_id")).select(
        "trade_id", "validation_status", month, "account_id", "notional", "source_file"
    )
    strata = ["validation_status", "trade_month"]
    return stratified_sample(
        materialize(candidates), strata, "trade_id", compute_sample_size, seed
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample, stratified so that rare statuses are represented."""
    return draw_sample(inputs.refined_trades(spark, data_dir))
