"""Impute missing trade currencies."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import utc
from blotter.layers import inputs, trades
from blotter.operators.joins import lookup
from blotter.sources.scratch import materialize
from blotter.sources.tables import Warehouse

SUGGESTIONS_TABLE = "suggestions/currency"

# Grouping keys, most predictive first, mapped to the minimum number of training trades required.
_MIN_SUPPORT_BY_KEYS = {("symbol", "venue"): 20, ("symbol",): 1, ("venue",): 20}


def suggest_currencies(training_trades: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `predicted_currency` and `confidence` to `targets`, based on `training_trades`.

    Each trade gets the most frequent currency of the first matching group with enough support,
    falling back to broader groups and finally to the global mode.
    """
    counts = materialize(training_trades.groupBy("symbol", "venue", "currency").count())
    candidates = []
    enriched_targets = targets
    for level, (keys, min_support) in enumerate(_MIN_SUPPORT_BY_KEYS.items()):
        candidates.append(F.col(f"_guess_{level}"))
        group_modes = _most_frequent_currency(
            counts, keys, min_support
        ).withColumnRenamed("guess", f"_guess_{level}")
        enriched_targets = lookup(enriched_targets, group_modes, keys)
    prediction = F.coalesce(
        *candidates, _most_frequent_currency(counts, [], needed=1).scalar()
    )
    return enriched_targets.select(*targets.columns, prediction.alias("_guess")).select(
        *targets.columns, "_guess.*"
    )


def currency_imputation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    training_cutoff: datetime = utc(2026, 3, 18),
) -> DataFrame:
    """Write suggestions for trades with no currency, and for a later holdout set for evaluation."""
    valid_trades = trades.filter_valid(inputs.refined_trades(spark, data_dir))
    dataset = materialize(
        valid_trades.select("trade_id", "symbol", "venue", "currency", "ingestion_ts")
    )
    is_training = F.isnotnull("currency") & (F.col("ingestion_ts") < training_cutoff)
    role = F.when(F.isnull("currency"), "MISSING").otherwise("HOLDOUT").alias("role")
    suggestions = suggest_currencies(
        dataset.where(is_training), dataset.where(~is_training)
    ).select("trade_id", role, "currency", "predicted_currency", "confidence")
    return Warehouse(spark, warehouse_dir).write(SUGGESTIONS_TABLE, suggestions)


def _most_frequent_currency(
    counts: DataFrame, keys: Sequence[str], needed: int
) -> DataFrame:
    """Return the most frequent currency as `guess` for each group with at least `needed` trades.

    Laplace smoothing lowers the confidence for small samples.
    """
    mode = F.max(F.struct("count", "currency"))
    confidence = (mode["count"] + 1) / (F.sum("count") + 2)
    prediction = F.struct(
        mode["currency"].alias("predicted_currency"), confidence.alias("confidence")
    )
    return (
        counts.groupBy(*keys, "currency")
        .agg(F.sum("count").alias("count"))
        .groupBy(*keys)
        .agg(F.when(F.sum("count") >= needed, prediction).alias("guess"))
    )
