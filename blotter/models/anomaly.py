"""Score trades for anomalies relative to their account's usual behavior.

Each signal is a surprisal in nats, so signals are additive. Account profiles use leave-one-out
estimates smoothed with a global prior, so neither a first trade nor a single outlier defines the
account's baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.compare import first_matching_label
from blotter.functions.decimals import null_to_zero
from blotter.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from blotter.layers import accounts, inputs, trades
from blotter.operators.joins import lookup
from blotter.sources.scratch import materialize

BEHAVIOR_FEATURES = ("hour", "symbol", "venue")
SIGNALS = ("size", *BEHAVIOR_FEATURES, "limit")

# Weight of the global prior, as a pseudocount of trades per account.
_PRIOR_TRADES = 10
# Keeps the variance of log sizes positive when all trades are the same size.
_MIN_VARIANCE = 1e-4


def build_behavior_profiles(trade_features: DataFrame) -> DataFrame:
    """Compute each feature's surprisal per account and observed `BEHAVIOR_FEATURES` combination.

    Rows also include the count, sum and sum of squares of the account's log sizes, including the
    prior. Trades are scanned once; all later steps use the smaller aggregate.
    """
    log_size = F.col("_size")
    feature_stats = materialize(
        trade_features.groupBy("account_id", *BEHAVIOR_FEATURES).agg(
            F.count("*").alias("_trades"),
            F.count(log_size).alias("_sizes"),
            null_to_zero(F.sum(log_size)).alias("_size_sum"),
            null_to_zero(F.sum(log_size**2)).alias("_size_squares"),
        )
    )
    moment_cols = ("_sizes", "_size_sum", "_size_squares")
    global_totals = feature_stats.agg(
        *(F.sum(name).alias(name) for name in ("_trades", *moment_cols))
    ).first()
    prior_scale = _PRIOR_TRADES / (global_totals["_sizes"] or 1)
    account_stats = feature_stats.groupBy("account_id").agg(
        (F.sum("_trades") - 1 + _PRIOR_TRADES).alias("_others"),
        *(
            (F.sum(name) + (global_totals[name] or 0) * prior_scale).alias(name)
            for name in moment_cols
        ),
    )
    profiles = lookup(
        feature_stats.select("account_id", *BEHAVIOR_FEATURES),
        account_stats,
        ["account_id"],
    )
    for feature in BEHAVIOR_FEATURES:
        weights = _smoothed_counts(feature_stats, feature, global_totals["_trades"])
        surprisal = F.log(F.col("_others") / F.col("_weight"))
        profiles = lookup(profiles, weights, ["account_id", feature]).withColumn(
            f"_{feature}", surprisal
        )
        profiles = profiles.drop("_weight")
    return profiles.drop("_others")


def score_trades(refined_trades: DataFrame, account_history: DataFrame) -> DataFrame:
    """Return each valid trade with its per-signal surprisal, total score and strongest signal.

    The size signal uses the log notional. The limit signal measures how far the notional exceeds
    the credit limit in effect at trade time. Both inputs are scanned more than once.
    """
    hour = F.floor(
        F.pmod(F.unix_seconds("trade_ts"), SECONDS_PER_DAY) / SECONDS_PER_HOUR
    )
    output_cols = ["trade_id", "account_id", "trade_ts", "symbol", "venue", "notional"]
    log_size = F.log1p("notional")
    trade_features = trades.filter_valid(refined_trades).select(
        *output_cols, hour.alias("hour"), log_size.alias("_size")
    )
    enriched_trades = accounts.with_account_state(
        trade_features, account_history, ["status", "credit_limit"]
    )

    log_limit_ratio = F.col("_size") - F.log1p(F.greatest("credit_limit", F.lit(0)))
    surprisals = {
        "size": _size_anomaly_score(),
        **{feature: F.col(f"_{feature}") for feature in BEHAVIOR_FEATURES},
        "limit": F.when(F.isnotnull("credit_limit"), log_limit_ratio),
    }
    scored_trades = lookup(
        enriched_trades,
        build_behavior_profiles(trade_features),
        ["account_id", *BEHAVIOR_FEATURES],
    ).select(
        *output_cols,
        "status",
        *(
            F.greatest(surprisals[name], F.lit(0.0)).alias(f"{name}_surprise")
            for name in SIGNALS
        ),
    )
    signal_scores = {name.upper(): F.col(f"{name}_surprise") for name in SIGNALS}
    max_score = F.greatest(*signal_scores.values())
    main_reason = first_matching_label(
        {name: score == max_score for name, score in signal_scores.items()}
    )
    return scored_trades.withColumns(
        {"anomaly_score": sum(signal_scores.values()), "main_reason": main_reason}
    )


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid trade by its size, hour, symbol, venue and credit utilization."""
    required_cols = ["symbol", "venue", "notional"]
    return score_trades(*inputs.load_trades_and_history(spark, data_dir, required_cols))


def _smoothed_counts(
    feature_stats: DataFrame, feature: str, total_trades: int | None
) -> DataFrame:
    """Return leave-one-out trade counts per account and feature value, smoothed with the prior."""
    trade_count = F.sum("_trades")
    account_counts = feature_stats.groupBy("account_id", feature).agg(
        trade_count.alias("_trades")
    )
    global_shares = feature_stats.groupBy(feature).agg(
        (trade_count / F.lit(total_trades)).alias("_share")
    )
    weight = F.col("_trades") - 1 + F.col("_share") * _PRIOR_TRADES
    return lookup(account_counts, global_shares, [feature]).select(
        "account_id", feature, weight.alias("_weight")
    )


def _size_anomaly_score() -> Column:
    """Return half the squared z-score of the log size, relative to the account's other trades."""
    log_size = F.col("_size")
    other_count = F.col("_sizes") - 1
    mean = (F.col("_size_sum") - log_size) / other_count
    mean_square = (F.col("_size_squares") - log_size**2) / other_count
    return (log_size - mean) ** 2 / (
        2 * F.greatest(mean_square - mean**2, F.lit(_MIN_VARIANCE))
    )
