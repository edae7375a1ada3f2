"""Cluster accounts into peer groups by trading behavior."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.layers import inputs
from blotter.layers.trades import BUY, filter_bookable
from blotter.session import run_concurrently
from blotter.sources.scratch import materialize

FEATURES = ("log_trades", "mean_log_notional", "buy_share", "log_symbols")


def build_trading_features(refined_trades: DataFrame) -> DataFrame:
    """Compute per-account features for trade count, trade size, buy share and distinct symbols."""
    return (
        filter_bookable(refined_trades)
        .groupBy("account_id")
        .agg(
            F.log(F.count("*")).alias("log_trades"),
            F.avg(F.log1p("notional")).alias("mean_log_notional"),
            F.avg((F.col("side") == BUY).cast("double")).alias("buy_share"),
            F.log(F.count_distinct("symbol")).alias("log_symbols"),
        )
    )


def assign_segments(
    account_features: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add a `segment` by k-means on standardized features, using the lowest-cost of `num_runs` fits."""
    dataset = materialize(account_features)
    feature_stats = dataset.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES)
    ).first()
    if feature_stats[0][0] is None:
        return dataset.withColumn("segment", F.lit(0))

    # A standard deviation this small is floating-point noise in a constant feature.
    scaled_features = [
        (F.col(name) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    points = dataset.withColumn("features", array_to_vector(F.array(*scaled_features)))
    estimators = (
        KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01, predictionCol="segment")
        for seed in range(num_runs)
    )
    models = run_concurrently(
        dataset.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the trading accounts into four segments, as peer groups for exposure review."""
    return assign_segments(
        build_trading_features(inputs.refined_trades(spark, data_dir))
    )
