"""Predict which active accounts will be placed under review or suspended."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.decimals import null_to_zero
from blotter.functions.times import micros_between, to_micros, utc
from blotter.layers import accounts, inputs, trades
from blotter.sources.scratch import materialize
from blotter.sources.tables import Warehouse

MODEL_PATH = "models/review_risk"
HORIZON = timedelta(days=28)
# Training examples precede the cutoff by at least one horizon, so their labels are fully observed.
TRAINING_LAGS = tuple(HORIZON + timedelta(weeks=weeks) for weeks in (0, 2, 4))

_RISK_SCORES = range(1, 11)


def build_account_features(
    account_history: DataFrame, refined_trades: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Build point-in-time features and a label for each account active at each cutoff.

    The `flagged` label is true if a review or suspension began within the horizon. To avoid leakage,
    all other columns use only version start times and trades up to the cutoff, never end times.
    """
    cutoff = F.col("cutoff")
    horizon_micros = to_micros(HORIZON)
    exploded_cutoffs = F.explode(F.lit(list(cutoffs))).alias("cutoff")
    age_micros = micros_between("valid_from", cutoff)
    is_known = age_micros >= 0
    is_recent = age_micros.between(0, horizon_micros)
    is_restricted = F.col("status").isin(*accounts.RESTRICTED_STATUSES)
    risk = F.when(F.col("risk_score").isin(*_RISK_SCORES), F.col("risk_score"))
    # When versions share a start time, only the last has a nonzero validity interval.
    has_duration = ~F.col("valid_from").eqNullSafe(F.col("valid_to"))
    state = F.struct("valid_from", "status", risk.alias("risk"), "credit_limit")
    account_states = (
        account_history.dropna(subset=["account_id", "valid_from"])
        .select("*", exploded_cutoffs)
        .groupBy("account_id", "cutoff")
        .agg(
            F.max(F.when(is_known & has_duration, state)).alias("state"),
            F.avg(F.when(is_known, risk)).alias("mean_risk"),
            F.count_if(is_recent).alias("recent_changes"),
            F.count_if(is_known & is_restricted).alias("past_restrictions"),
            (
                F.count_if(is_restricted & age_micros.between(-horizon_micros, -1)) > 0
            ).alias("flagged"),
        )
        .where(F.col("state.status") == accounts.ACTIVE)
    )
    trading_activity = (
        trades.filter_valid(refined_trades)
        .select("*", exploded_cutoffs)
        .where(micros_between("trade_ts", cutoff).between(0, horizon_micros))
        .groupBy("account_id", "cutoff")
        .agg(
            F.count("*").alias("recent_trades"),
            F.sum("notional").alias("recent_notional"),
        )
    )
    return account_states.join(trading_activity, ["account_id", "cutoff"], "left")


def train_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression predicting `flagged` from `build_account_features` output."""
    training_data = examples.select(
        _feature_vector(), F.col("flagged").cast("double").alias("label")
    )
    # Add one all-zero example per class as a weak prior. This keeps the fit well defined when a
    # short history has only one class or no examples.
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(_feature_columns())))
    labels = examples.sparkSession.range(2, numPartitions=1)
    prior = labels.select(zero_vector, F.col("id").cast("double"))
    return LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(
        training_data.union(prior)
    )


def score(model: LogisticRegressionModel, account_features: DataFrame) -> DataFrame:
    """Return each account's predicted probability and actual label."""
    predictions = model.transform(
        account_features.select("account_id", "flagged", _feature_vector())
    )
    return predictions.select(
        "account_id", vector_to_array("probability")[1].alias("score"), "flagged"
    )


def account_review_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = utc(2026, 3, 1),
) -> DataFrame:
    """Train on earlier cutoffs, save the model, and score the accounts active at `cutoff`."""
    cutoffs = [cutoff, *(cutoff - lag for lag in TRAINING_LAGS)]
    layers = inputs.account_history(spark, data_dir), inputs.refined_trades(
        spark, data_dir
    )
    account_features = materialize(build_account_features(*layers, cutoffs))
    path = Warehouse(spark, warehouse_dir).path(MODEL_PATH)
    train_model(
        account_features.where(F.col("cutoff") < cutoff)
    ).write().overwrite().save(path)
    return score(
        LogisticRegressionModel.load(path),
        account_features.where(F.col("cutoff") == cutoff),
    )


def _feature_columns() -> list[Column]:
    risk = F.coalesce(
        "state.risk", "mean_risk", F.lit(sum(_RISK_SCORES) / len(_RISK_SCORES))
    )
    days_unchanged = micros_between("state.valid_from", "cutoff") / to_micros(
        timedelta(days=1)
    )
    activity_cols = [
        "recent_changes",
        "past_restrictions",
        "recent_trades",
        "recent_notional",
    ]
    return [
        risk,
        risk * risk,
        risk - F.coalesce("mean_risk", risk),
        F.log1p(days_unchanged),
        F.log1p(F.greatest("state.credit_limit", F.lit(0))),
        *(F.log1p(null_to_zero(name)) for name in activity_cols),
    ]


def _feature_vector() -> Column:
    return array_to_vector(F.array(*_feature_columns())).alias("features")
