"""Forecast daily trade counts for validating load volumes."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.decimals import null_to_zero
from blotter.layers import inputs
from blotter.layers.trades import trade_date, filter_valid
from blotter.sources.scratch import materialize

# A symbol's own weekly seasonality outweighs the market prior once it has more trades than this.
_PRIOR_TRADES = 2_000


def count_daily_trades(refined_trades: DataFrame) -> DataFrame:
    """Return the `count` of valid trades per symbol and UTC date."""
    return (
        filter_valid(refined_trades, having=["symbol", "trade_ts"])
        .groupBy("symbol", trade_date())
        .count()
    )


def forecast_counts(
    daily_counts: DataFrame, first_day: date, last_day: date, days_ahead: int
) -> DataFrame:
    """Forecast daily counts per symbol after `last_day`, with the mean baseline and actual counts.

    The model multiplies the symbol's level by a weekday share. Shares are shrunk towards the market
    shares to stabilize them for thinly traded symbols. `daily_counts` is scanned more than once.
    """
    training_days = [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
    days_per_weekday = Counter(day.weekday() for day in training_days)
    training_counts = daily_counts.where(
        F.col("trade_date").between(first_day, last_day)
    )

    def sum_for_weekday(weekday: int) -> Column:
        return null_to_zero(
            F.sum(F.when(F.weekday("trade_date") == weekday, F.col("count")))
        )

    weekday_totals = [sum_for_weekday(weekday) for weekday in range(7)]
    market_shares = training_counts.agg(
        F.array(*(F.try_divide(n, F.sum("count")) for n in weekday_totals))
    ).scalar()
    symbol_totals = training_counts.groupBy("symbol").agg(
        F.array(*weekday_totals).alias("_week"), F.sum("count").alias("_trades")
    )

    forecast_dates = F.sequence(
        *(F.lit(last_day + timedelta(days=n)) for n in (1, days_ahead))
    )
    weekday = F.weekday("forecast_date")
    trade_count = F.col("_trades")
    smoothed_share = (
        F.get("_week", weekday) + F.get(market_shares, weekday) * _PRIOR_TRADES
    ) / (trade_count + _PRIOR_TRADES)
    weekday_occurrences = F.get(
        F.lit([days_per_weekday[day] for day in range(7)]), weekday
    )
    baseline = trade_count / len(training_days)
    predicted = F.coalesce(
        F.try_divide(trade_count * smoothed_share, weekday_occurrences), baseline
    )
    actuals = daily_counts.select(
        "symbol", F.col("trade_date").alias("forecast_date"), "count"
    )
    return (
        symbol_totals.withColumn("forecast_date", F.explode(forecast_dates))
        .join(actuals, ["symbol", "forecast_date"], "left")
        .select(
            "symbol",
            "forecast_date",
            predicted.alias("predicted_count"),
            baseline.alias("baseline_count"),
            null_to_zero("count").alias("actual_count"),
        )
    )


def symbol_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 1, 1),
    last_day: date = date(2026, 3, 17),
    days_ahead: int = 14,
) -> DataFrame:
    """Train on trades from `first_day` to `last_day` and forecast the next `days_ahead` days."""
    daily_counts = materialize(
        count_daily_trades(inputs.refined_trades(spark, data_dir))
    )
    return forecast_counts(daily_counts, first_day, last_day, days_ahead)
