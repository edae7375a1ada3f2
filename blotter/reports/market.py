"""Trading activity and price reports per symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.decimals import (
    PRICE_TYPE,
    UNITS_TYPE,
    null_to_zero,
    ratio_half_up,
    total,
    compute_notional,
)
from blotter.layers import inputs
from blotter.layers.trades import (
    BUY,
    SELL,
    TRADE_ORDER,
    amount_for_side,
    sign_by_side,
    trade_date,
    filter_valid,
)
from blotter.operators.joins import lookup
from blotter.sources.scratch import materialize

MARKET_KEYS = ("symbol", "currency")
MARKET_DAY_KEYS = (*MARKET_KEYS, "trade_date")


def aggregate_across_sides(daily: DataFrame) -> DataFrame:
    """Aggregate the daily summary across sides to one row per date, symbol and currency."""
    return daily.groupBy("trade_date", "symbol", "currency").agg(
        F.sum("trade_count").alias("trade_count"),
        total("gross_notional").alias("gross_notional"),
        total("net_signed_notional").alias("net_signed_notional"),
    )


def daily_symbol_notional(
    spark: SparkSession, data_dir: str, from_warehouse: str | None = None
) -> DataFrame:
    """Report trade count and notional, grouped and sorted by date, symbol and currency."""
    by_symbol = aggregate_across_sides(
        inputs.daily_summary(spark, data_dir, from_warehouse)
    )
    return by_symbol.orderBy("trade_date", "symbol", "currency")


def rank_imbalances(daily: DataFrame) -> DataFrame:
    """Return buy, sell and net notional per symbol, sorted by descending absolute net notional."""
    gross = F.col("gross_notional")
    return (
        daily.groupBy("symbol")
        .agg(
            total(amount_for_side(BUY, gross)).alias("buy_notional"),
            total(amount_for_side(SELL, gross)).alias("sell_notional"),
            total("net_signed_notional").alias("net_signed_notional"),
        )
        .orderBy(F.abs("net_signed_notional").desc(), "symbol")
    )


def buy_sell_imbalance(
    spark: SparkSession, data_dir: str, from_warehouse: str | None = None
) -> DataFrame:
    """Rank symbols by buy/sell imbalance. Currencies are summed without FX conversion."""
    return rank_imbalances(inputs.daily_summary(spark, data_dir, from_warehouse))


def compare_with_rolling_mean(
    daily: DataFrame, lookback_days: int = 28, min_days: int = 5, surge_factor: int = 3
) -> DataFrame:
    """Compare each symbol's daily notional with its rolling mean.

    The mean covers the days the symbol traded within the preceding `lookback_days` calendar days.
    """
    by_symbol = aggregate_across_sides(daily).dropna(
        subset=["trade_date", "gross_notional"]
    )
    # Window partitions are bounded: after aggregation, each symbol has one row per date.
    lookback_window = Window.partitionBy(*MARKET_KEYS).orderBy(
        F.unix_date("trade_date")
    )
    lookback_window = lookback_window.rangeBetween(-lookback_days, -1)
    scaled_gross = F.col("gross_notional") * F.col("prior_days")
    prior_gross = F.col("prior_gross")
    return by_symbol.select(
        "trade_date",
        "symbol",
        "currency",
        "gross_notional",
        F.count("*").over(lookback_window).alias("prior_days"),
        null_to_zero(F.sum("gross_notional").over(lookback_window)).alias(
            "prior_gross"
        ),
    ).withColumns(
        {
            "activity_ratio": F.try_divide(
                scaled_gross.cast("double"), prior_gross.cast("double")
            ),
            "is_surge": (F.col("prior_days") >= min_days)
            & (scaled_gross > prior_gross * surge_factor),
        }
    )


def rolling_symbol_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect activity spikes and bad data loads by comparing each day with the prior four weeks."""
    return compare_with_rolling_mean(inputs.daily_summary(spark, data_dir))


def build_price_bars(refined: DataFrame) -> DataFrame:
    """Build OHLC bars with VWAP and volume per symbol, currency and day."""
    sort_key = F.struct(*TRADE_ORDER)
    return (
        _select_priced_trades(refined)
        .groupBy(*MARKET_DAY_KEYS)
        .agg(
            F.min_by("price", sort_key).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", sort_key).alias("close_price"),
            _vwap().alias("vwap"),
            F.sum("_units").try_cast("bigint").alias("volume"),
            F.count("*").alias("trade_count"),
        )
    )


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily price bars without removing outliers."""
    return build_price_bars(inputs.refined_trades(spark, data_dir))


def measure_slippage(refined: DataFrame) -> DataFrame:
    """Compute slippage against the daily VWAP per venue, execution algorithm and currency.

    Cost is linear in quantity, so trades are pre-aggregated per route and market day, and the
    benchmark is joined to those totals rather than to individual trades.
    """
    route_keys = ["venue", "execution_algo"]
    fill_totals = materialize(
        _select_priced_trades(refined)
        .groupBy(*MARKET_DAY_KEYS, *route_keys, "side")
        .agg(
            F.count("*").alias("_trades"),
            *(F.sum(name).alias(name) for name in ("_units", "_value")),
        )
    )
    benchmarks = fill_totals.groupBy(*MARKET_DAY_KEYS).agg(_vwap().alias("_benchmark"))
    value_at_vwap = F.col("_units") * F.col("_benchmark")
    cost = F.sum(sign_by_side(F.col("_value") - value_at_vwap))
    benchmark_value = F.sum(value_at_vwap)
    basis_points = F.try_divide(
        cost.cast("double") * 10_000, benchmark_value.cast("double")
    )
    return (
        lookup(fill_totals.where(F.isnotnull("side")), benchmarks, MARKET_DAY_KEYS)
        .groupBy(*route_keys, "currency")
        .agg(
            F.sum("_trades").alias("trade_count"),
            cost.alias("slippage_cost"),
            benchmark_value.alias("benchmark_value"),
            basis_points.alias("slippage_bps"),
        )
    )


def execution_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare venues and execution algorithms by slippage. Positive values are worse than VWAP."""
    return measure_slippage(inputs.refined_trades(spark, data_dir))


def _select_priced_trades(refined: DataFrame) -> DataFrame:
    return filter_valid(refined, having=["symbol", "notional", "trade_ts"]).select(
        "*",
        trade_date(),
        F.col("quantity").cast(UNITS_TYPE).alias("_units"),
        compute_notional(F.col("quantity"), F.col("price")).alias("_value"),
    )


def _vwap() -> Column:
    return ratio_half_up(F.sum("_value"), F.sum("_units"), PRICE_TYPE.scale)
