"""Value at risk (VaR) by historical simulation of recent daily price changes."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.decimals import TOTAL_TYPE, UNITS_TYPE, null_to_zero
from blotter.layers import inputs
from blotter.layers.trades import filter_bookable, sign_by_side, trade_date
from blotter.operators.joins import lookup
from blotter.operators.quantiles import exact_percentiles, count_frequencies
from blotter.reports.holdings import BOOK_KEYS
from blotter.reports.market import MARKET_KEYS, MARKET_DAY_KEYS
from blotter.sources.scratch import materialize


def compute_price_changes(trades: DataFrame, first_day: date, days: int) -> DataFrame:
    """Return a `moves` array of `days` daily median price changes per symbol and currency.

    The median is robust to mistyped prices. Days without trades have a change of zero.
    """
    price_counts = count_frequencies(trades, MARKET_DAY_KEYS, "price")
    medians = exact_percentiles(price_counts, MARKET_DAY_KEYS, "price", {"median": 50})
    # Window partitions are bounded: each symbol has one row per date.
    previous_median = F.lag("median").over(
        Window.partitionBy(*MARKET_KEYS).orderBy("trade_date")
    )
    pivoted_changes = (
        null_to_zero(
            F.sum(
                F.when(
                    F.col("trade_date") == first_day + timedelta(offset), F.col("_move")
                )
            )
        )
        for offset in range(days)
    )
    price_changes = medians.withColumn("_move", F.col("median") - previous_median)
    return price_changes.groupBy(*MARKET_KEYS).agg(
        F.array(*pivoted_changes).alias("moves")
    )


def simulate_losses(
    refined: DataFrame, last_day: date, days: int, confidence: int
) -> DataFrame:
    """Simulate one-day losses per account and currency on holdings at the end of `last_day`.

    Each of the last `days` days is a scenario. `worst_loss` is the largest scenario loss, and
    `value_at_risk` is the smallest loss in the worst (100 - `confidence`) percent. Losses are floored
    at zero. Scenario arrays are summed element-wise, so each holding stays a single row.
    """
    bookable_trades = filter_bookable(refined).select(
        *BOOK_KEYS, trade_date(), "side", "quantity", "price"
    )
    trades = materialize(bookable_trades.where(F.col("trade_date") <= last_day))
    net_quantity = F.sum(sign_by_side(F.col("quantity").cast(UNITS_TYPE))).alias(
        "_held"
    )
    books = trades.groupBy(*BOOK_KEYS).agg(net_quantity).where(F.col("_held") != 0)

    price_changes = compute_price_changes(trades, last_day - timedelta(days - 1), days)
    scenario_pnl = F.array(
        *(F.sum(F.col("_held") * F.col("moves")[offset]) for offset in range(days))
    )
    loss_ranks = {
        "value_at_risk": math.ceil(days * (100 - confidence) / 100) or 1,
        "worst_loss": 1,
    }
    losses = {
        name: F.greatest(-F.element_at("_gains", rank), F.lit(0)).cast(TOTAL_TYPE)
        for name, rank in loss_ranks.items()
    }
    return (
        lookup(books, price_changes, MARKET_KEYS)
        .groupBy("account_id", "currency")
        .agg(F.count("*").alias("holdings"), F.sort_array(scenario_pnl).alias("_gains"))
        .withColumns(losses)
        .drop("_gains")
    )


def account_value_at_risk(
    spark: SparkSession,
    data_dir: str,
    last_day: date = date(2026, 3, 31),
    days: int = 40,
    confidence: int = 95,
) -> DataFrame:
    """Report value at risk per account and currency, allowing hedged holdings to offset each other."""
    return simulate_losses(
        inputs.refined_trades(spark, data_dir), last_day, days, confidence
    )
