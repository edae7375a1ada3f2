"""Surveillance reports that flag valid but suspicious trades for review."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.decimals import TOTAL_TYPE, total
from blotter.functions.times import micros_between, to_micros
from blotter.layers import inputs
from blotter.layers.accounts import BLOCKED_STATUSES, with_account_state
from blotter.layers.trades import (
    BUY,
    SELL,
    TRADE_ORDER,
    filter_bookable,
    trade_date,
    filter_valid,
)
from blotter.operators.joins import lookup
from blotter.operators.ordered import OrderedGroups, PreviousNonNull, SumBefore
from blotter.operators.quantiles import exact_percentiles, count_frequencies
from blotter.reports.lifecycle import build_status_periods
from blotter.reports.market import MARKET_DAY_KEYS
from blotter.sources.scratch import materialize


def find_price_outliers(
    refined_df: DataFrame, tolerance: Decimal = Decimal("0.20"), min_peers: int = 5
) -> DataFrame:
    """Return trades whose relative deviation from the symbol's daily median price exceeds `tolerance`."""
    prices_df = materialize(
        filter_valid(refined_df, having=["symbol", "price", "trade_ts"]).select(
            "trade_id", "symbol", "currency", trade_date(), "price"
        )
    )
    frequencies_df = count_frequencies(prices_df, MARKET_DAY_KEYS, "price")
    medians_df = exact_percentiles(
        frequencies_df, MARKET_DAY_KEYS, "price", {"median_price": 50}
    )
    median = F.col("median_price")
    return (
        lookup(
            prices_df,
            medians_df.where(F.col("count") >= min_peers),
            MARKET_DAY_KEYS,
            "inner",
        )
        .where(F.abs(F.col("price") - median) > median * tolerance)
        .select(*prices_df.columns, median, F.col("count").alias("peer_count"))
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices far from the daily median, such as those with a misplaced decimal point."""
    return find_price_outliers(inputs.refined_trades(spark, data_dir))


def find_limit_breaches(refined_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the days on which an account's running net exposure exceeded its point-in-time credit limit."""
    valid_df = filter_valid(
        refined_df, having=["account_id", "trade_ts", "signed_notional"]
    ).select("trade_id", "account_id", *TRADE_ORDER, trade_date(), "signed_notional")
    group_keys = ["account_id", "trade_date"]
    amount = F.col("signed_notional").cast(TOTAL_TYPE)
    with_limit_df = with_account_state(valid_df, history_df, ["credit_limit"]).drop(
        "valid_from", "valid_to"
    )
    daily_groups = OrderedGroups.of(materialize(with_limit_df), group_keys, TRADE_ORDER)
    first_breach = F.min(F.struct(*TRADE_ORDER, "trade_id", "credit_limit"))
    return (
        daily_groups.scan(_net_before=SumBefore(amount))
        .rows.withColumn("_exposure", F.abs(F.col("_net_before") + amount))
        .where(F.col("_exposure") > F.col("credit_limit"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("breach_count"),
            F.max("_exposure").alias("peak_exposure"),
            first_breach["trade_id"].alias("first_trade_id"),
            first_breach["trade_ts"].alias("first_breach_ts"),
            first_breach["credit_limit"].alias("credit_limit"),
        )
    )


def credit_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday credit limit breaches. Amounts are summed without currency conversion."""
    return find_limit_breaches(
        *inputs.load_trades_and_history(spark, data_dir, ["source_seq"])
    )


def find_reversals(
    refined_df: DataFrame,
    history_df: DataFrame,
    max_gap: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Return trades that reverse a trade with the same account, symbol and quantity within `max_gap`.

    Each trade is compared only with the latest preceding opposite-side trade, avoiding a self-join.
    """
    match_keys = ["account_id", "symbol", "quantity"]
    bookable_df = filter_bookable(refined_df).select(
        "trade_id", *match_keys, *TRADE_ORDER, "side"
    )
    is_buy = F.col("side") == BUY
    trade = F.struct("trade_id", "trade_ts")
    scanned_groups = OrderedGroups.of(bookable_df, match_keys, TRADE_ORDER).scan(
        _last_buy=PreviousNonNull(F.when(is_buy, trade)),
        _last_sell=PreviousNonNull(F.when(~is_buy, trade)),
    )
    counterpart = F.when(is_buy, F.col("_last_sell")).otherwise(F.col("_last_buy"))
    reversals_df = scanned_groups.rows.select(
        "trade_id",
        counterpart["trade_id"].alias("counterpart_id"),
        *match_keys,
        micros_between(counterpart["trade_ts"], "trade_ts").alias("gap_micros"),
        "trade_ts",
    ).where(F.col("gap_micros") <= to_micros(max_gap))
    with_status_df = with_account_state(
        materialize(reversals_df), history_df, ["status"]
    )
    return with_status_df.drop("trade_ts", "valid_from", "valid_to")


def offsetting_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trades that offset an equal trade within a minute, with the account status at trade time."""
    required_columns = ["symbol", "side", "quantity", "notional", "source_seq"]
    return find_reversals(
        *inputs.load_trades_and_history(spark, data_dir, required_columns)
    )


def find_crosses(
    refined_df: DataFrame,
    history_df: DataFrame,
    max_gap: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Return trades that closely follow an opposite-side trade by another account of the same customer.

    For each side, track the latest trade and the latest one before it from a different account. One
    of the two is the most recent trade outside the current row's account, so no self-join is needed.
    """
    trade_columns = ["trade_id", "account_id", "quantity", "trade_ts"]
    bookable_df = filter_bookable(refined_df).select(
        *trade_columns, "source_seq", "symbol", "side"
    )
    with_owner_df = with_account_state(bookable_df, history_df, ["customer_id"]).dropna(
        subset="customer_id"
    )
    materialized_df = materialize(with_owner_df.drop("valid_from", "valid_to"))

    def last_if_other_account(side: str) -> Column:
        last_trade = F.col(f"_last_{side}")
        return F.when(last_trade["account_id"] != F.col("account_id"), last_trade)

    is_side = {side: F.col("side") == side for side in (BUY, SELL)}
    scanned_groups = (
        OrderedGroups.of(materialized_df, ["customer_id", "symbol"], TRADE_ORDER)
        .scan(
            **{
                f"_last_{s}": PreviousNonNull(
                    F.when(is_side[s], F.struct(*trade_columns))
                )
                for s in is_side
            }
        )
        .scan(
            **{
                f"_other_{s}": PreviousNonNull(
                    F.when(is_side[s], last_if_other_account(s))
                )
                for s in is_side
            }
        )
    )
    latest_by_side = {
        side: F.coalesce(last_if_other_account(side), f"_other_{side}")
        for side in is_side
    }
    counterpart = F.when(is_side[BUY], latest_by_side[SELL]).otherwise(
        latest_by_side[BUY]
    )
    return scanned_groups.rows.select(
        "trade_id",
        "account_id",
        "customer_id",
        "symbol",
        counterpart["trade_id"].alias("counterpart_id"),
        counterpart["account_id"].alias("counterpart_account_id"),
        F.least("quantity", counterpart["quantity"]).alias("crossed_quantity"),
        micros_between(counterpart["trade_ts"], "trade_ts").alias("gap_micros"),
    ).where(F.col("gap_micros") <= to_micros(max_gap))


def common_owner_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers who take both sides of a symbol through different accounts."""
    required_columns = ["symbol", "side", "quantity", "notional", "source_seq"]
    return find_crosses(
        *inputs.load_trades_and_history(spark, data_dir, required_columns)
    )


def find_blocked_trading(refined_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return one row per period in which a suspended or closed account still made valid trades."""
    blocked_df = materialize(
        build_status_periods(history_df).where(F.col("status").isin(*BLOCKED_STATUSES))
    )
    valid_df = filter_valid(refined_df).select(
        "trade_id", "account_id", "trade_ts", "notional"
    )
    return (
        with_account_state(valid_df, blocked_df, ["status"])
        .where(F.isnotnull("status"))
        .withColumnsRenamed({"valid_from": "blocked_from", "valid_to": "blocked_until"})
        .groupBy("account_id", "status", "blocked_from", "blocked_until")
        .agg(
            F.count("*").alias("trade_count"),
            total("notional").alias("gross_notional"),
            F.min("trade_ts").alias("first_trade_ts"),
            F.max("trade_ts").alias("last_trade_ts"),
        )
    )


def blocked_account_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each suspension or closure that failed to stop an account from trading."""
    return find_blocked_trading(
        *inputs.load_trades_and_history(spark, data_dir, ["notional"])
    )
