"""Inventory, cost basis and valuation reports.

A book is one account's position in a single symbol and currency.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.decimals import (
    TOTAL_TYPE,
    UNITS_TYPE,
    UNROUNDED_TYPE,
    total,
    compute_notional,
)
from blotter.functions.times import utc
from blotter.layers import inputs
from blotter.layers.trades import (
    BUY,
    SELL,
    TRADE_ORDER,
    filter_bookable,
    amount_for_side,
    sign_by_side,
    trade_date,
)
from blotter.operators.joins import lookup
from blotter.operators.ordered import (
    OrderedGroups,
    PreviousNonNull,
    SumAfter,
    SumBefore,
)
from blotter.reports.market import MARKET_KEYS
from blotter.sources.scratch import materialize

BOOK_KEYS = ("account_id", *MARKET_KEYS)


def compute_daily_inventory(refined: DataFrame) -> DataFrame:
    """Compute opening, bought, sold and closing quantities per account, symbol and trading day."""
    keys = ["account_id", "symbol"]
    quantity = F.col("quantity").cast(UNITS_TYPE)
    daily_totals = (
        filter_bookable(refined)
        .groupBy(*keys, trade_date())
        .agg(
            F.sum(amount_for_side(BUY, quantity)).alias("bought"),
            F.sum(amount_for_side(SELL, quantity)).alias("sold"),
            total("signed_notional").alias("net_signed_notional"),
        )
    )
    # Window partitions are bounded: after aggregation, each holding has one row per date.
    net_change = F.col("bought") - F.col("sold")
    closing_quantity = F.sum(net_change).over(
        Window.partitionBy(*keys).orderBy("trade_date")
    )
    quantities = {
        "opening_quantity": closing_quantity - net_change,
        "bought": F.col("bought"),
        "sold": F.col("sold"),
        "closing_quantity": closing_quantity,
    }
    integer_quantities = (
        value.try_cast("bigint").alias(name) for name, value in quantities.items()
    )
    return daily_totals.select(
        *keys, "trade_date", *integer_quantities, "net_signed_notional"
    )


def running_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each holding's daily inventory movements alongside its net notional."""
    return compute_daily_inventory(inputs.refined_trades(spark, data_dir))


def compute_market_values(refined: DataFrame, instant: datetime) -> DataFrame:
    """Value each book at the last price traded by any account, using trades before `instant`."""
    books = materialize(
        filter_bookable(refined)
        .where(F.col("trade_ts") < instant)
        .groupBy(*BOOK_KEYS)
        .agg(
            _net_quantity(),
            total("signed_notional").alias("net_signed_notional"),
            F.max(F.struct(*TRADE_ORDER, "price")).alias("_last"),
        )
    )
    mark_prices = books.groupBy(*MARKET_KEYS).agg(
        F.max("_last")["price"].alias("mark_price")
    )
    market_value = compute_notional(F.col("net_quantity"), F.col("mark_price")).cast(
        TOTAL_TYPE
    )
    total_pnl = market_value - F.col("net_signed_notional")
    priced_books = lookup(books.drop("_last"), mark_prices, MARKET_KEYS)
    return priced_books.withColumns(
        {"market_value": market_value, "total_pnl": total_pnl}
    )


def mark_to_market(
    spark: SparkSession, data_dir: str, instant: datetime = utc(2026, 4, 1)
) -> DataFrame:
    """Report each book's market value and its P&L against net signed notional."""
    return compute_market_values(inputs.refined_trades(spark, data_dir), instant)


def match_fifo_lots(refined: DataFrame) -> DataFrame:
    """Match each book's buys and sells in FIFO order, returning one row per matched pair.

    The k-th unit bought matches the k-th unit sold. A running total maps each trade to an interval
    of cumulative quantity. Two intervals overlap when one starts inside the other, so after sorting
    by start, each trade is compared only with the previous trade on the opposite side. This avoids
    a pairwise join.
    """
    is_buy = F.col("side") == BUY
    quantity = F.col("quantity").cast(UNITS_TYPE)
    ordered_trades = _order_trades_by_book(refined).scan(
        _bought=SumBefore(amount_for_side(BUY, quantity)),
        _sold=SumBefore(amount_for_side(SELL, quantity)),
    )
    lot_start = F.when(is_buy, F.col("_bought")).otherwise(F.col("_sold"))
    lot = F.struct("trade_id", "price", (lot_start + quantity).alias("end"))
    lots = ordered_trades.rows.select(
        *BOOK_KEYS, "side", lot_start.alias("_start"), lot.alias("_lot")
    )

    current_lot = F.col("_lot")
    ordered_lots = ordered_trades.reordered(lots, ["_start", "side"]).scan(
        _last_buy=PreviousNonNull(F.when(is_buy, current_lot)),
        _last_sell=PreviousNonNull(F.when(~is_buy, current_lot)),
    )
    pairs = ordered_lots.rows.select(
        *BOOK_KEYS,
        "_start",
        F.when(is_buy, current_lot).otherwise(F.col("_last_buy")).alias("buy"),
        F.when(~is_buy, current_lot).otherwise(F.col("_last_sell")).alias("sell"),
    ).dropna(subset=["buy", "sell"])
    matched_quantity = F.least("buy.end", "sell.end") - F.col("_start")
    return pairs.where(matched_quantity > 0).select(
        F.col("buy.trade_id").alias("buy_trade_id"),
        F.col("sell.trade_id").alias("sell_trade_id"),
        *BOOK_KEYS,
        matched_quantity.cast("bigint").alias("matched_quantity"),
        (matched_quantity * (F.col("sell.price") - F.col("buy.price")))
        .cast(UNROUNDED_TYPE)
        .alias("realized_pnl"),
    )


def fifo_lot_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the FIFO realized P&L of every closed lot, including short sales."""
    return match_fifo_lots(inputs.refined_trades(spark, data_dir))


def compute_moving_average_cost(refined: DataFrame) -> DataFrame:
    """Compute each book's final position, moving average cost, and closed cost and proceeds.

    Running sums replace a sequential loop over trades. Under average costing, a trade that closes
    part of a position closes the same fraction of every earlier purchase. A purchase's remaining
    fraction is the product of the fractions retained by later trades, computed as a sum of logs.
    """
    quantity = F.col("quantity").cast(UNITS_TYPE)
    price = F.col("price").cast("double")
    prior_position = F.col("_held")
    closed_quantity = F.when(
        sign_by_side(prior_position) < 0, F.least(quantity, F.abs(prior_position))
    ).otherwise(0)
    remaining_quantity = F.abs(prior_position) - closed_quantity
    log_retained_fraction = (
        F.when(closed_quantity == 0, 0.0)
        .when(remaining_quantity == 0, float("-inf"))
        .otherwise(
            -F.log1p(closed_quantity.cast("double") / remaining_quantity.cast("double"))
        )
    )
    running_totals = (
        _order_trades_by_book(refined)
        .scan(_held=SumBefore(sign_by_side(quantity)))
        .scan(_log_left=SumAfter(log_retained_fraction))
    )
    opened_quantity = (quantity - closed_quantity).cast("double")
    allocations = running_totals.rows.withColumns(
        {
            "_open": opened_quantity * F.exp("_log_left"),
            "_closed": closed_quantity.cast("double")
            - opened_quantity * F.expm1("_log_left"),
        }
    )
    closed_value = F.col("_closed") * price
    return allocations.groupBy(*BOOK_KEYS).agg(
        _net_quantity(),
        F.try_divide(F.sum(F.col("_open") * price), F.sum("_open")).alias(
            "average_cost"
        ),
        F.sum(amount_for_side(BUY, closed_value)).alias("closed_cost"),
        F.sum(amount_for_side(SELL, closed_value)).alias("closed_proceeds"),
    )


def average_cost_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the moving average cost of each long or short position."""
    return compute_moving_average_cost(inputs.refined_trades(spark, data_dir))


def _order_trades_by_book(refined: DataFrame) -> OrderedGroups:
    bookable_trades = filter_bookable(refined).select(
        *BOOK_KEYS, *TRADE_ORDER, "trade_id", "side", "quantity", "price"
    )
    return OrderedGroups.of(materialize(bookable_trades), BOOK_KEYS, TRADE_ORDER)


def _net_quantity() -> Column:
    return (
        F.sum(sign_by_side(F.col("quantity").cast(UNITS_TYPE)))
        .try_cast("bigint")
        .alias("net_quantity")
    )
