"""The curated layer: valid trades aggregated by day and by account state at trade time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.decimals import (
    PRICE_TYPE,
    TOTAL_TYPE,
    UNITS_TYPE,
    UNROUNDED_TYPE,
    ratio_half_up,
)
from blotter.layers.accounts import with_account_state
from blotter.layers.trades import trade_date, filter_valid
from blotter.operators.totals import (
    ROW_COUNT_COLUMN,
    IncrementalTotals,
    nullable_sum,
    non_null_count,
)

DAILY_KEYS = ("trade_date", "symbol", "side", "currency")
POSITION_ATTRIBUTES = ("customer_id", "region", "status")
POSITION_KEYS = ("account_id", *POSITION_ATTRIBUTES)
# Trade columns required to compute positions.
POSITION_INPUTS = (
    "trade_id",
    "account_id",
    "trade_ts",
    "signed_notional",
    "validation_status",
)


def get_valid_trades_with_date(trades: DataFrame) -> DataFrame:
    """Return the valid trades with a `trade_date` column added."""
    return filter_valid(trades).select("*", trade_date())


def daily_totals() -> IncrementalTotals:
    """Define the daily summary aggregates over the output of `get_valid_trades_with_date`."""
    return IncrementalTotals(
        DAILY_KEYS,
        {
            "total_quantity": F.col("quantity").cast(UNITS_TYPE),
            "gross_notional": F.col("notional").cast(TOTAL_TYPE),
            "net_signed_notional": F.col("signed_notional").cast(TOTAL_TYPE),
            "price_sum": F.col("price").cast(UNROUNDED_TYPE),
        },
    )


def format_daily_summary(totals: DataFrame) -> DataFrame:
    """Project daily totals to the published schema. `avg_price` is the unweighted mean."""
    return totals.select(
        *DAILY_KEYS,
        F.col(ROW_COUNT_COLUMN).alias("trade_count"),
        nullable_sum("total_quantity").try_cast("bigint").alias("total_quantity"),
        nullable_sum("gross_notional"),
        nullable_sum("net_signed_notional"),
        ratio_half_up(
            F.col("price_sum"), non_null_count("price_sum"), PRICE_TYPE.scale
        ).alias("avg_price"),
    )


def build_daily_summary(trades: DataFrame) -> DataFrame:
    """Aggregate valid refined trades by UTC date, symbol, side and currency, keeping null keys."""
    return format_daily_summary(daily_totals().of(get_valid_trades_with_date(trades)))


def position_totals() -> IncrementalTotals:
    """Define the position summary aggregates over valid trades enriched with account state."""
    amount = F.col("signed_notional").cast(TOTAL_TYPE)
    return IncrementalTotals(
        POSITION_KEYS, {"net_signed_notional": amount, "gross_notional": F.abs(amount)}
    )


def format_position_summary(totals: DataFrame) -> DataFrame:
    """Project position totals to the published schema."""
    return totals.select(
        *POSITION_KEYS,
        F.col(ROW_COUNT_COLUMN).alias("trade_count"),
        nullable_sum("net_signed_notional"),
        nullable_sum("gross_notional"),
    )


def summarize_positions(trades: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate valid refined trades by account and its customer, region and status at trade time.

    Trades with no matching account version are grouped under null attributes. Amounts are summed
    without currency conversion. Both inputs are scanned more than once, so pass materialized tables.
    """
    valid_trades = filter_valid(trades).select(*POSITION_INPUTS)
    enriched_trades = with_account_state(valid_trades, history, POSITION_ATTRIBUTES)
    return format_position_summary(position_totals().of(enriched_trades))
