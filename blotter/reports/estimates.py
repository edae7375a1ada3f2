"""Approximate reports from bounded-size sketches, for when exactness is not worth a full shuffle."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.decimals import AMOUNT_TYPE
from blotter.layers import inputs
from blotter.layers.raw import parse_lines
from blotter.layers.trades import trade_date, filter_valid
from blotter.operators.bloom import build_filter, probe_filter
from blotter.session import run_concurrently
from blotter.sources.feeds import TRADE_FEED, read_input
from blotter.sources.scratch import materialize
from blotter.sources.tables import Warehouse

ACCOUNT_SKETCHES = "sketches/daily_accounts"
LOADED_ID_FILTER = "sketches/loaded_trade_ids"

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error below 1%.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a normalized rank error below 0.04% at 99% confidence.
_KLL_SIZE = 8_192
# A frequent-items sketch of this size guarantees a count error below 0.2% of the group size.
_TRACKED_ACCOUNTS = 1_500
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def build_daily_sketches(refined: DataFrame) -> DataFrame:
    """Return the trade count and a HyperLogLog sketch of account IDs per symbol and day."""
    # Hash the IDs first because the sketch ignores empty strings.
    account_sketch = F.hll_sketch_agg(F.xxhash64("account_id"), _HLL_LG_CONFIG_K)
    return (
        filter_valid(refined, having=["account_id", "symbol", "trade_ts"])
        .groupBy("symbol", trade_date())
        .agg(F.count("*").alias("trade_count"), account_sketch.alias("accounts"))
    )


def estimate_distinct_accounts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct accounts per symbol by day, month and overall."""
    day = F.col("trade_date")
    period_starts = {
        "DAY": day,
        "MONTH": F.trunc(day, "month"),
        "ALL": F.lit(None).cast("date"),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "symbol")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("approx_accounts"),
        )
    )


def approx_active_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the daily sketches and use them to estimate active accounts per symbol."""
    sketches = build_daily_sketches(inputs.refined_trades(spark, data_dir))
    return estimate_distinct_accounts(
        Warehouse(spark, warehouse_dir).write(ACCOUNT_SKETCHES, sketches)
    )


def estimate_notional_quantiles(refined: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of notional per symbol and currency.

    The sketch stores integer cents rather than doubles, so every estimate is an observed notional.
    """
    cents = (F.col("notional") * 100).cast("bigint")
    sketches = (
        filter_valid(refined, having=["notional"])
        .groupBy("symbol", "currency")
        .agg(
            F.count("*").alias("trade_count"),
            F.kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("_sketch"),
            F.max("notional").alias("max_notional"),
        )
    )

    def get_quantile(rank: float) -> Column:
        quantile_cents = F.kll_sketch_get_quantile_bigint("_sketch", F.lit(rank))
        return (quantile_cents * Decimal("0.01")).cast(AMOUNT_TYPE)

    quantiles = (get_quantile(rank).alias(name) for name, rank in _QUANTILES.items())
    return sketches.select(
        "symbol", "currency", "trade_count", *quantiles, "max_notional"
    )


def approx_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and extreme trade sizes for setting alert thresholds."""
    return estimate_notional_quantiles(inputs.refined_trades(spark, data_dir))


def find_heavy_hitters(raw: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return accounts estimated to send at least `min_share` of a symbol's messages (+/- 0.2%)."""
    top_accounts = F.call_function(
        "approx_top_k",
        F.col("account_id"),
        F.lit(round(2 / min_share)),
        F.lit(_TRACKED_ACCOUNTS),
    )
    return (
        raw.dropna(subset=["symbol", "account_id"])
        .groupBy("symbol")
        .agg(top_accounts.alias("_leaders"), F.count("*").alias("symbol_rows"))
        .select(
            "symbol",
            F.inline("_leaders").alias("account_id", "approx_rows"),
            "symbol_rows",
        )
        .where(F.col("approx_rows") >= F.col("symbol_rows") * min_share)
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag concentration: all accounts with at least 2% of a symbol's messages, none below 1%."""
    return find_heavy_hitters(inputs.read_raw_trades(spark, data_dir))


def approx_replay_screen(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Screen incoming trade IDs against a stored Bloom filter of all loaded IDs.

    The filter has no false negatives, so only flagged IDs need a lookup in the raw table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    loaded_trades = inputs.read_raw_trades(spark, data_dir)
    lines = parse_lines(
        read_input(spark, data_dir, TRADE_FEED.lines_table), ["trade_id"]
    )
    bloom_filter, incoming_ids = run_concurrently(
        spark,
        lambda: warehouse.write(
            LOADED_ID_FILTER, build_filter(loaded_trades, "trade_id")
        ),
        lambda: materialize(
            lines.groupBy("trade_id").agg(F.count("*").alias("line_count"))
        ),
    )
    return probe_filter(incoming_ids.dropna(), bloom_filter, "trade_id", "maybe_loaded")
