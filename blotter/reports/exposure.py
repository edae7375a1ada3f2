"""Exposure by account, customer, region and group of linked accounts."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.compare import first_matching_label
from blotter.functions.decimals import null_to_zero, total
from blotter.functions.times import utc
from blotter.layers import accounts, curated, inputs, trades
from blotter.layers.raw import split_by_ingestion_time
from blotter.operators.components import connected_components
from blotter.operators.joins import lookup
from blotter.operators.ranking import top_per_key
from blotter.session import run_concurrently
from blotter.sources.scratch import materialize

# Positions at or above this gross notional go on the watchlist regardless of account status.
MATERIAL_NOTIONAL = 100_000


def select_watchlist(
    positions: DataFrame, material: int = MATERIAL_NOTIONAL
) -> DataFrame:
    """Return positions taken under review or suspension, or of material size, largest first."""
    is_restricted = F.col("status").isin(*accounts.RESTRICTED_STATUSES)
    return (
        positions.where(is_restricted | (F.col("gross_notional") >= material))
        .select(
            *curated.POSITION_KEYS,
            "trade_count",
            "gross_notional",
            "net_signed_notional",
        )
        .orderBy(F.desc("gross_notional"), *curated.POSITION_KEYS)
    )


def exposure_watchlist(
    spark: SparkSession, data_dir: str, from_warehouse: str | None = None
) -> DataFrame:
    """List positions that need review by risk control."""
    return select_watchlist(inputs.position_summary(spark, data_dir, from_warehouse))


def roll_up_exposure(refined: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate exposure by currency, region and status at trade time, with per-currency subtotals."""
    dimensions = ["currency", "region", "status"]
    measures = {"gross_notional": "notional", "net_signed_notional": "signed_notional"}
    account_totals = (
        accounts.with_account_state(
            trades.filter_valid(refined), history, ["region", "status"]
        )
        .groupBy(*dimensions, "account_id")
        .agg(
            F.count("*").alias("trade_count"),
            *(total(column).alias(name) for name, column in measures.items()),
        )
    )
    grains = {
        "CURRENCY": F.grouping("region") == 1,
        "REGION": F.grouping("status") == 1,
    }
    return (
        account_totals.groupingSets(
            [dimensions[:1], dimensions[:2], dimensions], *dimensions
        )
        .agg(
            first_matching_label(grains, otherwise="STATUS").alias("grain"),
            F.sum("trade_count").alias("trade_count"),
            F.count_distinct("account_id").alias("accounts"),
            *(total(name).alias(name) for name in measures),
        )
        .select("grain", *dimensions, "trade_count", "accounts", *measures)
    )


def exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exposure with subtotals. Amounts are never summed across currencies."""
    return roll_up_exposure(
        *inputs.load_trades_and_history(spark, data_dir, ["currency", "notional"])
    )


def rank_customers(positions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each region's top customers by gross notional, with their share of its total."""
    gross = total("gross_notional")
    customer_totals = materialize(
        positions.dropna(subset=["customer_id", "gross_notional"])
        .groupBy("region", "customer_id")
        .agg(
            F.count_distinct("account_id").alias("accounts"),
            gross.alias("gross_notional"),
        )
    )
    rank_order = [F.desc("gross_notional"), "customer_id"]
    top_customers = top_per_key(
        customer_totals, ["region"], rank_order, top_n, "customer_rank"
    )
    region_totals = customer_totals.groupBy("region").agg(
        gross.cast("double").alias("_region_gross")
    )
    region_share = F.try_divide(F.col("gross_notional").cast("double"), "_region_gross")
    return lookup(top_customers, region_totals, ["region"]).select(
        "region",
        "customer_rank",
        "customer_id",
        "accounts",
        "gross_notional",
        region_share.alias("region_share"),
    )


def top_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how concentrated each region's exposure is in its ten largest customers."""
    return rank_customers(inputs.position_summary(spark, data_dir))


def restate_positions(
    raw_trades: DataFrame, raw_events: DataFrame, close: datetime
) -> DataFrame:
    """Return positions as of `close` whose reported and restated values differ.

    Reported values use only the data ingested by `close`. Restated values use all available data.
    """

    def build_positions(
        view: str, trade_messages: DataFrame, events: DataFrame
    ) -> DataFrame:
        trades_before_close = trades.refine(trade_messages).where(
            F.col("trade_ts") < close
        )
        position_inputs = run_concurrently(
            trade_messages.sparkSession,
            lambda: materialize(trades_before_close.select(*curated.POSITION_INPUTS)),
            lambda: materialize(accounts.build_history(events).drop("state_hash")),
        )
        return curated.summarize_positions(*position_inputs).withColumn(
            "_view", F.lit(view)
        )

    views = {
        "reported": (
            split_by_ingestion_time(raw_trades, close)[0],
            split_by_ingestion_time(raw_events, close)[0],
        ),
        "restated": (raw_trades, raw_events),
    }
    reported, restated = run_concurrently(
        raw_trades.sparkSession,
        *(partial(build_positions, view, *sources) for view, sources in views.items()),
    )
    measures = {
        "count": "trade_count",
        "net": "net_signed_notional",
        "gross": "gross_notional",
    }
    pivoted_measures = (
        null_to_zero(F.sum(F.when(F.col("_view") == view, F.col(column)))).alias(
            f"{view}_{name}"
        )
        for name, column in measures.items()
        for view in views
    )
    reported_values, restated_values = (
        F.struct(*(F.col(f"{view}_{name}").alias(name) for name in measures))
        for view in views
    )
    comparison = (
        reported.unionByName(restated)
        .groupBy(*curated.POSITION_KEYS)
        .agg(*pivoted_measures)
    )
    return comparison.where(reported_values != restated_values)


def position_restatement(
    spark: SparkSession, data_dir: str, close: datetime = utc(2026, 3, 1)
) -> DataFrame:
    """Show how late trades, corrections and backdated events changed a closed period."""
    raw_inputs = inputs.read_raw_trades(
        spark, data_dir
    ), inputs.read_raw_account_events(spark, data_dir)
    return restate_positions(*raw_inputs, close)


def group_linked_accounts(events: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared ownership.

    `group_id` is the smallest account ID in the component. Each account is linked only to its
    owner's smallest account ID rather than pairwise, so a customer with n accounts adds n edges.
    """
    account_events = events.where(F.isnotnull("account_id"))
    owners = materialize(account_events.select("account_id", "customer_id").distinct())
    owned_accounts = owners.dropna()
    min_account_ids = owned_accounts.groupBy("customer_id").agg(
        F.min("account_id").alias("_first")
    )
    edges = lookup(owned_accounts, min_account_ids, ["customer_id"])
    roots = connected_components(edges, "account_id", "_first").toDF(
        "account_id", "root"
    )
    members = lookup(owners.select("account_id").distinct(), roots, ["account_id"])
    return members.select(
        "account_id", F.coalesce("root", "account_id").alias("group_id")
    )


def add_group_totals(members: DataFrame, refined: DataFrame) -> DataFrame:
    """Add the group's account count and gross notional to each member account."""
    account_totals = (
        trades.filter_valid(refined)
        .groupBy("account_id")
        .agg(total("notional").alias("_gross"))
    )
    member_totals = materialize(members.join(account_totals, "account_id", "left"))
    group_totals = member_totals.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        null_to_zero(total("_gross")).alias("group_gross_notional"),
    )
    return lookup(member_totals.drop("_gross"), group_totals, ["group_id"])


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exposure across accounts linked by any past or present owner."""
    members = group_linked_accounts(inputs.read_raw_account_events(spark, data_dir))
    return add_group_totals(members, inputs.refined_trades(spark, data_dir))
