"""Quality gates that quarantine invalid trades and failing loads before they reach consumers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.compare import all_matching_labels
from blotter.functions.decimals import null_to_zero
from blotter.layers import inputs, trades
from blotter.operators.joins import semi_join
from blotter.session import run_concurrently
from blotter.sources.scratch import materialize
from blotter.sources.tables import SILVER_TRADES, Warehouse

ACCEPTED_TRADES = "silver/accepted_trades"
QUARANTINED_TRADES = "quarantine/trades"
QUARANTINED_LOADS = "quarantine/loads"
LOAD_DECISIONS = "audit/load_decisions"

PUBLISHED, HELD = "PUBLISHED", "HELD"
MAX_INVALID_SHARE = Decimal("0.05")
MAX_NULL_CURRENCY_SHARE = Decimal("0.40")


def quarantine_trades(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write valid and rejected trades to separate tables and return the rejects with reasons.

    Each message with a null trade id is rejected as a separate trade. `hides_valid` flags a
    rejected trade that supersedes an earlier valid message.
    """
    refined = materialize(trades.refine(raw, keep_null_ids=True))
    failed_rules = all_matching_labels(trades.validation_rules())
    rejected = refined.where(~trades.is_valid()).withColumn(
        "failed_rules", failed_rules
    )
    valid_messages = trades.filter_valid(trades.parse_trade_messages(raw))
    ever_valid_ids = valid_messages.groupBy("trade_id").agg(
        F.lit(True).alias("hides_valid")
    )
    # Null trade ids bypass the join to avoid skew: they would all shuffle to one task.
    quarantined = (
        rejected.where(F.isnotnull("trade_id"))
        .join(ever_valid_ids, "trade_id", "left")
        .unionByName(rejected.where(F.isnull("trade_id")), allowMissingColumns=True)
        .fillna({"hides_valid": False})
    )
    _, quarantine_table = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(ACCEPTED_TRADES, trades.filter_valid(refined)),
        lambda: warehouse.write(QUARANTINED_TRADES, quarantined),
    )
    return quarantine_table


def quarantine_invalid_trades(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split the refined trades into accepted and quarantined, and return the quarantined trades."""
    return quarantine_trades(
        inputs.read_raw_trades(spark, data_dir), Warehouse(spark, warehouse_dir)
    ).select(
        "source_seq",
        "trade_id",
        "source_file",
        "side",
        "quantity",
        "price",
        "validation_status",
        "failed_rules",
        "hides_valid",
    )


def evaluate_load_quality(raw: DataFrame) -> DataFrame:
    """Mark each load HELD if its invalid or null-currency rate is too high, otherwise PUBLISHED."""
    count = F.count("*")
    invalid_count = F.count_if(~trades.is_valid())
    null_currency_count = F.count_if(F.isnull("currency"))
    fails_gate = (invalid_count > count * MAX_INVALID_SHARE) | (
        null_currency_count > count * MAX_NULL_CURRENCY_SHARE
    )
    return (
        trades.parse_trade_messages(raw)
        .groupBy("batch_id")
        .agg(
            count.alias("row_count"),
            invalid_count.alias("invalid_rows"),
            null_currency_count.alias("null_currency_rows"),
            F.when(fails_gate, HELD).otherwise(PUBLISHED).alias("decision"),
        )
    )


def publish_passing_loads(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Evaluate all loads, then refine and publish those that pass and quarantine the rest as is.

    Returns the stored decisions, each with the number of trades published from that load.
    """
    decisions = materialize(evaluate_load_quality(raw))

    def filter_loads(decision: str) -> DataFrame:
        return semi_join(
            raw, decisions.where(F.col("decision") == decision).select("batch_id")
        )

    published, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(SILVER_TRADES, trades.refine(filter_loads(PUBLISHED))),
        lambda: warehouse.write(QUARANTINED_LOADS, filter_loads(HELD)),
    )
    with_counts = decisions.join(
        published.groupBy("batch_id").count(), "batch_id", "left"
    )
    audit = with_counts.select(
        *decisions.columns, null_to_zero("count").alias("published_trades")
    )
    return warehouse.write(LOAD_DECISIONS, audit)


def gated_publish(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the refined trades from the loads that pass the gate, and record every decision."""
    return publish_passing_loads(
        inputs.read_raw_trades(spark, data_dir), Warehouse(spark, warehouse_dir)
    )
