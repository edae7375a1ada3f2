"""Jobs that run individual reconciliation checks and report the rows behind their failures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.compare import (
    all_matching_labels,
    first_matching_label,
    row_hash,
    has_multiple_values,
)
from blotter.functions.decimals import null_to_zero, total
from blotter.functions.times import now
from blotter.layers import curated, inputs, trades
from blotter.layers.audit import (
    CHECKSUM_COLUMNS,
    REFINED_TRADES_NAME,
    reconcile_curated_tables,
)
from blotter.operators import checks
from blotter.operators.checks import NamedTable
from blotter.operators.joins import semi_join
from blotter.sources.feeds import TRADE_FEED, read_input
from blotter.sources.scratch import materialize
from blotter.sources.tables import Warehouse

MIRRORED_COLUMNS = (*CHECKSUM_COLUMNS, "batch_id")

# Expected unique keys per raw table, and the maximum null rate per field.
RAW_KEYS = {
    "trade_events": [["trade_id"], ["source_seq"]],
    "account_events": [["account_id", "event_ts"], ["event_seq"]],
}
NULL_LIMITS = {**dict.fromkeys(TRADE_FEED.fields, 0.01), "trade_id": 0, "currency": 0}


def row_count_match(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare row counts per load between the raw trades and the secondary site's mirror."""
    result = checks.check_row_counts(
        *_read_source_and_mirror(spark, data_dir), by=["batch_id"]
    )
    return _record(Warehouse(spark, warehouse_dir), "row_count_match", [result])


def checksum_match(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare source and mirror checksums per load to catch differences that row counts miss."""
    tables = _read_source_and_mirror(spark, data_dir)
    result = checks.check_checksums(*tables, CHECKSUM_COLUMNS, by=["batch_id"])
    return _record(Warehouse(spark, warehouse_dir), "checksum_match", [result])


def primary_key_duplicates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count duplicate keys in the raw tables, which still contain replays and retries."""
    results = []
    for name, keys in RAW_KEYS.items():
        table = NamedTable(name, read_input(spark, data_dir, name))
        for key in keys:
            result = checks.check_unique_keys(table, key)
            results.append(
                result.select(F.lit(",".join(key)).alias("key_columns"), "*")
            )
    return _record(Warehouse(spark, warehouse_dir), "primary_key_duplicates", results)


def null_threshold(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check each source field of the refined trades against its null rate threshold."""
    refined = NamedTable(REFINED_TRADES_NAME, inputs.refined_trades(spark, data_dir))
    result = checks.check_null_shares(refined, NULL_LIMITS)
    return _record(Warehouse(spark, warehouse_dir), "null_threshold", [result])


def audit_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single audit row reporting whether the refined trades net to zero overall."""
    refined = NamedTable(REFINED_TRADES_NAME, inputs.refined_trades(spark, data_dir))
    return checks.build_audit_table([checks.check_balance(refined)], now())


def audit_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the mirror's overall row count, unique key and null checks into one audit table."""
    source, mirror = _read_source_and_mirror(spark, data_dir)
    null_limits = {"account_id": NULL_LIMITS["account_id"]}
    results = [
        checks.check_row_counts(source, mirror),
        checks.check_unique_keys(mirror, ["source_seq"]),
        checks.check_null_shares(mirror, null_limits).drop("column_name"),
    ]
    return checks.build_audit_table(results, now())


def check_daily_balance(refined: DataFrame) -> DataFrame:
    """Check that trades net to zero per day and currency, and report the net of invalid trades."""
    net = total("signed_notional")
    invalid_net = null_to_zero(
        total(F.when(~trades.is_valid(), F.col("signed_notional")))
    )
    return refined.groupBy(trades.trade_date(), "currency").agg(
        F.count("*").alias("trade_count"),
        net.alias("net_signed_notional"),
        invalid_net.alias("invalid_net"),
        checks.status_from_condition(net == 0, otherwise=checks.WARN).alias("status"),
    )


def balance_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the overall balance check by day and currency to locate imbalances."""
    return check_daily_balance(inputs.refined_trades(spark, data_dir))


def union_source_and_mirror(source: DataFrame, mirror: DataFrame) -> DataFrame:
    """Union the mirrored columns of both tables, tagging each row's origin with `_in_source`."""
    columns = ["source_seq", *MIRRORED_COLUMNS]
    return source.select(*columns, F.lit(True).alias("_in_source")).unionByName(
        mirror.select(*columns, F.lit(False).alias("_in_source"))
    )


def find_reconciliation_breaks(source: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return each `source_seq` whose rows are missing, extra or different in the mirror.

    The tables are unioned and aggregated, so heavily duplicated keys cause no join fan-out. Only
    row hashes are shuffled at first; full values are compared for the few keys whose hashes differ.
    """
    combined = union_source_and_mirror(source, mirror)
    source_count = F.count_if("_in_source")
    mirror_count = F.count_if(~F.col("_in_source"))
    value_hash = row_hash(MIRRORED_COLUMNS)
    break_types = {
        "MISSING_IN_MIRROR": mirror_count == 0,
        "MISSING_IN_SOURCE": source_count == 0,
        "VALUE_MISMATCH": F.min(value_hash) != F.max(value_hash),
        "COUNT_MISMATCH": source_count != mirror_count,
    }
    classified = combined.groupBy("source_seq").agg(
        first_matching_label(break_types).alias("break_type"),
        source_count.alias("source_rows"),
        mirror_count.alias("mirror_rows"),
    )
    breaks = materialize(classified.where(F.isnotnull("break_type")))

    mismatched_keys = breaks.where(F.col("break_type") == "VALUE_MISMATCH").select(
        "source_seq"
    )
    diff_columns = all_matching_labels(
        {name: has_multiple_values(name) for name in MIRRORED_COLUMNS}
    )
    mismatched_rows = semi_join(combined, mismatched_keys)
    details = mismatched_rows.groupBy("source_seq").agg(
        diff_columns.alias("differing_columns")
    )
    return breaks.join(details, "source_seq", "left")


def reconciliation_breaks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the row-level breaks behind a row count or checksum mismatch with the mirror."""
    breaks = find_reconciliation_breaks(
        *(table.rows for table in _read_source_and_mirror(spark, data_dir))
    )
    return Warehouse(spark, warehouse_dir).write("audit/reconciliation_breaks", breaks)


def reconcile_layer_counts(raw: DataFrame) -> DataFrame:
    """Count each load's raw rows by outcome: duplicate, superseded, dropped, invalid or valid."""
    is_null_id = F.isnull("trade_id")
    message_counts = raw.groupBy(
        "batch_id", "source_seq", is_null_id.alias("_no_id")
    ).count()
    raw_counts = message_counts.groupBy("batch_id").agg(
        F.sum("count").alias("raw_rows"),
        F.count_if(~F.col("_no_id")).alias("_named"),
        F.count_if("_no_id").alias("_unnamed"),
    )
    refined_counts = (
        trades.refine(raw)
        .groupBy("batch_id")
        .agg(
            F.count_if(~is_null_id).alias("_named_kept"),
            F.count_if(is_null_id).alias("_unnamed_kept"),
            F.count_if(~trades.is_valid()).alias("invalid_rows"),
            F.count_if(trades.is_valid()).alias("valid_rows"),
            total(F.when(trades.is_valid(), F.col("notional"))).alias("valid_notional"),
        )
    )
    return raw_counts.join(refined_counts, "batch_id", "left").select(
        "batch_id",
        "raw_rows",
        (F.col("raw_rows") - F.col("_named") - F.col("_unnamed")).alias(
            "repeated_rows"
        ),
        (F.col("_named") - null_to_zero("_named_kept")).alias("superseded_rows"),
        (F.col("_unnamed") - null_to_zero("_unnamed_kept")).alias("dropped_null_ids"),
        *(
            null_to_zero(name).alias(name)
            for name in ("invalid_rows", "valid_rows", "valid_notional")
        ),
    )


def layer_count_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across the raw, refined and curated layers."""
    return reconcile_layer_counts(inputs.read_raw_trades(spark, data_dir))


def curated_tie_out(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check that the curated tables neither drop nor double-count any valid trade or amount."""
    required_columns = ["symbol", "side", "currency", "quantity", "price", "notional"]
    refined, history = inputs.load_trades_and_history(spark, data_dir, required_columns)
    summaries = curated.build_daily_summary(refined), curated.summarize_positions(
        refined, history
    )
    results = reconcile_curated_tables(refined, *summaries, now())
    return Warehouse(spark, warehouse_dir).write("audit/curated_tie_out", results)


def _read_source_and_mirror(spark: SparkSession, data_dir: str) -> list[NamedTable]:
    table_names = ("trade_events", "trade_mirror")
    return [NamedTable(name, read_input(spark, data_dir, name)) for name in table_names]


def _record(
    warehouse: Warehouse, check_name: str, results: Sequence[DataFrame]
) -> DataFrame:
    return warehouse.write(
        f"audit/{check_name}", checks.build_audit_table(results, now())
    )
