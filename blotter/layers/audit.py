"""The audit layer: checks that reconcile the raw, refined and curated tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from blotter.functions.compare import checksum, row_hash
from blotter.functions.decimals import TOTAL_TYPE, UNITS_TYPE, null_to_zero
from blotter.layers.trades import filter_valid
from blotter.operators import checks
from blotter.operators.checks import NamedTable
from blotter.operators.totals import (
    ROW_COUNT_COLUMN,
    SIGN_COLUMN,
    IncrementalTotals,
    nullable_sum,
)
from blotter.sources.tables import SILVER_TRADES, Warehouse

# Table names reported in audit rows, and the columns included in the checksum.
RAW_TRADES_NAME = "bronze.trades"
REFINED_TRADES_NAME = "silver.trades"
DAILY_SUMMARY_NAME = "gold.daily_trade_summary"
POSITION_SUMMARY_NAME = "gold.account_position_summary"
CHECKSUM_COLUMNS = ("trade_id", "account_id", "symbol", "side", "quantity", "price")

# Running totals for the standard checks, keyed by name and stored as strings to keep precision.
AuditTotals = Mapping[str, str]
COMPUTED_CHECKSUM = "computed_checksum"
_RAW_ROWS = "raw_rows"


def store_with_checksum(
    warehouse: Warehouse, refined_df: DataFrame
) -> tuple[DataFrame, int]:
    """Write the refined trades and return the stored table with the checksum of the input rows.

    The checksum is collected by an Observation during the write, which avoids a second pass.
    """
    observation = Observation()
    observed_df = refined_df.observe(
        observation, checksum(CHECKSUM_COLUMNS).alias("checksum")
    )
    return warehouse.write(SILVER_TRADES, observed_df), int(observation.get["checksum"])


def standard_checks(
    raw_df: DataFrame, stored_df: DataFrame, computed_checksum: int, run_ts: datetime
) -> DataFrame:
    """Audit stored refined trades: row count, duplicate keys, checksum, null currencies, balance.

    The table is scanned twice: once for duplicate keys and once for the other metrics. Any
    replayed message fails the row count check, because it adds a raw row but no refined row.
    """
    expected_checksum = F.lit(Decimal(computed_checksum)).alias(COMPUTED_CHECKSUM)
    metric_dfs = [
        raw_df.agg(F.count("*").alias(_RAW_ROWS), expected_checksum),
        _audit_aggregates().of(stored_df),
    ]
    return _build_standard_check_rows(metric_dfs, stored_df, run_ts)


def checksum_delta() -> Column:
    """Return an aggregate for the net checksum change from signed change rows."""
    hashes = row_hash(CHECKSUM_COLUMNS).cast(UNITS_TYPE)
    return F.sum(F.when(F.col(SIGN_COLUMN) > 0, hashes).otherwise(-hashes)).alias(
        COMPUTED_CHECKSUM
    )


def update_audit_totals(
    totals: AuditTotals,
    raw_row_count: int,
    changes_df: DataFrame,
    computed_metrics: Mapping,
) -> AuditTotals:
    """Return `totals` plus the new raw rows, stored signed changes and computed checksum delta."""
    literal_columns = {
        _RAW_ROWS: F.lit(raw_row_count).cast("bigint"),
        COMPUTED_CHECKSUM: F.lit(computed_metrics[COMPUTED_CHECKSUM]).cast(UNITS_TYPE),
    }
    deltas_df = _audit_aggregates().of(changes_df).withColumns(literal_columns)
    updated_totals = (
        (null_to_zero(name) + F.lit(totals.get(name, "0")).cast(dtype))
        .cast("string")
        .alias(name)
        for name, dtype in deltas_df.dtypes
    )
    return deltas_df.select(*updated_totals).first().asDict()


def build_checks_from_totals(
    totals: AuditTotals, affected_df: DataFrame, run_ts: datetime
) -> DataFrame:
    """Build the `standard_checks` rows from running totals, without a full table scan.

    Only the keys in `affected_df` can have duplicates.
    """
    dtypes = {"checksum": UNITS_TYPE, COMPUTED_CHECKSUM: UNITS_TYPE, "net": TOTAL_TYPE}
    values = (
        F.lit(totals[name]).cast(dtypes.get(name, "bigint")).alias(name)
        for name in totals
    )
    return _build_standard_check_rows(
        [affected_df.sparkSession.sql("SELECT 1").select(*values)], affected_df, run_ts
    )


def reconcile_curated_tables(
    refined_df: DataFrame,
    daily_df: DataFrame,
    positions_df: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """Reconcile trade count, gross and net notional in both curated tables with the valid trades."""
    measures_df = filter_valid(refined_df).select(
        F.lit(1).alias("trade_count"),
        F.col("notional").alias("gross_notional"),
        F.col("signed_notional").alias("net_signed_notional"),
    )
    source = NamedTable(REFINED_TRADES_NAME, measures_df)
    targets = [
        NamedTable(DAILY_SUMMARY_NAME, daily_df),
        NamedTable(POSITION_SUMMARY_NAME, positions_df),
    ]
    results = [
        checks.check_totals(source, target, measures_df.columns) for target in targets
    ]
    return checks.build_audit_table(results, run_ts)


def _audit_aggregates() -> IncrementalTotals:
    sums = {
        "checksum": row_hash(CHECKSUM_COLUMNS).cast(UNITS_TYPE),
        "null_currencies": F.isnull("currency").cast("bigint"),
        "net": F.col("signed_notional").cast(TOTAL_TYPE),
    }
    return IncrementalTotals((), sums)


def _build_standard_check_rows(
    metric_dfs: list[DataFrame], trades_df: DataFrame, run_ts: datetime
) -> DataFrame:
    """Build the standard audit rows from single-row metrics and duplicate keys in `trades_df`."""
    all_metric_dfs = [*metric_dfs, checks.count_duplicate_keys(trades_df, ["trade_id"])]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), all_metric_dfs
    )
    totals_df = union_df.agg(
        *(null_to_zero(F.max(name)).alias(name) for name in union_df.columns)
    )
    table_name = REFINED_TRADES_NAME
    row_count = F.col(ROW_COUNT_COLUMN)
    null_count = F.col("null_currencies")
    computed_checksum = F.col(COMPUTED_CHECKSUM)
    stored_checksum = F.col("checksum")
    results = [
        checks.row_count_fields(
            [RAW_TRADES_NAME, table_name], F.col(_RAW_ROWS), row_count
        ),
        checks.duplicate_fields(table_name, F.col("repeated_keys")),
        checks.checksum_fields(
            [table_name], CHECKSUM_COLUMNS, computed_checksum, stored_checksum
        ),
        checks.null_share_fields(
            table_name, F.lit("currency"), null_count, row_count, allowed=F.lit(0)
        ),
        checks.balance_fields(table_name, nullable_sum("net")),
    ]
    audit_rows = F.inline(F.array(*(F.struct(*fields) for fields in results)))
    return checks.build_audit_table([totals_df.select(audit_rows)], run_ts)
