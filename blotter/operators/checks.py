"""Reconciliation checks. Each is a lazy aggregation that reports failures as audit rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.compare import checksum
from blotter.functions.decimals import null_to_zero, ratio_half_up, total

PASS, FAIL, WARN = "PASS", "FAIL", "WARN"
AUDIT_COLUMNS = (
    "check_name",
    "source_table",
    "target_table",
    "status",
    "metric_value",
    "details",
    "audit_ts",
)

# Templates for the `details` column. Consumers of the audit table depend on the exact wording.
_ROW_COUNT_DETAILS = "source_count=%s, target_count=%s"
_DUPLICATE_DETAILS = "duplicate_key_count=%s"
_CHECKSUM_DETAILS = "columns=%s"
_TOTAL_DETAILS = "difference=%s"
_NULL_DETAILS = "column=%s, nulls=%s, rows=%s"
_BALANCE_DETAILS = "Net signed notional should be explained by inventory movement."

_SIDE_COLUMNS = ("_source", "_target")


class NamedTable(NamedTuple):
    """A DataFrame to check and the table name to report in its audit rows."""

    name: str
    rows: DataFrame


def status_from_condition(condition: Column, otherwise: str = FAIL) -> Column:
    """Return PASS where `condition` is true, and `otherwise` where it is false or null."""
    return F.when(condition, PASS).otherwise(otherwise)


def audit_fields(
    check_name: str,
    table_names: Sequence[str],
    status: Column,
    metric: Column,
    details: Column,
) -> list[Column]:
    """Build the audit columns for a single table or a source/target pair."""
    return [
        F.lit(check_name).alias("check_name"),
        F.lit(table_names[0]).alias("source_table"),
        F.lit(table_names[-1]).alias("target_table"),
        status.alias("status"),
        metric.cast("string").alias("metric_value"),
        details.alias("details"),
    ]


def build_audit_table(results: Sequence[DataFrame], run_ts: datetime) -> DataFrame:
    """Union the check results and add the run timestamp as `audit_ts`."""
    if not results:
        raise ValueError("an audit needs at least one check")
    return reduce(DataFrame.unionByName, results).withColumn("audit_ts", F.lit(run_ts))


def check_row_counts(
    source: NamedTable, target: NamedTable, by: Sequence[str] = ()
) -> DataFrame:
    """Check that source and target row counts match, overall or per `by` group."""
    counts_df = _aggregate_source_and_target(source, target, F.count("*"), by)
    return counts_df.select(
        *by, *row_count_fields([source.name, target.name], *map(F.col, _SIDE_COLUMNS))
    )


def check_totals(
    source: NamedTable, target: NamedTable, columns: Sequence[str]
) -> DataFrame:
    """Check that column totals match regardless of table grain. Returns one row per column."""

    def sum_columns(table: NamedTable, side: str) -> DataFrame:
        return table.rows.agg(
            *(F.sum(name).alias(f"{side}_{name}") for name in columns)
        )

    def build_audit_row(name: str) -> Column:
        source_sum, target_sum = (
            null_to_zero(F.sum(f"{side}_{name}")) for side in ("source", "target")
        )
        metric = F.format_string("%s:%s", source_sum, target_sum)
        details = F.format_string(_TOTAL_DETAILS, source_sum - target_sum)
        status = status_from_condition(source_sum == target_sum)
        table_names = [source.name, target.name]
        return F.struct(
            *audit_fields(f"{name}_match", table_names, status, metric, details)
        )

    totals_df = sum_columns(source, "source").unionByName(
        sum_columns(target, "target"), allowMissingColumns=True
    )
    return totals_df.agg(F.array(*map(build_audit_row, columns)).alias("rows")).select(
        F.inline("rows")
    )


def check_checksums(
    source: NamedTable,
    target: NamedTable,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Check that the checksums of `columns` match, overall or per `by` group.

    Duplicate rows affect the checksum. Columns with mismatched types are compared as strings.
    """
    source_types, target_types = (
        table.rows.select(*columns).dtypes for table in (source, target)
    )
    string_casts = {
        name: F.col(name).cast("string")
        for (name, source_type), (_, target_type) in zip(source_types, target_types)
        if source_type != target_type
    }
    tables = [
        NamedTable(table.name, table.rows.withColumns(string_casts))
        for table in (source, target)
    ]
    checksums_df = _aggregate_source_and_target(*tables, checksum(columns), by)
    table_names = [source.name, target.name]
    return checksums_df.select(
        *by, *checksum_fields(table_names, columns, *map(F.col, _SIDE_COLUMNS))
    )


def check_unique_keys(table: NamedTable, keys: Sequence[str]) -> DataFrame:
    """Check that `keys` are unique. The metric counts duplicated keys, including null keys."""
    duplicate_count_df = count_duplicate_keys(table.rows, keys)
    return duplicate_count_df.select(
        *duplicate_fields(table.name, F.col("repeated_keys"))
    )


def count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single row with the number of duplicated keys as `repeated_keys`."""
    key_counts_df = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return key_counts_df.agg(F.count_if(F.col("_rows") > 1).alias("repeated_keys"))


def check_null_shares(table: NamedTable, thresholds: Mapping[str, float]) -> DataFrame:
    """Check each column's null rate against its threshold. Returns one row per `column_name`.

    All columns are counted in a single pass. An empty table has a null rate of 0.
    """
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(name)).alias("nulls"),
            F.lit(Decimal(str(threshold))).cast("decimal(17,15)").alias("allowed"),
        )
        for name, threshold in thresholds.items()
    ]
    counts_df = table.rows.agg(
        F.count("*").alias("rows"), F.array(*column_stats).alias("columns")
    )
    fields = null_share_fields(
        table.name, *map(F.col, ("column_name", "nulls", "rows", "allowed"))
    )
    return counts_df.select("rows", F.inline("columns")).select("column_name", *fields)


def check_balance(table: NamedTable, amount_col: str = "signed_notional") -> DataFrame:
    """Check that signed amounts net to zero. An imbalance only warns: inventory may explain it."""
    return table.rows.agg(*balance_fields(table.name, total(amount_col)))


def row_count_fields(
    table_names: Sequence[str], source_count: Column, target_count: Column
) -> list[Column]:
    """Build the audit columns for a row count comparison."""
    details = F.format_string(_ROW_COUNT_DETAILS, source_count, target_count)
    return _equality_check_fields(
        "row_count_match", table_names, source_count, target_count, details
    )


def checksum_fields(
    table_names: Sequence[str],
    columns: Sequence[str],
    source_checksum: Column,
    target_checksum: Column,
) -> list[Column]:
    """Build the audit columns for a checksum comparison over `columns`."""
    details = F.lit(_CHECKSUM_DETAILS % ",".join(columns))
    return _equality_check_fields(
        "checksum_match", table_names, source_checksum, target_checksum, details
    )


def duplicate_fields(table_name: str, duplicate_count: Column) -> list[Column]:
    """Build the audit columns for a duplicate key check."""
    details = F.format_string(_DUPLICATE_DETAILS, duplicate_count)
    status = status_from_condition(duplicate_count == 0)
    return audit_fields(
        "primary_key_duplicates", [table_name], status, duplicate_count, details
    )


def null_share_fields(
    table_name: str,
    column_name: Column,
    null_count: Column,
    row_count: Column,
    allowed: Column,
) -> list[Column]:
    """Build the audit columns for a null rate check. `allowed` is the highest passing rate."""
    return audit_fields(
        "null_threshold",
        [table_name],
        status=status_from_condition(null_count <= row_count * allowed),
        metric=null_to_zero(ratio_half_up(null_count, row_count, places=6)),
        details=F.format_string(_NULL_DETAILS, column_name, null_count, row_count),
    )


def balance_fields(table_name: str, net_amount: Column) -> list[Column]:
    """Build the audit columns for a net balance check."""
    status = status_from_condition(net_amount == 0, otherwise=WARN)
    return audit_fields(
        "balance_validation", [table_name], status, net_amount, F.lit(_BALANCE_DETAILS)
    )


def _aggregate_source_and_target(
    source: NamedTable, target: NamedTable, measure: Column, by: Sequence[str]
) -> DataFrame:
    """Aggregate an additive measure as `_source` and `_target`, using 0 for a side with no rows."""
    source_df = source.rows.groupBy(*by).agg(measure.alias("_source"))
    target_df = target.rows.groupBy(*by).agg(measure.alias("_target"))
    return (
        source_df.unionByName(target_df, allowMissingColumns=True)
        .groupBy(*by)
        .agg(*(null_to_zero(F.sum(side)).alias(side) for side in _SIDE_COLUMNS))
    )


def _equality_check_fields(
    check_name: str,
    table_names: Sequence[str],
    source: Column,
    target: Column,
    details: Column,
) -> list[Column]:
    metric = F.concat_ws(":", source.cast("string"), target.cast("string"))
    return audit_fields(
        check_name,
        table_names,
        status_from_condition(source == target),
        metric,
        details,
    )
