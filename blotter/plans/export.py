"""Export the gold and audit tables to a data warehouse, conformed to its table schemas."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.times import now, to_utc_ntz
from blotter.layers import audit, curated, inputs
from blotter.operators.schema import conform_to_schema
from blotter.session import run_concurrently
from blotter.sources import tables
from blotter.sources.scratch import ScratchFolder
from blotter.sources.tables import Warehouse

DAILY_EXPORT = "DAILY_TRADE_SUMMARY"
POSITION_EXPORT = "ACCOUNT_POSITION_SUMMARY"
AUDIT_EXPORT = "RECONCILIATION_RESULTS"

# Schemas of the data warehouse tables. Each also has a trailing LOADED_AT column.
EXPORT_SCHEMAS = {
    DAILY_EXPORT: (
        "TRADE_DATE date, SYMBOL string, SIDE string, CURRENCY string, TRADE_COUNT bigint, "
        "TOTAL_QUANTITY bigint, GROSS_NOTIONAL decimal(18,2), NET_SIGNED_NOTIONAL decimal(18,2), "
        "AVG_PRICE decimal(18,4)"
    ),
    POSITION_EXPORT: (
        "ACCOUNT_ID string, CUSTOMER_ID string, REGION string, STATUS string, TRADE_COUNT bigint, "
        "NET_SIGNED_NOTIONAL decimal(18,2), GROSS_NOTIONAL decimal(18,2)"
    ),
    AUDIT_EXPORT: (
        "CHECK_NAME string, SOURCE_TABLE string, TARGET_TABLE string, STATUS string, "
        "METRIC_VALUE string, DETAILS string, AUDIT_TS timestamp_ntz"
    ),
}
# Source table for each export.
EXPORT_SOURCES = {
    DAILY_EXPORT: tables.GOLD_DAILY_SUMMARY,
    POSITION_EXPORT: tables.GOLD_ACCOUNT_POSITIONS,
    AUDIT_EXPORT: tables.AUDIT_RESULTS,
}


def conform_to_export_schema(
    export_name: str, df: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Conform `df` to an export schema by column name. Amounts that overflow become null."""
    conformed = conform_to_schema(df, StructType.fromDDL(EXPORT_SCHEMAS[export_name]))
    return conformed.withColumn("LOADED_AT", to_utc_ntz(F.lit(loaded_at)))


def export_layers(
    read_table: Callable[[str], DataFrame],
    target: Warehouse,
    run_ts: datetime | None = None,
) -> None:
    """Overwrite the three export tables from `read_table`, using a shared load timestamp."""
    loaded_at = run_ts or now()
    writes = (
        partial(
            target.write,
            export_name,
            conform_to_export_schema(export_name, read_table(table), loaded_at),
        )
        for export_name, table in EXPORT_SOURCES.items()
    )
    run_concurrently(target.spark, *writes)


def load_staged(
    staged_paths: Sequence[str], export_name: str, target: Warehouse
) -> DataFrame:
    """Load staged Parquet directories into an export table, ignoring column case and order.

    Each directory is read with its own schema, since a column's type may differ between them.
    """
    if not staged_paths:
        raise ValueError("there is nothing to load")
    loaded_at = now()
    dfs = (
        conform_to_export_schema(
            export_name, target.spark.read.parquet(path), loaded_at
        )
        for path in staged_paths
    )
    return target.write(export_name, reduce(DataFrame.unionByName, dfs))


def curated_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Compute and export both gold tables and the audit results; return the exported positions."""
    scratch = ScratchFolder(spark, "silver").remove_at_exit()
    staging = Warehouse(spark, scratch.path)
    target = Warehouse(spark, export_dir)
    run_ts = now()
    (refined, checksum), history = run_concurrently(
        spark,
        lambda: audit.store_with_checksum(
            staging, inputs.refined_trades(spark, data_dir)
        ),
        lambda: staging.write(
            tables.SILVER_ACCOUNT_HISTORY, inputs.account_history(spark, data_dir)
        ),
    )
    raw = inputs.read_raw_trades(spark, data_dir)
    source_tables = {
        tables.GOLD_DAILY_SUMMARY: curated.build_daily_summary(refined),
        tables.GOLD_ACCOUNT_POSITIONS: curated.summarize_positions(refined, history),
        tables.AUDIT_RESULTS: audit.standard_checks(raw, refined, checksum, run_ts),
    }
    export_layers(source_tables.get, target, run_ts)
    scratch.remove_all()
    return target.read(POSITION_EXPORT)
