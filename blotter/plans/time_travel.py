"""Time travel jobs for the trade table: list, read, compare, restore and expire versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.compare import first_matching_label
from blotter.functions.decimals import null_to_zero, total
from blotter.functions.times import utc
from blotter.layers import inputs, trades
from blotter.operators.versions import VersionLog
from blotter.sources.feeds import read_input
from blotter.sources.scratch import ScratchFolder, resolve_output_folder
from blotter.sources.versioned import VersionedTable

_VERSIONED_COLUMNS = (*trades.CORE_COLUMNS, "batch_id", "source_seq")
# Position, in commit order, of the version to read when none is specified.
_DEFAULT_VERSION_ORDINAL = 60


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trade table's versions with their parents and sizes, newest first."""
    return _read_version_log(spark, data_dir).history(
        inputs.read_raw_trades(spark, data_dir)
    )


def read_as_of_version(
    spark: SparkSession,
    data_dir: str,
    version: int | None = None,
    account_id: str | None = None,
) -> DataFrame:
    """Read the typed trade messages as of `version`, optionally filtered by account."""
    log = _read_version_log(spark, data_dir)
    version = log.nth(_DEFAULT_VERSION_ORDINAL) if version is None else version
    snapshot = log.read(_read_versioned_rows(spark, data_dir), version)
    return (
        snapshot
        if account_id is None
        else snapshot.where(F.col("account_id") == account_id)
    )


def read_as_of_timestamp(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = utc(2026, 2, 1),
    symbol: str | None = None,
) -> DataFrame:
    """Read the typed trade messages as of `instant`, optionally filtered by symbol."""
    log = _read_version_log(spark, data_dir)
    snapshot = log.read(_read_versioned_rows(spark, data_dir), log.at_time(instant))
    return snapshot if symbol is None else snapshot.where(F.col("symbol") == symbol)


def compare_versions(old_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Return the trades inserted, deleted or updated between two snapshots, ignoring replays."""

    def get_latest_state(raw: DataFrame, alias: str) -> DataFrame:
        refined = trades.refine(raw.where(F.isnotnull("trade_id")))
        state = F.struct(
            "source_seq", F.struct(*trades.TRADE_TERM_COLUMNS).alias("terms")
        )
        return refined.select("trade_id", state.alias(alias))

    change_types = {
        "INSERT": F.isnull("old"),
        "DELETE": F.isnull("new"),
        "UPDATE": F.col("old.terms") != F.col("new.terms"),
    }
    field_paths = {
        "source_seq": "source_seq",
        "quantity": "terms.quantity",
        "price": "terms.price",
    }
    return (
        get_latest_state(old_raw, "old")
        .join(get_latest_state(new_raw, "new"), "trade_id", "full")
        .select(
            "trade_id",
            first_matching_label(change_types).alias("change_type"),
            *(
                F.col(f"{side}.{path}").alias(f"{side}_{name}")
                for name, path in field_paths.items()
                for side in ("old", "new")
            ),
        )
        .where(F.isnotnull("change_type"))
    )


def version_change_feed(
    spark: SparkSession, data_dir: str, old: int | None = None, new: int | None = None
) -> DataFrame:
    """Return the change feed from version `old` to version `new` (the latest by default)."""
    log = _read_version_log(spark, data_dir)
    raw = inputs.read_raw_trades(spark, data_dir)
    old = log.nth(_DEFAULT_VERSION_ORDINAL) if old is None else old
    new = log.latest() if new is None else new
    return compare_versions(log.read(raw, old), log.read(raw, new))


def rollback_to_version(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    target: int | None = None,
) -> DataFrame:
    """Restore `target` as the trade table's latest version and summarize the restored rows.

    If `table_dir` has no versioned table yet, one is initialized from `data_dir`. The default
    target is the version before the last overwrite.
    """
    table = VersionedTable(spark, resolve_output_folder(spark, table_dir))
    if not table.exists():
        table.adopt(
            _read_versioned_rows(spark, data_dir),
            read_input(spark, data_dir, "load_log"),
        )
    target = table.log().before_last_overwrite() if target is None else target
    table.restore(target)
    return (
        table.read()
        .groupBy(trades.trade_date(), "validation_status")
        .agg(
            F.count("*").alias("row_count"),
            total("signed_notional").alias("net_signed_notional"),
            F.lit(target).cast("bigint").alias("restored_version"),
        )
    )


def expire_old_versions(
    spark: SparkSession, data_dir: str, retained: int = 30
) -> DataFrame:
    """Copy the raw trades, vacuum data no retained version uses, and report each load's outcome."""
    raw = inputs.read_raw_trades(spark, data_dir)
    scratch = ScratchFolder(spark, "versions").remove_at_exit()
    table = VersionedTable(spark, scratch.path).adopt(
        raw, read_input(spark, data_dir, "load_log")
    )
    table.retain(retained)
    for folder in table.unneeded_folders():
        scratch.remove(folder)

    before = raw.groupBy("batch_id").agg(F.count("*").alias("rows_before"))
    after = table.loads.read().groupBy("batch_id").agg(F.count("*").alias("rows_after"))
    counts = (
        null_to_zero(F.col(name)).alias(name) for name in ("rows_before", "rows_after")
    )
    load_counts = before.join(after, "batch_id", "left")
    return table.outcomes(load_counts).select("batch_id", "outcome", *counts)


def _read_version_log(spark: SparkSession, data_dir: str) -> VersionLog:
    return VersionLog(read_input(spark, data_dir, "load_log"))


def _read_versioned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_typed_trade_messages(spark, data_dir).select(*_VERSIONED_COLUMNS)
