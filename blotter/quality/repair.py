"""Resynchronize the secondary site's mirror with the raw trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.compare import checksum, first_matching_label
from blotter.functions.times import now
from blotter.layers import inputs
from blotter.operators import checks
from blotter.operators.checks import NamedTable
from blotter.operators.totals import SIGN_COLUMN, as_insertions, as_retractions
from blotter.quality.reconciliation import MIRRORED_COLUMNS
from blotter.sources.feeds import read_input
from blotter.sources.loads import LoadPartitionedTable
from blotter.sources.progress import ProgressTracker
from blotter.sources.tables import Warehouse

MIRROR_COPY = "mirror/trades"
REPAIR_LOG = "mirror/repair_log"
REPAIR_AUDIT = "audit/mirror_repair"
ADDED, REMOVED = "ADDED", "REMOVED"

_COLUMNS = ("source_seq", *MIRRORED_COLUMNS)


class MirrorTable:
    """A stored mirror of the raw trades, with a log of the rows each repair removed and added."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.copy = LoadPartitionedTable(warehouse.spark, warehouse.path(MIRROR_COPY))
        self.log = LoadPartitionedTable(
            warehouse.spark, warehouse.path(REPAIR_LOG), "repair_no"
        )
        self._progress = ProgressTracker(warehouse.spark, self.log.path)

    def store(self, df: DataFrame) -> None:
        """Overwrite the mirror with `df` and reset the repair log."""
        df = df.select(*_COLUMNS)
        empty_diff = _diff_rows(df, df).limit(0)
        self.log.replace_all(
            empty_diff.withColumn(self.log.load, F.lit(0).cast("bigint"))
        )
        self.copy.replace_all(df)

    def repair(self, source: DataFrame) -> None:
        """Rewrite loads whose row count or checksum differs from the source, then audit the mirror.

        Changes are logged before any load is modified. If a repair is interrupted, the retry keeps
        that log entry and rewrites the loads that still differ.
        """
        source = source.select(*_COLUMNS)
        mirror = self.copy.read()
        mismatched_loads = _find_mismatched_loads(source, mirror)
        if mismatched_loads:
            is_affected = F.col("batch_id").isin(list(mismatched_loads))
            repair_no = self._progress.begin()
            if not self.warehouse.is_complete(
                f"{REPAIR_LOG}/{self.log.folder_of(repair_no)}"
            ):
                changes = _diff_rows(
                    source.where(is_affected), mirror.where(is_affected)
                )
                self.log.append_load(repair_no, changes)
            self.copy.append(source.where(is_affected))
            for load in (
                load for load, in_source in mismatched_loads.items() if not in_source
            ):
                self.copy.append_load(load, source.limit(0))
        self._progress.finish()

        tables = NamedTable("trade_events", source), NamedTable(
            "trade_mirror", self.copy.read()
        )
        results = [
            checks.check_row_counts(*tables),
            checks.check_checksums(*tables, _COLUMNS),
        ]
        self.warehouse.write(REPAIR_AUDIT, checks.build_audit_table(results, now()))


def mirror_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the mirror, repair its mismatched loads, and report the action taken for each load."""
    original_mirror = read_input(spark, data_dir, "trade_mirror")
    mirror = MirrorTable(Warehouse(spark, warehouse_dir))
    mirror.store(original_mirror)
    mirror.repair(inputs.read_raw_trades(spark, data_dir))

    def label_rows(df: DataFrame, label: str) -> DataFrame:
        return df.select(
            "batch_id", F.lit(label).alias("change"), F.lit(1).alias("occurrences")
        )

    aliases = {
        label: f"rows_{label.lower()}" for label in ("BEFORE", REMOVED, ADDED, "AFTER")
    }
    counts = (
        mirror.log.read()
        .select("batch_id", "change", "occurrences")
        .union(label_rows(original_mirror, "BEFORE"))
        .union(label_rows(mirror.copy.read(), "AFTER"))
        .groupBy("batch_id")
        .pivot("change", list(aliases))
        .sum("occurrences")
        .toDF("batch_id", *aliases.values())
        .fillna(0)
    )
    actions = {
        ADDED: F.col("rows_before") == 0,
        "DROPPED": F.col("rows_after") == 0,
        "KEPT": F.col("rows_removed") + F.col("rows_added") == 0,
    }
    action = first_matching_label(actions, otherwise="REPAIRED").alias("action")
    return counts.select("batch_id", action, *aliases.values())


def _find_mismatched_loads(source: DataFrame, mirror: DataFrame) -> dict[int, bool]:
    """Map each load whose partition must be rewritten to whether it exists in the source."""

    def control_totals(df: DataFrame) -> DataFrame:
        totals = F.struct(F.count("*"), checksum(_COLUMNS))
        return df.groupBy("batch_id").agg(totals.alias("sums"))

    joined = control_totals(source).join(
        control_totals(mirror).toDF("batch_id", "copied"), "batch_id", "full"
    )
    mismatched = joined.where(~F.col("sums").eqNullSafe(F.col("copied")))
    return dict(mismatched.select("batch_id", F.isnotnull("sums")).collect())


def _diff_rows(source: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return the rows to be ADDED to or REMOVED from the mirror, with their occurrence counts."""
    net_count = F.col("_net")
    return (
        as_insertions(source)
        .unionByName(as_retractions(mirror))
        .groupBy(*_COLUMNS)
        .agg(F.sum(SIGN_COLUMN).alias("_net"))
        .where(net_count != 0)
        .withColumn("change", F.when(net_count > 0, ADDED).otherwise(REMOVED))
        .select(*_COLUMNS, "change", F.abs(net_count).alias("occurrences"))
    )
