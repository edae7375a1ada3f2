"""Continuous reconciliation of raw trades against the secondary site's mirror."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.compare import first_matching_label, row_hash
from blotter.operators.totals import SIGN_COLUMN
from blotter.quality.reconciliation import MIRRORED_COLUMNS, union_source_and_mirror
from blotter.sources.journal import JournalTable, entries_of
from blotter.sources.scratch import materialize
from blotter.sources.tables import Warehouse
from blotter.streaming.job import UpsertStream

# State columns per source_seq and the aggregates that update them. Min and max are idempotent.
_MIN_MAX_AGGREGATES = {
    "source_load": F.min,
    "mirror_load": F.min,
    "low_hash": F.min,
    "high_hash": F.max,
}


class MirrorStream(UpsertStream):
    """Tracks open reconciliation breaks between source and mirror, however far either lags.

    A stream-stream join emits an unmatched row only after the watermark passes, and cannot retract
    it. This job stores fixed-size state per `source_seq` in Parquet instead. Each micro-batch reads
    the state for its own range of sequence numbers and reclassifies them.
    """

    name = "mirror_reconciliation"
    inputs = ("trade_events", "trade_mirror")

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.seen = JournalTable(
            entries_of(warehouse, "audit/seen_numbers"), ["source_seq"]
        )
        self.table = JournalTable(
            entries_of(warehouse, "audit/open_breaks"), ["source_seq"]
        )

    def apply(self, source_df: DataFrame, mirror_df: DataFrame) -> None:
        self._remember(union_source_and_mirror(source_df, mirror_df))
        self._judge()

    def result(self) -> DataFrame:
        return self.table.read()

    def _remember(self, batch_df: DataFrame) -> None:
        in_source = F.col("_in_source")
        value_hash = row_hash(MIRRORED_COLUMNS)
        batch_ids = (
            F.when(side, F.col("batch_id")) for side in (in_source, ~in_source)
        )
        new_df = batch_df.select("source_seq", *batch_ids, value_hash, value_hash).toDF(
            "source_seq", *_MIN_MAX_AGGREGATES
        )
        existing_df = new_df.where(F.lit(False))
        if self.seen.position():
            source_seq = F.col("source_seq")
            in_range = source_seq.between(
                *new_df.agg(F.min(source_seq), F.max(source_seq)).first()
            )
            existing_df = materialize(
                self.seen.read(matching=new_df.select("source_seq")).where(in_range)
            )
        agg_exprs = (
            agg_fn(name).alias(name) for name, agg_fn in _MIN_MAX_AGGREGATES.items()
        )
        merged_df = (
            new_df.unionByName(existing_df).groupBy("source_seq").agg(*agg_exprs)
        )
        self.seen.replace(existing_df.select("source_seq"), merged_df)

    def _judge(self) -> None:
        """Reclassify the keys in the latest state commit. A retried micro-batch recommits them."""
        (latest_version,) = self.seen.position()
        updated_df = self.seen.changes((latest_version - 1,), (latest_version,)).where(
            F.col(SIGN_COLUMN) > 0
        )
        break_conditions = {
            "MISSING_IN_MIRROR": F.isnull("mirror_load"),
            "MISSING_IN_SOURCE": F.isnull("source_load"),
            "VALUE_MISMATCH": F.col("low_hash") != F.col("high_hash"),
        }
        batch_id = F.coalesce("source_load", "mirror_load").alias("batch_id")
        classified_df = updated_df.select(
            "source_seq",
            first_matching_label(break_conditions).alias("break_type"),
            batch_id,
        )
        stale_keys_df = updated_df.select("source_seq")
        if self.table.position():
            stale_keys_df = self.table.read(matching=stale_keys_df).select("source_seq")
        self.table.replace(
            stale_keys_df,
            classified_df.where(F.isnotnull("break_type")),
            (latest_version,),
        )


def stream_mirror_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the source and mirror trades and return the breaks that remain open."""
    return MirrorStream(Warehouse(spark, warehouse_dir)).replay(data_dir)
