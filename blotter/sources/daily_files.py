"""An incrementally loaded trade table with small-file compaction per day partition."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.compare import checksum, row_hash
from blotter.functions.times import utc_date
from blotter.sources.files import glob, join_path, make_folder, read_text, write_text
from blotter.sources.schemas import SchemaHistory
from blotter.sources.tables import replace_folder

TARGET_FILE_BYTES = 128 * 2**20

_DAY = "trade_day"
_LOAD = "batch_id"
_RUN = "compaction"
_LOADED = "loaded"
_MERGED = "merged"
_LOG = "_compactions"
# The partition value that Spark writes for nulls.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class CompactionError(RuntimeError):
    """Raised when compacted files do not contain the same rows as their source files."""


class DailyFiles:
    """Trades partitioned by day and batch under `loaded/`, with compacted days under `merged/`.

    A manifest, written last, maps each compacted day to its compaction run and highest batch ID.
    Readers see the old files until then, so an interrupted compaction never loses or duplicates rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._schema = SchemaHistory(spark, path)

    def append(self, trades: DataFrame) -> None:
        """Write complete batches, each to its own partitions. Writing a batch again overwrites it.

        Raises ValueError if any batch ID is at or below the highest compacted batch ID.
        """
        high_watermark = max(
            (entry["through"] for entry in self._merged_days().values()), default=None
        )
        if (
            high_watermark is not None
            and not trades.where(F.col(_LOAD) <= high_watermark).isEmpty()
        ):
            raise ValueError(f"the loads up to {high_watermark} have been compacted")
        with_day_df = trades.withColumn(_DAY, utc_date(F.col("trade_ts")))
        self._schema.extend(with_day_df.schema)
        make_folder(self.spark, join_path(self.path, _MERGED))
        rebalanced_df = with_day_df.hint("rebalance", _DAY, _LOAD)
        writer = rebalanced_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            join_path(self.path, _LOADED), mode="overwrite", partitionBy=[_DAY, _LOAD]
        )

    def read(self) -> DataFrame:
        """Read all trades with their `trade_day`. Filtering on that column prunes partitions."""
        return self._with_files().drop("_file")

    def files_by_day(self) -> DataFrame:
        """Return the count (`files`) and total size (`bytes`) of each day's active data files."""
        files_df = self._with_files().select(_DAY, "_file").distinct()
        total_bytes = F.sum("_file.size").alias("bytes")
        return files_df.groupBy(_DAY).agg(F.count("*").alias("files"), total_bytes)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> int:
        """Compact days with more files than their size requires; return the number of days compacted."""
        target_file_count = F.ceil(F.col("bytes") / target_bytes)
        fragmented_df = self.files_by_day().where(F.col("files") > target_file_count)
        # Safe to collect: one row per calendar day, regardless of table size.
        target_files_by_day = dict(
            fragmented_df.select(_day_partition_value(), target_file_count).collect()
        )
        if not target_files_by_day:
            return 0

        num_files = _lookup_by_day(target_files_by_day, "bigint")
        df = self.read().where(num_files.isNotNull())
        run_id = len(self._records()) + 1
        run_dir = join_path(self.path, _MERGED, f"{_RUN}={run_id}")
        replace_folder(
            run_dir,
            df.repartition(_DAY, F.pmod(row_hash(df.columns), num_files)),
            [_DAY],
        )

        before, after = map(
            _collect_daily_control_totals,
            (df, self.spark.read.schema(df.schema).parquet(run_dir)),
        )
        if before != after:
            raise CompactionError(
                f"{run_dir} differs from the files that it was to replace"
            )
        new_entries = {
            day: {"run": run_id, "through": batch_id}
            for day, (batch_id, *_) in after.items()
        }
        manifest_path = join_path(self.path, _LOG, f"{run_id:06d}.json")
        write_text(
            self.spark,
            manifest_path,
            json.dumps({**self._merged_days(), **new_entries}),
        )
        return len(target_files_by_day)

    def unneeded_folders(self) -> list[str]:
        """List directories superseded by verified, committed compactions, relative to the table path.

        The storage owner is responsible for deleting them while the table has no active readers.
        """
        obsolete_dirs = []
        for day, entry in self._merged_days().items():
            day_dir = f"{_LOADED}/{_DAY}={day}"
            batch_ids = self._numbers(f"{day_dir}/{_LOAD}=*", _LOAD)
            replaced_dirs = [
                f"{day_dir}/{_LOAD}={batch}"
                for batch in batch_ids
                if batch <= entry["through"]
            ]
            obsolete_dirs += (
                [day_dir]
                if batch_ids and len(replaced_dirs) == len(batch_ids)
                else replaced_dirs
            )
            run_ids = self._numbers(f"{_MERGED}/{_RUN}=*/{_DAY}={day}", _RUN)
            earlier_run_ids = (run_id for run_id in run_ids if run_id < entry["run"])
            obsolete_dirs += [
                f"{_MERGED}/{_RUN}={run_id}/{_DAY}={day}" for run_id in earlier_run_ids
            ]
        return obsolete_dirs

    def _with_files(self) -> DataFrame:
        schema = self._schema.read()
        compaction = _lookup_by_day(
            self._merged_days(), "struct<run: bigint, through: bigint>"
        )
        file_metadata = F.struct(
            "_metadata.file_path", F.col("_metadata.file_size").alias("size")
        )

        def read_active(
            subdir: str, read_schema: StructType, is_active: Column
        ) -> DataFrame:
            df = self.spark.read.schema(read_schema).parquet(
                join_path(self.path, subdir)
            )
            return df.where(is_active).select(
                *schema.names, file_metadata.alias("_file")
            )

        loaded_df = read_active(
            _LOADED,
            schema,
            compaction.isNull() | (F.col(_LOAD) > compaction["through"]),
        )
        compacted_schema = StructType(list(schema)).add(_RUN, "long")
        return loaded_df.unionByName(
            read_active(_MERGED, compacted_schema, F.col(_RUN) == compaction["run"])
        )

    def _merged_days(self) -> dict[str, dict[str, int]]:
        manifest_paths = self._records()
        return (
            json.loads(read_text(self.spark, manifest_paths[-1]))
            if manifest_paths
            else {}
        )

    def _records(self) -> list[str]:
        return glob(self.spark, join_path(self.path, _LOG, "*.json"))

    def _numbers(self, pattern: str, partition_key: str) -> list[int]:
        paths = glob(self.spark, join_path(self.path, pattern))
        return [
            int(path.rpartition(f"/{partition_key}=")[2].partition("/")[0])
            for path in paths
        ]


def _day_partition_value() -> Column:
    return F.coalesce(F.col(_DAY).cast("string"), F.lit(_NULL_PARTITION))


def _lookup_by_day(values_by_day: dict[str, object], kind: str) -> Column:
    """Look up the value for each row's day. Depends only on the day column, allowing partition pruning."""
    return F.from_json(F.lit(json.dumps(values_by_day)), f"map<string, {kind}>")[
        _day_partition_value()
    ]


def _collect_daily_control_totals(rows: DataFrame) -> dict[str, tuple]:
    """Return the highest batch ID, row count and checksum over all columns for each day."""
    totals_df = rows.groupBy(_day_partition_value()).agg(
        F.max(_LOAD), F.count("*"), checksum(sorted(rows.columns))
    )
    return {day: tuple(totals) for day, *totals in totals_df.collect()}
