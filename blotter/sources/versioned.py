"""A load-partitioned table with a commit log. Only one writer at a time is supported."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import now
from blotter.operators.versions import APPEND, OVERWRITE, RESTORE, VersionLog
from blotter.sources.files import glob, join_path, make_folder
from blotter.sources.loads import LoadPartitionedTable
from blotter.sources.tables import is_committed, replace_folder

KEPT = "KEPT"
EXPIRED = "EXPIRED"
UNCOMMITTED = "UNCOMMITTED"
_ROWS = "rows"
_LOG = "log"
_RETAINED_FROM = "retained_from"


class VersionedTable:
    """A table whose rows are written first and become visible once their log entry is added."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.loads = LoadPartitionedTable(spark, join_path(path, _ROWS))

    def adopt(self, df: DataFrame, log_entries: DataFrame) -> VersionedTable:
        """Import rows that already have a batch_id, along with their commit log."""
        self.loads.append(df)
        replace_folder(join_path(self.path, _LOG), VersionLog(log_entries).entries)
        return self

    def exists(self) -> bool:
        """Return whether a fully committed table exists at this path."""
        return is_committed(self.spark, join_path(self.path, _LOG))

    def log(self) -> VersionLog:
        """Read the current commit log."""
        markers = glob(self.spark, join_path(self.path, _RETAINED_FROM, "*"))
        retained_from = max(
            (int(marker.rpartition("/")[2]) for marker in markers), default=None
        )
        return VersionLog(
            self.spark.read.parquet(join_path(self.path, _LOG)), retained_from
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version` (default: latest)."""
        log = self.log()
        return log.read(self.loads.read(), log.latest() if version is None else version)

    def commit(self, df: DataFrame, overwrite: bool = False) -> int:
        """Commit `df` as a new version and return the version number."""
        version = self._next_version()
        self.loads.append(df.withColumn("batch_id", F.lit(version).cast("bigint")))
        self._record(version, OVERWRITE if overwrite else APPEND)
        return version

    def restore(self, target_version: int) -> int:
        """Commit a new version that restores `target_version`, without copying or deleting rows."""
        self.log().reaches(target_version)
        version = self._next_version()
        self._record(version, RESTORE, target_version)
        return version

    def retain(self, num_versions: int) -> None:
        """Expire all but the latest `num_versions` versions. Reading an expired one is an error."""
        oldest_retained = self.log().nth_newest(num_versions)
        make_folder(
            self.spark, join_path(self.path, _RETAINED_FROM, str(oldest_retained))
        )

    def outcomes(self, loads_df: DataFrame) -> DataFrame:
        """Label each batch_id in `loads_df` or the log as KEPT, EXPIRED or UNCOMMITTED."""
        log = self.log()
        committed_ids = log.entries.select("batch_id")
        retained_ids = (
            committed_ids
            if log.retained_from is None
            else log.reached_since(log.retained_from)
        )
        retained_df = retained_ids.withColumn("outcome", F.lit(KEPT))
        outcomes_df = committed_ids.join(retained_df, "batch_id", "left").fillna(
            {"outcome": EXPIRED}
        )
        return loads_df.join(outcomes_df, "batch_id", "full").fillna(
            {"outcome": UNCOMMITTED}
        )

    def unneeded_folders(self) -> list[str]:
        """List the partitions that no retained version references, relative to the table path.

        Deleting them is left to the storage owner, and is safe only while no load is being written.
        """
        stored_df = self.loads.stored_loads().withColumn("_stored", F.lit(True))
        unreferenced_df = self.outcomes(stored_df).where(
            F.col("_stored") & (F.col("outcome") != KEPT)
        )
        load_ids = unreferenced_df.select("batch_id").collect()
        return [
            join_path(_ROWS, self.loads.folder_of(load_id))
            for (load_id,) in sorted(load_ids)
        ]

    def _next_version(self) -> int:
        """Return a version number above every logged version and any uncommitted load."""
        used_ids = self.loads.stored_loads().union(
            self.log().entries.select("batch_id")
        )
        return (used_ids.agg(F.max("batch_id")).first()[0] or 0) + 1

    def _record(
        self, version: int, operation: str, restored_version: int | None = None
    ) -> None:
        min_commit_ts = F.max("committed_at") + F.lit(timedelta(microseconds=1))
        log_entry = self.log().entries.agg(
            F.lit(version).cast("bigint").alias("batch_id"),
            F.greatest(F.lit(now()), min_commit_ts).alias("committed_at"),
            F.lit(operation).alias("operation"),
            F.lit(restored_version).cast("bigint").alias("restored_version"),
        )
        log_entry.write.mode("append").parquet(join_path(self.path, _LOG))
