"""Warehouse commit log, stored as one small JSON record per version."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import now
from blotter.operators.versions import UnknownVersionError, VersionLog
from blotter.sources.files import exists, glob, join_path, read_text, write_text

UPDATE = "update"
WITHDRAW = "withdraw"
ROLLBACK = "rollback"


@dataclass(frozen=True)
class Commit:
    """Metadata for a warehouse version. Defaults to version 0, an empty warehouse.

    `spans` holds the inclusive ranges of versions whose writes are visible in this version. The
    earliest of those versions rebuilt the tables, via a full run if `on_full_run`. `withdrawn` lists
    excluded batches, `promoted` the extra fields promoted to typed columns, and `tally` the audit totals.
    """

    version: int = 0
    operation: str = UPDATE
    committed_at: str | None = None
    restored_version: int | None = None
    spans: Sequence[Sequence[int]] = ()
    on_full_run: bool = False
    withdrawn: Sequence[int] = ()
    promoted: str | None = None
    tally: Mapping[str, str] = field(default_factory=dict)

    @property
    def base(self) -> int:
        """The version that built the tables from scratch."""
        return self.spans[0][0]

    @property
    def last_write(self) -> int:
        """The latest version with visible writes: this version, unless it is a rollback."""
        return self.spans[-1][1]

    @property
    def delivery(self) -> int:
        """The index of the latest visible delivery, where 0 is the one that built the tables."""
        return self.last_write - self.base

    def shows(self, version: int) -> bool:
        """Return whether the writes of `version` are visible in this version."""
        return any(start <= version <= end for start, end in self.spans)

    def followed_by(self, operation: str) -> Commit:
        """Return a pending commit for the next version, which adds its writes on top of this one."""
        version = self.version + 1
        spans = list(self.spans)
        span_start = spans.pop()[0] if self.shows(self.version) else version
        spans.append((span_start, version))
        pending_commit = replace(
            self, version=version, operation=operation, spans=spans
        )
        return replace(pending_commit, committed_at=None, restored_version=None)


class CommitLog:
    """Single-writer commit log. A version is committed as soon as its record exists."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def latest(self) -> Commit:
        """Return the latest commit, or version 0 if the log is empty."""
        log_files = glob(self._spark, join_path(self._path, "*.json"))
        return (
            Commit(**json.loads(read_text(self._spark, log_files[-1])))
            if log_files
            else Commit()
        )

    def get(self, version: int) -> Commit:
        """Return the commit for `version`."""
        if not exists(self._spark, self._file(version)):
            raise UnknownVersionError(f"version {version} is not in the log")
        return Commit(**json.loads(read_text(self._spark, self._file(version))))

    def at_time(self, timestamp: datetime) -> Commit:
        """Return the latest commit as of `timestamp`."""
        version_log = VersionLog(
            self.history().withColumnRenamed("version", "batch_id")
        )
        return self.get(version_log.at_time(timestamp))

    def add(self, pending_commit: Commit) -> Commit:
        """Commit the next version, keeping commit timestamps strictly increasing."""
        commit_ts = now()
        if pending_commit.version > 1:
            previous_ts = datetime.fromisoformat(
                self.get(pending_commit.version - 1).committed_at
            )
            commit_ts = max(commit_ts, previous_ts + timedelta(microseconds=1))
        commit = replace(pending_commit, committed_at=commit_ts.isoformat())
        write_text(self._spark, self._file(commit.version), json.dumps(asdict(commit)))
        return commit

    def history(self) -> DataFrame:
        """Return all commits with their parent versions, newest first."""
        self.get(1)
        schema = (
            "version long, operation string, committed_at string, restored_version long"
        )
        commits_df = self._spark.read.schema(schema).json(
            self._path, pathGlobFilter="*.json"
        )
        return commits_df.select(
            "version",
            F.nullif(F.col("version") - 1, F.lit(0)).alias("parent_version"),
            "operation",
            F.col("committed_at").cast("timestamp"),
            "restored_version",
        ).orderBy(F.desc("version"))

    def _file(self, version: int) -> str:
        return join_path(self._path, f"{version:09d}.json")
