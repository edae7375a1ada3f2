"""Working folders under the shared `spark.checkpoint.dir`, which outlives any executor."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.files import join_path, resolve_hadoop_path

_ACTIVE_SCRATCH_FOLDERS: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "steps", default=None
)


class ScratchFolder:
    """A temporary folder private to this run; the only place where the library deletes files."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self.path = join_path(
            _get_scratch_root(spark), f"blotter-{purpose}-{uuid.uuid4().hex}"
        )

    def remove(self, relative_path: str) -> None:
        """Delete a file or subfolder inside the scratch folder."""
        if any(part in ("", ".", "..") for part in relative_path.split("/")):
            raise ValueError(
                f"{relative_path!r} does not lie inside the scratch folder"
            )
        file_system, hadoop_path = resolve_hadoop_path(
            self._spark, join_path(self.path, relative_path)
        )
        file_system.delete(hadoop_path, True)

    def remove_all(self) -> None:
        """Delete the folder."""
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> ScratchFolder:
        """Delete the folder on application exit; lazy DataFrames may read it until then."""
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self.path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        return self


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a scratch folder that is deleted on exit."""
    return (
        join_path(output_dir)
        if output_dir
        else ScratchFolder(spark, "output").remove_at_exit().path
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back, so they are computed only once.

    This truncates lineage like a reliable checkpoint. Parquet also enables column pruning and
    gives Spark accurate size statistics for choosing a join strategy. The copy is kept until the
    enclosing `temporary_steps` block exits or, outside such a block, until the application exits.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, "step")
    rows.write.parquet(folder.path)
    scratch_folders = _ACTIVE_SCRATCH_FOLDERS.get()
    if scratch_folders is None:
        folder.remove_at_exit()
    else:
        scratch_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete the block's `materialize` output on exit. The block must write all its results first.

    Streams wrap each micro-batch in this so that scratch storage does not grow over time.
    """
    scratch_folders: list[ScratchFolder] = []
    token = _ACTIVE_SCRATCH_FOLDERS.set(scratch_folders)
    try:
        yield
    finally:
        _ACTIVE_SCRATCH_FOLDERS.reset(token)
        for folder in scratch_folders:
            folder.remove_all()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
    return sc.getCheckpointDir()
