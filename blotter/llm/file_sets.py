"""Binary file sets written by executors, using a manifest to make task retries safe."""

from __future__ import annotations

import os
import re
import uuid

import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark.sql import DataFrame, SparkSession

from blotter.session import shuffle_partitions
from blotter.sources.files import resolve_hadoop_path
from blotter.sources.scratch import resolve_output_folder
from blotter.sources.tables import Warehouse

_MANIFEST = "manifest"


def resolve_shared_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the fully qualified URI of `output_dir`, defaulting to a run-scoped scratch folder."""
    file_system, location = resolve_hadoop_path(
        spark, resolve_output_folder(spark, output_dir)
    )
    return file_system.makeQualified(location).toString()


def publish(folder: str, stem: str, suffix: str, contents: bytes | memoryview) -> str:
    """Write a file from a task and return its name, which includes a content hash.

    A retried task either rewrites an identical file or writes one with a different name, so it
    can never change a file that a completed task has reported.
    """
    name = f"{stem}-{xxhash.xxh3_64_hexdigest(contents)}{suffix}"
    file_system, location = _resolve_filesystem(folder)
    file_system.create_dir(location)
    temp_path = f"{location}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(contents)
    file_system.move(temp_path, f"{location}/{name}")
    return name


def open_file(path: str) -> pa.NativeFile:
    """Open a path or URI from a task for random-access reads."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


def commit(folder: str, write_results: DataFrame) -> DataFrame:
    """Run the tasks that produce `write_results` and save their output as the folder's manifest.

    Spark commits the output of exactly one attempt per task. Files not listed in the manifest,
    whether from failed attempts or earlier runs, are not part of the set.
    """
    return Warehouse(write_results.sparkSession, folder).write(_MANIFEST, write_results)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest. Raises an error if the manifest was not fully written."""
    return Warehouse(spark, folder).read(_MANIFEST)


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing, which is so small that it would otherwise run in a single task."""
    return files.repartition(shuffle_partitions(files.sparkSession))


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    # Hadoop does not escape local URIs, so treat them as plain paths.
    if path.startswith("file:") or "://" not in path:
        local_path = os.path.abspath(path.removeprefix("file:"))
        return pyarrow.fs.LocalFileSystem(), local_path
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
