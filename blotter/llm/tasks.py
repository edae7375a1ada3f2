"""Run vectorized functions on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import blotter
from blotter.llm.corpus import null_to_empty
from blotter.sources.files import join_path, write_bytes
from blotter.sources.scratch import ScratchFolder

# Intermediate arrays use roughly 20x the memory of the input text.
_SLICE_BYTES = 2 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library's code to the executors, once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package = Path(blotter.__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        folder = ScratchFolder(spark, "code")
        path = join_path(folder.path, f"blotter-{uuid.uuid4().hex}.zip")
        write_bytes(spark, path, zip_buffer.getvalue())
        folder.remove_at_exit()
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, ensuring this library is available on the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence[pa.Array]], schema: str
) -> DataFrame:
    """Replace the `text` column with the columns in `schema`, without a shuffle.

    `func` receives about 2 MB of complete texts per call, as valid UTF-8 with nulls replaced by
    empty strings, and must return one array per new column.
    """
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    output_schema = StructType([*passthrough_fields, *StructType.fromDDL(schema)])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            columns = [*batch.drop_columns("text").columns, *func(batch["text"])]
            yield pa.record_batch(columns, names=output_schema.names)

    return map_batches(with_valid_text(df), process_batches, output_schema)


def with_valid_text(df: DataFrame) -> DataFrame:
    """Coerce `text` to valid UTF-8 and replace nulls with empty strings."""
    return df.withColumn("text", F.make_valid_utf8(null_to_empty("text")))


def rebatch_by_text_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices containing about 2 MB of `text` each."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        _, starts, lengths = np.unique(
            ends // _SLICE_BYTES, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, lengths)
