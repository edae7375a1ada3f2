"""Helpers for running streaming queries with micro-batch callbacks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter.sources.scratch import temporary_steps


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every `interval` or, if unset, stops after the available data."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_micro_batch_query(
    streams: Sequence[DataFrame],
    process_batch: Callable[..., None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call `process_batch(batch_id, *dfs)` with one possibly empty micro-batch per stream.

    The streams run as one query, so their tables have a single writer. An interrupted micro-batch
    is retried with the same batch ID, so `process_batch` must be idempotent.
    """
    process_batch = temporary_steps()(process_batch)
    if len(streams) == 1:
        writer = streams[0].writeStream.foreachBatch(
            lambda df, batch_id: process_batch(batch_id, df)
        )
        return start(writer, checkpoint_dir, interval)

    struct_names = [f"stream_{index}" for index in range(len(streams))]
    struct_dfs = (
        stream.select(F.struct("*").alias(name))
        for stream, name in zip(streams, struct_names)
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs
    )

    def split_and_process(df: DataFrame, batch_id: int) -> None:
        process_batch(
            batch_id,
            *(df.where(F.isnotnull(name)).select(f"{name}.*") for name in struct_names),
        )

    return start(
        union_df.writeStream.foreachBatch(split_and_process), checkpoint_dir, interval
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
