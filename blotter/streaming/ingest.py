"""Continuous ingestion of JSON files into append-only raw tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.layers.raw import to_raw
from blotter.session import run_concurrently
from blotter.sources.feeds import FEEDS, Feed, read_input
from blotter.sources.files import glob_exists
from blotter.sources.landing import (
    get_file_pattern,
    write_landing_files,
    create_empty_lines_df,
    read_lines,
    read_lines_stream,
)
from blotter.sources.tables import Warehouse
from blotter.streaming.job import REPLAY_INBOX, split_by_range
from blotter.streaming.runner import await_queries, start

_TABLE_OWNER = "the ingest streams"


def start_ingest(
    warehouse: Warehouse, input_dir: str, feed: Feed, interval: str | None = None
) -> StreamingQuery:
    """Append a feed's new files to its raw table, exactly once across restarts.

    Spark's file sink logs the files of each committed micro-batch, and readers see only those.
    """
    warehouse.claim(_TABLE_OWNER)
    raw_df = to_raw(
        read_lines_stream(warehouse.spark, input_dir, feed), feed, F.current_timestamp()
    )
    writer = raw_df.writeStream.format("parquet").option(
        "path", warehouse.path(feed.raw_table)
    )
    return start(writer, warehouse.path(f"_checkpoints/ingest_{feed.label}"), interval)


def read_ingested(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read the raw table written by `start_ingest`, which is empty until the first file arrives."""
    spark = warehouse.spark
    schema = to_raw(create_empty_lines_df(spark), feed, F.current_timestamp()).schema
    return spark.read.schema(schema).parquet(warehouse.path(feed.raw_table))


def summarize_ingested_files(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count the rows, corrupt records and distinct IDs in each ingested file."""
    return raw_df.groupBy("source_name", "source_file").agg(
        F.count("*").alias("row_count"),
        F.count("corrupt_record").alias("corrupt_count"),
        F.count_distinct(feed.id_field).alias("distinct_ids"),
    )


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the archived files in two batches, restarting in between, and summarize each file."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.claim(_TABLE_OWNER)
    input_dir = warehouse.path(f"{REPLAY_INBOX}/files")

    def replay_feed(feed: Feed) -> DataFrame:
        lines_df = read_input(spark, data_dir, feed.lines_table)
        if glob_exists(spark, get_file_pattern(input_dir, feed)):
            landed_files_df = (
                read_lines(spark, input_dir, feed).select("source_file").distinct()
            )
            lines_df = lines_df.join(landed_files_df, "source_file", "left_anti")
        for batch_df in split_by_range(lines_df, F.crc32("source_file"), parts=2):
            write_landing_files(batch_df, input_dir, feed)
            await_queries(start_ingest(warehouse, input_dir, feed))
        return summarize_ingested_files(read_ingested(warehouse, feed), feed)

    summary_dfs = run_concurrently(
        spark, *(partial(replay_feed, feed) for feed in FEEDS)
    )
    return reduce(DataFrame.unionByName, summary_dfs)
