"""Bronze layer jobs: ingest JSON files and persist raw loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.json_text import (
    get_member_names,
    get_member_text,
    parse_object_members,
)
from blotter.functions.times import now
from blotter.layers.raw import EXTRA_FIELDS, parse_lines, promote, to_raw
from blotter.layers.trades import NEW_FIELD_DEFAULTS, backfill_defaults
from blotter.operators.joins import lookup
from blotter.sources.feeds import ACCOUNT_FEED, TRADE_FEED, Feed, read_input
from blotter.sources.landing import read_lines, restore_landing
from blotter.sources.scratch import materialize
from blotter.sources.tables import Warehouse

# Fields that some gateways send outside the feed schema, with the types that consumers expect.
OPTIONAL_TRADE_FIELDS = (
    "fees struct<clearing: decimal(18,2), waived: boolean>, urgent boolean, tier string"
)


def ingest_feed(
    warehouse: Warehouse, input_dir: str, feed: Feed, run_ts: datetime
) -> DataFrame:
    """Overwrite a feed's bronze table from its files in `input_dir` and return the stored table."""
    lines = read_lines(warehouse.spark, input_dir, feed)
    return warehouse.write(feed.raw_table, to_raw(lines, feed, run_ts))


def bronze_ingest_trades(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest every line of the archived trade files into bronze, including malformed lines."""
    return _ingest_archived(Warehouse(spark, warehouse_dir), data_dir, TRADE_FEED)


def bronze_ingest_account_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest every line of the archived account files into bronze, including malformed lines."""
    return _ingest_archived(Warehouse(spark, warehouse_dir), data_dir, ACCOUNT_FEED)


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the archived trade lines without storing them, listing each line's unknown fields."""
    parsed = parse_lines(
        read_input(spark, data_dir, TRADE_FEED.lines_table), TRADE_FEED.fields
    )
    unknown_fields = F.array_join(F.sort_array(F.map_keys(EXTRA_FIELDS)), ",")
    return parsed.withColumn("unknown_fields", unknown_fields).drop(EXTRA_FIELDS)


def promote_trade_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the optional fee, urgency and tier fields of trade lines as typed columns."""
    parsed = parse_lines(
        read_input(spark, data_dir, TRADE_FEED.lines_table), TRADE_FEED.fields
    )
    return promote(parsed, OPTIONAL_TRADE_FIELDS).select(
        "source_file",
        "line_no",
        "trade_id",
        F.col("fees.clearing").alias("clearing_fee"),
        F.col("fees.waived").alias("fee_waived"),
        "urgent",
        "tier",
    )


def ingest_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of each trade line: source file, feed and ingestion timestamp."""
    lines = read_lines(
        spark, restore_landing(spark, data_dir, [TRADE_FEED]), TRADE_FEED
    )
    raw = to_raw(lines, TRADE_FEED, now())
    return raw.select("trade_id", "source_file", "source_name", "ingestion_ts")


def backfill_files(lines: DataFrame) -> DataFrame:
    """Backfill trade files to the current schema, treating each file as a separate batch.

    A newer field gets its default only in files where no line contains that key. The `_filled`
    columns apply the broader rule of replacing every null with the default.
    """
    members = F.col("_members")
    new_fields = list(NEW_FIELD_DEFAULTS)
    parsed = materialize(
        lines.withColumn("_members", parse_object_members(F.col("payload"))).select(
            "source_file",
            "line_no",
            *(
                get_member_text(members, name).alias(name)
                for name in ("trade_id", *new_fields)
            ),
            F.array_intersect(get_member_names(members), F.lit(new_fields)).alias(
                "_named"
            ),
        )
    ).where(F.isnotnull("_named"))

    defaults = {
        name: F.lit(value) for name, value in NEW_FIELD_DEFAULTS.items() if value
    }
    file_defaults = parsed.groupBy("source_file").agg(
        *(
            F.when(~F.bool_or(F.array_contains("_named", name)), value).alias(
                f"_default_{name}"
            )
            for name, value in defaults.items()
        )
    )
    with_defaults = lookup(parsed, file_defaults, ["source_file"]).select(
        "source_file",
        "line_no",
        "trade_id",
        *(F.coalesce(name, f"_default_{name}").alias(name) for name in defaults),
        "settlement_date",
        *(
            F.coalesce(name, value).alias(f"{name}_filled")
            for name, value in defaults.items()
        ),
    )
    return backfill_defaults(with_defaults)


def backfill_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the columns that the producers of the archived trade files do not send yet."""
    return backfill_files(read_input(spark, data_dir, TRADE_FEED.lines_table))


def layer_sink(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the bronze trade table with the loaded trades, so reruns are idempotent."""
    raw = read_input(spark, data_dir, TRADE_FEED.source_name)
    return Warehouse(spark, warehouse_dir).write(TRADE_FEED.raw_table, raw)


def build_load_manifest(raw: DataFrame) -> DataFrame:
    """Return the row count, distinct trade count and `source_seq` range per load and file."""
    return raw.groupBy("batch_id", "source_file").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("trade_id").alias("trade_ids"),
        F.min("source_seq").alias("first_seq"),
        F.max("source_seq").alias("last_seq"),
    )


def _ingest_archived(warehouse: Warehouse, data_dir: str, feed: Feed) -> DataFrame:
    input_dir = restore_landing(warehouse.spark, data_dir, [feed])
    return ingest_feed(warehouse, input_dir, feed, now()).drop(EXTRA_FIELDS)
