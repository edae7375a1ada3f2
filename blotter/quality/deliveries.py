"""Delivery completeness checks per gateway. Row-level checks cannot detect a missing file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.compare import first_matching_label
from blotter.functions.times import utc_date
from blotter.sources.feeds import FEEDS, read_input
from blotter.sources.scratch import materialize

# Files are named <date>_<gateway>_<shard>.json. Stripping the prefix and suffix leaves the gateway.
_DATE_OR_SHARD_PATTERN = r"^\d+_|_\d+\.json$"
_GATEWAY_KEYS = ("source_name", "gateway")


def check_deliveries(
    raw: DataFrame, lookback_weeks: int = 4, min_ratio: float = 0.5
) -> DataFrame:
    """Report each gateway's daily volume since its first delivery and flag low-volume days.

    The baseline is the gateway's mean row count on the same weekday over the previous
    `lookback_weeks`, which avoids false alerts on weekends. A day is MISSING if it has no rows
    despite a positive baseline, and SHORT if it falls below `min_ratio` of the baseline.
    """
    ingestion_date = utc_date(F.col("ingestion_ts")).alias("ingestion_date")
    deliveries = materialize(
        raw.groupBy("source_name", "source_file", ingestion_date)
        .count()
        .withColumn(
            "gateway", F.regexp_replace("source_file", _DATE_OR_SHARD_PATTERN, "")
        )
        .groupBy(*_GATEWAY_KEYS, "ingestion_date")
        .agg(F.count("*").alias("file_count"), F.sum("count").alias("row_count"))
    )
    calendar = (
        deliveries.groupBy(*_GATEWAY_KEYS)
        .agg(F.min("ingestion_date").alias("_first"))
        .withColumn("_last", deliveries.agg(F.max("ingestion_date")).scalar())
        .select(
            *_GATEWAY_KEYS,
            F.explode(F.sequence("_first", "_last")).alias("ingestion_date"),
        )
    )
    # Each gateway has one row per date, so the date range bounds the window partition size.
    weekday_window = Window.partitionBy(*_GATEWAY_KEYS, F.weekday("ingestion_date"))
    baseline_window = weekday_window.orderBy("ingestion_date").rowsBetween(
        -lookback_weeks, -1
    )
    actual = F.col("row_count")
    baseline = F.col("usual_rows")
    findings = {
        "MISSING": (actual == 0) & (baseline > 0),
        "SHORT": actual < baseline * min_ratio,
    }
    return (
        calendar.join(deliveries, calendar.columns, "left")
        .fillna(0, ["file_count", "row_count"])
        .withColumn("usual_rows", F.avg(actual).over(baseline_window))
        .withColumn("finding", first_matching_label(findings, otherwise="OK"))
    )


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing or low-volume deliveries per gateway and day for both feeds."""
    trades, events = (
        read_input(spark, data_dir, feed.source_name).select(
            "source_name", "source_file", "ingestion_ts"
        )
        for feed in FEEDS
    )
    return check_deliveries(trades.unionByName(events))
