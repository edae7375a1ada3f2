"""Source feed profiling: schema drift, column statistics, ingestion lag and distribution drift."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType

from blotter.functions.decimals import null_to_zero
from blotter.functions.json_text import member_types
from blotter.functions.times import SECONDS_PER_DAY, micros_between
from blotter.layers import accounts, inputs
from blotter.operators.joins import lookup
from blotter.operators.ordered import OrderedGroups, SumBefore
from blotter.operators.quantiles import exact_percentiles, count_frequencies
from blotter.sources.feeds import ACCOUNT_FEED, FEEDS, TRADE_FEED, Feed, read_input
from blotter.sources.scratch import materialize

DRIFT_COLUMNS = ("symbol", "side", "currency", "venue")


def profile_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count the lines and files in which each top-level field and JSON type of a feed appears."""
    counts_per_file = (
        lines.select("source_file", F.inline_outer(member_types(F.col("payload"))))
        .groupBy("field_name", "json_type", "source_file")
        .count()
        .where(F.isnotnull("field_name"))
    )
    profile = counts_per_file.groupBy("field_name", "json_type").agg(
        F.sum("count").alias("line_count"),
        F.count("*").alias("file_count"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
        F.col("field_name").isin(*feed.fields).alias("is_known"),
    )
    return profile.select(F.lit(feed.label).alias("feed"), "*")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in both feeds, flagging unknown fields."""
    lines = (read_input(spark, data_dir, feed.lines_table) for feed in FEEDS)
    return reduce(DataFrame.unionByName, map(profile_fields, lines, FEEDS))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, exact distinct, top-value and blank counts and max length in a single scan."""
    types = {field.name: field.dataType for field in df.select(*columns).schema}

    def cast_to_string(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0; they are equal but cast to different strings.
        value = (
            F.col(name) + 0 if isinstance(types[name], FractionalType) else F.col(name)
        )
        return value.cast("string").alias(name)

    value_counts = (
        df.select(*map(cast_to_string, columns))
        .unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Placeholder rows ensure every column is profiled even when the table is empty.
    column_names = df.sparkSession.tvf.explode(F.lit(list(columns)))
    placeholders = column_names.select("col", F.lit(None), F.lit(0))
    value, count = F.col("value"), F.col("count")
    blank_count = null_to_zero(F.sum(F.when(F.trim(value) == "", count)))
    is_string = F.col("column_name").isin(
        [name for name in columns if types[name] == StringType()]
    )
    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            null_to_zero(F.max(F.when(value.isNotNull(), count))).alias("top_count"),
            F.when(is_string, blank_count).alias("blank_count"),
            F.when(is_string, F.max(F.length(value))).alias("max_length"),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source field of the raw trades."""
    return profile_columns(inputs.read_raw_trades(spark, data_dir), TRADE_FEED.fields)


def profile_delays(typed_trades: DataFrame, typed_events: DataFrame) -> DataFrame:
    """Count rows by timeliness and compute ingestion lag percentiles per feed and load."""

    def compute_lags(df: DataFrame, feed: Feed, ts_column: str) -> DataFrame:
        # Converting through a timestamp floors the lag to seconds, even when it is negative.
        seconds = F.unix_seconds(
            F.timestamp_micros(micros_between(ts_column, "ingestion_ts"))
        )
        return df.select(
            F.lit(feed.label).alias("feed"), "batch_id", seconds.alias("lag")
        )

    keys = ["feed", "batch_id"]
    lag = F.col("lag")
    count = F.col("count")
    trade_lags = compute_lags(typed_trades, TRADE_FEED, "trade_ts")
    event_lags = compute_lags(typed_events, ACCOUNT_FEED, "event_ts")
    lag_counts = count_frequencies(trade_lags.union(event_lags), keys, "lag")
    buckets = {
        "undated_rows": lag.isNull(),
        "future_rows": lag < 0,
        "on_time_rows": lag.between(0, SECONDS_PER_DAY),
        "late_rows": lag > SECONDS_PER_DAY,
    }
    bucket_counts = lag_counts.groupBy(*keys).agg(
        *(
            null_to_zero(F.sum(F.when(cond, count))).alias(name)
            for name, cond in buckets.items()
        )
    )
    percentiles = {"median_lag": 50, "p95_lag": 95, "max_lag": 100}
    lag_stats = exact_percentiles(
        lag_counts.where(lag >= 0), keys, "lag", percentiles
    ).drop("count")
    return bucket_counts.join(lag_stats, keys, "left")


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving rows to help size the lookback window for reprocessing."""
    events = accounts.cast_events(inputs.read_raw_account_events(spark, data_dir))
    return profile_delays(inputs.read_typed_trade_messages(spark, data_dir), events)


def measure_drift(
    raw: DataFrame, columns: Sequence[str], baseline_loads: int = 7
) -> DataFrame:
    """Compute each column's total variation distance between a load and the preceding loads."""
    value_counts = materialize(
        raw.unpivot(["batch_id"], list(columns), "column_name", "value")
        .groupBy("batch_id", "column_name", "value")
        .count()
    )
    ordered_loads = OrderedGroups.of(
        value_counts.select("batch_id").distinct(), [], ["batch_id"]
    )
    indexed_loads = ordered_loads.scan(_load=SumBefore(F.lit(1))).rows

    # Each count contributes to its own load (offset 0) and to the baselines of the following loads.
    offset = F.explode(F.sequence(F.lit(0), F.lit(baseline_loads))).alias("_ahead")
    is_current_load = F.col("_ahead") == 0
    paired_counts = (
        lookup(value_counts, indexed_loads, ["batch_id"])
        .select("*", offset)
        .groupBy(
            (F.col("_load") + F.col("_ahead")).alias("_load"), "column_name", "value"
        )
        .agg(
            null_to_zero(F.sum(F.when(is_current_load, F.col("count")))).alias(
                "_in_load"
            ),
            null_to_zero(F.sum(F.when(~is_current_load, F.col("count")))).alias(
                "_in_baseline"
            ),
        )
    )
    keys = ["_load", "column_name"]
    row_counts = paired_counts.groupBy(*keys).agg(
        F.sum("_in_load").alias("load_rows"),
        F.sum("_in_baseline").alias("baseline_rows"),
    )
    load_share = F.try_divide("_in_load", "load_rows")
    share_diff = F.abs(load_share - F.try_divide("_in_baseline", "baseline_rows"))
    distance = F.when(
        F.col("baseline_rows") > 0, F.least(F.sum(share_diff) / 2, F.lit(1.0))
    )
    return (
        lookup(paired_counts, row_counts.join(indexed_loads, "_load"), keys, "inner")
        .groupBy("batch_id", "column_name", "load_rows", "baseline_rows")
        .agg(distance.alias("distance"))
    )


def load_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each load's distribution drift in symbol, side, currency and venue."""
    return measure_drift(inputs.read_raw_trades(spark, data_dir), DRIFT_COLUMNS)
