"""Data quality checks for amendments hidden by deduplication and duplicates it does not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.compare import all_matching_labels, row_hash, has_multiple_values
from blotter.functions.decimals import TOTAL_TYPE
from blotter.functions.times import to_utc_ntz
from blotter.layers import inputs, trades
from blotter.operators.bloom import bloom_prefilter
from blotter.operators.joins import lookup, semi_join, salted_lookup
from blotter.operators.ordered import OrderedGroups, PreviousNonNull
from blotter.sources.scratch import materialize

_ARRIVAL_ORDER = ("ingestion_ts", "source_seq")


def find_replayed_messages(raw: DataFrame) -> DataFrame:
    """Return the distinct, parsed messages of trades that were sent more than once.

    The few replayed trade IDs are identified first, so only their rows are parsed. Exact duplicates
    are collapsed before any shuffle, and the join is salted to spread hot IDs across all tasks.
    """
    messages = raw.where(F.isnotnull("trade_id")).select(
        "trade_id", *trades.TRADE_TERM_COLUMNS, *_ARRIVAL_ORDER
    )
    replayed = (
        messages.groupBy("trade_id")
        .agg(has_multiple_values("source_seq").alias("_resent"))
        .where("_resent")
    )
    replayed_ids = materialize(replayed.select("trade_id"))
    candidates = materialize(bloom_prefilter(messages, replayed_ids).distinct())
    parsed = trades.parse_trade_messages(
        salted_lookup(candidates, replayed_ids, ["trade_id"], "source_seq", "inner")
    )
    return parsed.select(
        "trade_id", *trades.TRADE_TERM_COLUMNS, *_ARRIVAL_ORDER, "signed_notional"
    )


def find_conflicts(raw: DataFrame) -> DataFrame:
    """Return trades sent with conflicting terms, with the changed columns and net notional change."""
    message = F.struct(*_ARRIVAL_ORDER, "signed_notional")
    first, last = F.min(message), F.max(message)
    return (
        find_replayed_messages(raw)
        .groupBy("trade_id")
        .agg(
            F.count("*").alias("sendings"),
            F.count_distinct(F.struct(*trades.TRADE_TERM_COLUMNS)).alias("payloads"),
            first["source_seq"].alias("first_seq"),
            last["source_seq"].alias("last_seq"),
            all_matching_labels(
                {name: has_multiple_values(name) for name in trades.TRADE_TERM_COLUMNS}
            ).alias("changed_columns"),
            (last["signed_notional"] - first["signed_notional"])
            .cast(TOTAL_TYPE)
            .alias("net_change"),
        )
        .where(F.col("payloads") > 1)
    )


def replay_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trades that were replayed with different values."""
    return find_conflicts(inputs.read_raw_trades(spark, data_dir))


def build_amendment_history(raw: DataFrame) -> DataFrame:
    """Return one row per term changed between consecutive messages, with both values as strings."""
    terms = F.struct(
        *(
            F.col(name).cast("string").alias(name)
            for name in trades.TRADE_TERM_COLUMNS
            if name != "trade_ts"
        ),
        to_utc_ntz(F.col("trade_ts")).cast("string").alias("trade_ts"),
    )
    messages = materialize(
        find_replayed_messages(raw).select(
            "trade_id", *_ARRIVAL_ORDER, terms.alias("new")
        )
    )
    with_previous = OrderedGroups.of(messages, ["trade_id"], _ARRIVAL_ORDER).scan(
        old=PreviousNonNull(F.col("new"))
    )
    term_structs = (
        F.struct(
            F.lit(name).alias("term"),
            *(F.col(version)[name].alias(version) for version in ("old", "new")),
        )
        for name in trades.TRADE_TERM_COLUMNS
    )
    changes = F.inline(F.array(*term_structs)).alias("term", "old_value", "new_value")
    return (
        with_previous.rows.where(F.isnotnull("old"))
        .select("trade_id", *_ARRIVAL_ORDER, changes)
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def trade_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the audit trail of trade amendments: each changed term, its timestamp and values."""
    return build_amendment_history(inputs.read_raw_trades(spark, data_dir))


def find_duplicate_bookings(refined: DataFrame) -> DataFrame:
    """Return trades whose terms match a trade that arrived earlier under a different ID.

    Each duplicate is paired only with the earliest trade in its group, so n identical trades yield
    n - 1 rows. Prefiltering on repeated term hashes leaves few candidates for the full comparison.
    """
    terms_hash = row_hash(trades.TRADE_TERM_COLUMNS).alias("_terms")
    bookable_trades = materialize(
        trades.filter_bookable(refined).select(
            "trade_id",
            *trades.TRADE_TERM_COLUMNS,
            *_ARRIVAL_ORDER,
            "notional",
            terms_hash,
        )
    )
    duplicate_hashes = (
        bookable_trades.groupBy("_terms")
        .count()
        .where(F.col("count") > 1)
        .select("_terms")
    )
    candidates = materialize(semi_join(bookable_trades, materialize(duplicate_hashes)))
    term_groups = candidates.groupBy(*trades.TRADE_TERM_COLUMNS).agg(
        F.min_by("trade_id", F.struct(*_ARRIVAL_ORDER)).alias("original_trade_id"),
        F.count("*").alias("twin_count"),
    )
    return (
        lookup(
            candidates,
            term_groups.where(F.col("twin_count") > 1),
            trades.TRADE_TERM_COLUMNS,
            "inner",
        )
        .where(F.col("trade_id") != F.col("original_trade_id"))
        .select("trade_id", "original_trade_id", "account_id", "notional", "twin_count")
    )


def resubmitted_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List likely duplicate bookings: retries that were assigned a new trade ID."""
    return find_duplicate_bookings(inputs.refined_trades(spark, data_dir))
