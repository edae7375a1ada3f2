"""Incremental maintenance of the refined and curated layers, one batch at a time.

Batches may be late, duplicated or out of order: the tables always match a full rebuild from all
rows received. Merging a batch is idempotent, and each derived table checkpoints its position in
its sources, so after a failure at any point the next refresh applies exactly the missing changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.layers import accounts, curated, trades
from blotter.operators.joins import skew_lookup, lookup, semi_join
from blotter.operators.ranking import desc_nulls_last_order
from blotter.operators.temporal import (
    max_timestamp,
    end_of_version,
    lookup_versions_as_of,
    prefilter_since,
)
from blotter.operators.totals import SIGN_COLUMN, as_insertions, as_retractions
from blotter.session import run_concurrently
from blotter.sources import tables
from blotter.sources.entries import EntryStore, Position
from blotter.sources.feeds import ACCOUNT_FEED
from blotter.sources.journal import JournalTable, entries_of
from blotter.sources.scratch import materialize, temporary_steps

# All typed events are stored: a no-op event may start a new version once a late event arrives.
SILVER_ACCOUNT_EVENTS = "silver/account_events"
_VERSION_KEYS = ("account_id", "valid_from", "valid_to")


class LiveLayers:
    """Maintains a warehouse's refined trades, account history and both curated tables."""

    def __init__(
        self,
        warehouse: tables.Warehouse,
        store_factory: Callable[[str], EntryStore] | None = None,
    ) -> None:
        store_factory = store_factory or partial(entries_of, warehouse)
        self.spark = warehouse.spark
        self.trades = JournalTable(store_factory(tables.SILVER_TRADES), ["trade_id"])
        self.events = JournalTable(
            store_factory(SILVER_ACCOUNT_EVENTS), ["account_id", "event_ts"]
        )
        self.history = JournalTable(
            store_factory(tables.SILVER_ACCOUNT_HISTORY), _VERSION_KEYS
        )
        self.daily = JournalTable(
            store_factory(tables.GOLD_DAILY_SUMMARY),
            curated.DAILY_KEYS,
            dated_by=F.col("trade_date"),
        )
        self.positions = JournalTable(
            store_factory(tables.GOLD_ACCOUNT_POSITIONS), curated.POSITION_KEYS
        )

    def daily_summary(self, as_of: Position | None = None) -> DataFrame:
        """Return the curated daily summary, optionally as of an earlier journal position."""
        return curated.format_daily_summary(self.daily.read(as_of))

    def position_summary(self) -> DataFrame:
        """Return the curated account position summary."""
        return curated.format_position_summary(self.positions.read())

    def merge(self, raw_trades: DataFrame, raw_events: DataFrame) -> None:
        """Merge one batch from each feed; either may be empty."""
        run_concurrently(
            self.spark,
            partial(self.merge_trades, raw_trades),
            partial(self.merge_account_events, raw_events),
        )

    @temporary_steps()
    def merge_trades(self, raw_df: DataFrame) -> None:
        """Refine and upsert a batch. A stored trade is replaced only by a later message."""
        self.trades.post(self.trade_changes(raw_df))

    def trade_changes(self, raw_df: DataFrame) -> DataFrame:
        """Return the signed change rows that `merge_trades` writes to the journal."""
        messages = trades.parse_trade_messages(raw_df)
        latest_first = desc_nulls_last_order(
            trades.get_message_sort_columns(messages.columns)
        )
        return self.trades.upsert_changes(messages, latest_first)

    def withdrawal_changes(self, batch_id: int, remaining_raw: DataFrame) -> DataFrame:
        """Return signed rows that replace a batch's trades with their latest remaining messages."""
        withdrawn = materialize(self.trades.read().where(F.col("batch_id") == batch_id))
        ids = withdrawn.select("trade_id")
        # Deduplicate before the exact join so a frequently resent id cannot skew a single task.
        restored = semi_join(
            trades.refine(self.trades.screened(remaining_raw, ids)), ids
        )
        return as_retractions(withdrawn).unionByName(
            as_insertions(restored), allowMissingColumns=True
        )

    def merge_account_events(self, raw_df: DataFrame) -> None:
        """Store a batch's new events and rebuild history for the affected accounts only."""
        self.store_account_events(raw_df)
        self._follow_events()

    def store_account_events(
        self, raw_df: DataFrame, position: Position | None = None
    ) -> None:
        """Insert events that are not already stored, without updating the history."""
        self.events.insert_new(_cast_events(raw_df), position)

    def withdraw_account_events(self, raw_df: DataFrame) -> None:
        """Retract previously merged events and rebuild history for the affected accounts."""
        withdrawn = materialize(_cast_events(raw_df).distinct())
        event_keys = withdrawn.select(*self.events.keys).distinct()
        remaining = lookup(
            self.events.read(matching=event_keys),
            withdrawn,
            withdrawn.columns,
            "left_anti",
        )
        self.events.replace(event_keys, remaining)
        self._follow_events()

    def refresh_daily(self) -> None:
        """Update the daily aggregates affected by new trades or by the messages they replace."""
        checkpoint = self.daily.position()
        latest = self.trades.position()
        if checkpoint == latest:
            return
        totals = curated.daily_totals()
        deltas = curated.get_valid_trades_with_date(
            self.trades.changes(checkpoint, latest)
        )
        self.daily.accumulate(totals, totals.of(deltas), latest)

    def refresh_positions(self) -> None:
        """Update account positions for changed trades and trades whose account state changed."""
        checkpoint = self.positions.position()
        latest = self.trades.position() + self.history.position()
        if checkpoint == latest:
            return
        changes = trades.filter_valid(self.trades.changes(checkpoint[:1], latest[:1]))
        facts = changes.select(*curated.POSITION_INPUTS, SIGN_COLUMN)
        if checkpoint:
            facts = materialize(
                facts.withColumn("_counted", F.lit(False)).unionByName(
                    self._in_doubt(checkpoint)
                )
            )
            deltas = self._reattribute(facts, checkpoint[1:])
        else:
            history = self.history.read()
            deltas = accounts.with_account_state(
                facts, history, curated.POSITION_ATTRIBUTES
            )
        totals = curated.position_totals()
        self.positions.accumulate(totals, totals.of(deltas), latest)

    def _follow_events(self) -> None:
        """Rebuild each affected account's history from its earliest changed event onward.

        The version in effect just before that event is the anchor, and substitutes for all earlier
        events. An account with no anchor is fully rebuilt.
        """
        checkpoint = self.history.position()
        latest = self.events.position()
        changes = self.events.changes(checkpoint, latest)
        if not checkpoint:
            self.history.post(as_insertions(accounts.build_history(changes)), latest)
            return

        account_key = ["account_id"]
        since = F.col("_since")
        affected_accounts = materialize(_get_earliest_event_times(changes))
        # Always read versions with a null valid_from, because a full account rebuild removes them.
        end_ts = F.when(F.isnotnull("valid_from"), end_of_version()).otherwise(
            max_timestamp()
        )
        columns = [*_VERSION_KEYS, *accounts.ATTRIBUTES]
        existing = materialize(
            _filter_rows_since(
                self.history, columns, end_ts, affected_accounts, "valid_from"
            )
        )
        anchors = existing.where(F.col("valid_from") < since)

        account_ids = affected_accounts.select(*account_key)
        cutoffs = anchors.select(*account_key, since).unionByName(
            account_ids, allowMissingColumns=True
        )
        cutoffs = materialize(
            cutoffs.groupBy(*account_key).agg(F.max(since).alias("_since"))
        )
        columns = changes.drop(SIGN_COLUMN).columns
        replay_events = _filter_rows_since(
            self.events, columns, F.col("event_ts"), cutoffs, "event_ts"
        )
        seed_events = anchors.select(
            *account_key, *accounts.ATTRIBUTES, F.expr("valid_from AS event_ts")
        )
        events = materialize(
            replay_events.drop("_since").unionByName(
                seed_events, allowMissingColumns=True
            )
        )

        versions = existing.select(*_VERSION_KEYS)
        undated = versions.where(F.isnull("valid_from")).distinct()
        stale_versions = versions.where(F.isnotnull("valid_from")).unionByName(
            lookup(undated, anchors.select(*account_key), account_key, "left_anti")
        )
        self.history.replace(stale_versions, accounts.build_history(events), latest)

    def _in_doubt(self, checkpoint: Position) -> DataFrame:
        """Return already aggregated trades executed at or after a changed event of their account."""
        affected_accounts = materialize(
            _get_earliest_event_times(
                self.events.changes(checkpoint[1:], self.history.position())
            )
        )
        columns = curated.POSITION_INPUTS
        time_col = F.col("trade_ts")
        counted = _filter_rows_since(
            self.trades,
            columns,
            time_col,
            affected_accounts,
            "trade_id",
            checkpoint[:1],
        )
        marker_cols = F.lit(1).alias(SIGN_COLUMN), F.lit(True).alias("_counted")
        return trades.filter_valid(counted).select(*columns, *marker_cols)

    def _reattribute(self, facts: DataFrame, history_checkpoint: Position) -> DataFrame:
        """Attribute trades using the current history, retracting `_counted` ones under the old."""

        def read_versions(as_of: Position | None, trades_df: DataFrame) -> DataFrame:
            def prefilter(df: DataFrame) -> DataFrame:
                cutoffs = trades_df.groupBy("account_id").agg(
                    F.min("trade_ts").alias("_since")
                )
                return prefilter_since(
                    df, end_of_version(), materialize(cutoffs), "_since"
                )

            history = self.history.read_through(prefilter, as_of)
            return materialize(
                history.select(*curated.POSITION_KEYS, "valid_from", "valid_to")
            )

        def build_delta(version_col: str, sign: Column) -> Column:
            state = (
                F.col(version_col)[name].alias(name)
                for name in curated.POSITION_ATTRIBUTES
            )
            return F.struct(*state, sign.alias(SIGN_COLUMN))

        new_versions, old_versions = run_concurrently(
            self.spark,
            partial(read_versions, None, facts),
            partial(read_versions, history_checkpoint, facts.where("_counted")),
        )
        histories = {"_new": new_versions, "_old": old_versions}
        deltas = F.array(
            build_delta("_new", F.col(SIGN_COLUMN)),
            build_delta("_old", F.when(F.col("_counted"), -1)),
        )
        return (
            lookup_versions_as_of(
                facts, histories, ["account_id"], time="trade_ts", fact_id="trade_id"
            )
            .select("account_id", "signed_notional", F.inline(deltas))
            .where(F.isnotnull(SIGN_COLUMN))
        )


def _cast_events(raw_df: DataFrame) -> DataFrame:
    columns = dict.fromkeys(
        [*ACCOUNT_FEED.fields, *accounts.get_event_sort_columns(raw_df.columns)]
    )
    return accounts.cast_events(raw_df).select(*columns)


def _min_event_ts() -> Column:
    """Return the minimum event time, or null if any is null: that can affect all later history."""
    return F.min(F.struct("event_ts"))["event_ts"]


def _get_earliest_event_times(events: DataFrame) -> DataFrame:
    return events.groupBy("account_id").agg(_min_event_ts().alias("_since"))


def _filter_rows_since(
    table: JournalTable,
    columns: Sequence[str],
    time_col: Column,
    cutoffs: DataFrame,
    salt_col: str,
    as_of: Position | None = None,
) -> DataFrame:
    """Return rows with `time_col` at or after their account's `_since`, or with a null `_since`."""
    candidates = table.read_through(
        lambda df: prefilter_since(df, time_col, cutoffs, "_since"), as_of
    )
    candidates = (
        candidates.select(*columns)
        if table.is_small()
        else materialize(candidates.select(*columns))
    )
    joined = skew_lookup(candidates, cutoffs, ["account_id"], salt_col, "inner")
    return joined.where(F.isnull("_since") | (time_col >= F.col("_since")))
