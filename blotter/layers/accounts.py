"""The refined account layer: an SCD Type 2 history built from full-state account events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, TimestampType

from blotter.functions.decimals import AMOUNT_TYPE
from blotter.operators.ordered import OrderedGroups
from blotter.operators.schema import cast_columns
from blotter.operators.temporal import (
    join_as_of,
    filter_state_changes,
    to_validity_intervals,
)
from blotter.sources.feeds import ACCOUNT_FEED

# ACTIVE is the normal status. Restricted accounts are on the watchlist; blocked ones may not trade.
ACTIVE = "ACTIVE"
RESTRICTED_STATUSES = ("REVIEW", "SUSPENDED")
BLOCKED_STATUSES = ("SUSPENDED", "CLOSED")

# Columns whose changes create a new version, and their separator in the state hash input.
TRACKED_COLUMNS = ("status", "region", "credit_limit", "risk_score")
_STATE_SEPARATOR = "||"

ATTRIBUTES = ("customer_id", *TRACKED_COLUMNS)
EVENT_COLUMN_TYPES = {
    "credit_limit": AMOUNT_TYPE,
    "risk_score": IntegerType(),
    "event_ts": TimestampType(),
}


def cast_events(raw_df: DataFrame) -> DataFrame:
    """Cast raw account events to their column types without validating or filtering rows."""
    return cast_columns(raw_df, EVENT_COLUMN_TYPES)


def serialize_state() -> Column:
    """Concatenate the tracked columns into one string, treating nulls as empty strings."""
    parts = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in TRACKED_COLUMNS
    )
    return F.concat_ws(_STATE_SEPARATOR, *parts)


def hash_state() -> Column:
    """Return the SHA-256 hash of `serialize_state`, which consumers use to compare states."""
    return F.sha2(serialize_state(), 256).alias("state_hash")


def get_event_sort_columns(columns: Sequence[str]) -> list[str]:
    """Return the sort keys for an account's events, based on the available `columns`.

    Events are ordered by event time. Ties are broken by sequence number or, for file-based events
    that have none, by delivery number, file name and then attribute values.
    """
    if "event_seq" in columns and "delivery_no" not in columns:
        return ["event_ts", "event_seq"]
    lineage_columns = [
        name for name in ("delivery_no", "event_seq", "source_file") if name in columns
    ]
    return ["event_ts", *lineage_columns, *ATTRIBUTES]


def build_event_timelines(
    events: DataFrame, keys: Sequence[str] = ("account_id",)
) -> OrderedGroups:
    """Cast raw or already typed events and group them by account in event order."""
    sort_columns = get_event_sort_columns(events.columns)
    required_columns = dict.fromkeys([*keys, *ACCOUNT_FEED.fields, *sort_columns])
    return OrderedGroups.of(
        cast_events(events).select(*required_columns), keys, sort_columns
    )


def build_history(
    events: DataFrame, keys: Sequence[str] = ("account_id",)
) -> DataFrame:
    """Build the SCD Type 2 history: one version and validity interval per tracked state change.

    A version takes its attributes from the event that created it, so a change to `customer_id`
    alone is not captured. Undated and zero-length versions are kept but are never in effect.
    """
    changes = filter_state_changes(
        build_event_timelines(events, keys), serialize_state()
    )
    return to_validity_intervals(changes, "event_ts").select(
        *keys, *ATTRIBUTES, "valid_from", "valid_to", "current_flag", hash_state()
    )


def with_account_state(
    trades: DataFrame, history: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Add the account's `attributes` and validity interval with an as-of join on trade time.

    Both inputs are scanned more than once, so pass materialized tables or projections of them.
    """
    versions = history.select("account_id", *attributes, "valid_from", "valid_to")
    return join_as_of(
        trades, versions, ["account_id"], time="trade_ts", fact_id="trade_id"
    )
