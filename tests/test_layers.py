"""Tests for the refined and curated layers' business rules, using hand-computed expected rows."""

from __future__ import annotations

import hashlib
import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from blotter.functions.times import utc
from blotter.layers import accounts, curated, trades
from blotter.operators.temporal import as_of
from tests.builders import make_account_event, frame, make_trade
from tests.comparing import assert_same_rows, collect_dicts, collect_tuples, values


def refine(spark, *rows, **options):
    return trades.refine(frame(spark, "trade_events", rows), **options).orderBy(
        "source_seq"
    )


def history(spark, *rows):
    history_df = accounts.build_history(frame(spark, "account_events", rows))
    return history_df.orderBy("valid_from", F.asc_nulls_last("valid_to"))


def test_legacy_batch_gets_defaults_and_preserves_unknown_columns(spark):
    raw_df = frame(spark, "trade_events", [make_trade(1)]).withColumn(
        "desk.note", F.lit("kept")
    )
    legacy_df = raw_df.drop("currency", "venue", "settlement_date", "ingestion_ts")
    (row,) = collect_dicts(trades.refine(legacy_df))
    assert (row["currency"], row["venue"], row["settlement_date"]) == (
        "USD",
        "UNKNOWN",
        None,
    )
    assert (row["ingestion_ts"], row["desk.note"]) == (utc(1970, 1, 1), "kept")


def test_backfill_defaults_fills_nulls_only_when_enabled(spark):
    raw_df = frame(spark, "trade_events", [make_trade(1, currency=None, venue="")])
    assert collect_tuples(trades.backfill_defaults(raw_df), ["currency", "venue"]) == [
        (None, "")
    ]
    assert collect_tuples(
        trades.backfill_defaults(raw_df, fill_nulls=True), ["currency", "venue"]
    ) == [("USD", "")]


def test_missing_required_column_raises(spark):
    with pytest.raises(ValueError, match="price"):
        trades.refine(frame(spark, "trade_events", [make_trade(1)]).drop("price"))


def test_notional_is_rounded_half_up_and_signed_by_side(spark):
    refined_df = refine(
        spark,
        make_trade(1, quantity=1, price=1.005),
        make_trade(2, quantity=3, price=20.0, side="SELL"),
        make_trade(3, side=None),
        make_trade(4, side="buy"),
        make_trade(5, price=math.nan),
        make_trade(6, quantity=2**62),
    )
    assert values(refined_df, "signed_notional") == [
        Decimal("1.01"),
        -60,
        -25,
        -25,
        None,
        None,
    ]


def test_first_failed_rule_determines_validation_status(spark):
    cases = [
        ("INVALID_MISSING_TRADE_ID", {"trade_id": None, "quantity": -1}),
        ("INVALID_QUANTITY", {"quantity": 0, "price": 0.0}),
        ("INVALID_PRICE", {"price": 0.00004, "side": "SHORT"}),
        ("INVALID_SIDE", {"side": "BUY "}),
        ("VALID", {"trade_id": "", "quantity": None, "price": None, "side": None}),
    ]
    refined_df = refine(
        spark, *(make_trade(n, **overrides) for n, (_, overrides) in enumerate(cases))
    )
    assert values(refined_df, "validation_status") == [status for status, _ in cases]


def test_supports_custom_validation_rules(spark):
    rules = {**trades.validation_rules(), "INVALID_TIME": F.isnull("trade_ts")}
    refined_df = refine(
        spark, make_trade(1), make_trade(2, trade_ts="later"), rules=rules
    )
    assert values(refined_df, "validation_status") == ["VALID", "INVALID_TIME"]


def test_deduplication_keeps_latest_record_even_if_invalid(spark):
    later_ts = utc(2026, 1, 6)
    refined_df = refine(
        spark,
        make_trade(9, trade_id="X"),
        make_trade(2, trade_id="X", ingestion_ts=later_ts, quantity=0),
        make_trade(1, trade_id="X", ingestion_ts=later_ts),
        make_trade(3, trade_id="x"),
    )
    actual = collect_tuples(refined_df, ["source_seq", "validation_status"])
    assert actual == [(2, "INVALID_QUANTITY"), (3, "VALID")]
    assert_same_rows(trades.refine(refined_df.union(refined_df)), refined_df)


def test_null_trade_ids_are_deduplicated_unless_keep_null_ids_is_set(spark):
    rows = [make_trade(seq, trade_id=None) for seq in (1, 2, 2)]
    assert values(refine(spark, *rows), "source_seq") == [2]
    assert values(refine(spark, *rows, keep_null_ids=True), "source_seq") == [1, 2]


def test_only_tracked_column_changes_create_new_version(spark):
    history_df = history(
        spark,
        make_account_event(1, "2026-01-01", region=None),
        make_account_event(2, "2026-01-02", region="", customer_id="C2"),
        make_account_event(4, "2026-01-03", status="REVIEW"),
        make_account_event(3, "2026-01-04", region=None),
    )
    columns = ["customer_id", "status", "valid_from", "valid_to", "current_flag"]
    assert collect_tuples(history_df, columns) == [
        ("C1", "ACTIVE", utc(2026, 1, 1), utc(2026, 1, 3), False),
        ("C1", "REVIEW", utc(2026, 1, 3), utc(2026, 1, 4), False),
        ("C1", "ACTIVE", utc(2026, 1, 4), None, True),
    ]
    assert (
        values(history_df, "state_hash")[0]
        == hashlib.sha256(b"ACTIVE||||2500.00||3").hexdigest()
    )


def test_undated_and_zero_length_versions_are_retained_but_excluded_by_as_of(spark):
    history_df = history(
        spark,
        make_account_event(3, "2026-01-02T09:00:00+09:00", status="LAST"),
        make_account_event(2, "2026-01-02", status="FLEETING"),
        make_account_event(4, None, status="UNDATED"),
    )
    assert values(history_df, "status") == ["UNDATED", "FLEETING", "LAST"]
    assert values(as_of(history_df, utc(2026, 1, 1)), "status") == []
    assert values(as_of(history_df, utc(2026, 1, 2)), "status") == ["LAST"]


def test_daily_summary_uses_valid_trades_and_unweighted_mean(strained):
    refined_df = refine(
        strained,
        make_trade(1, quantity=100, price=1.0),
        make_trade(2, quantity=1, price=2.0001, trade_ts="2026-01-06T08:59:59+09:00"),
        make_trade(3, quantity=-1),
        make_trade(4, quantity=None, price=None, currency=None),
    )
    group_key = (date(2026, 1, 5), "OAK", "BUY")
    assert_same_rows(
        curated.build_daily_summary(refined_df),
        [
            (*group_key, "EUR", 2, 101, 102, 102, Decimal("1.5001")),
            (*group_key, None, 1, *[None] * 4),
        ],
    )


def test_position_summary_uses_account_state_as_of_trade_time(spark):
    history_df = history(
        spark,
        make_account_event(1, "2026-01-02"),
        make_account_event(2, "2026-01-04", status="REVIEW"),
        make_account_event(3, "2026-01-06"),
        make_account_event(4, "2026-01-01", account_id=None),
    )
    refined_df = refine(
        spark,
        make_trade(1, trade_ts="2026-01-01"),
        make_trade(2, trade_ts="2026-01-03T23:59:59.999Z"),
        make_trade(3, trade_ts="2026-01-04"),
        make_trade(4, trade_ts="2026-01-06", side="SELL", quantity=30),
        make_trade(5, account_id=None),
        make_trade(6, price=-1.0),
    )
    assert_same_rows(
        curated.summarize_positions(refined_df, history_df),
        [
            ("A1", None, None, None, 1, 25, 25),
            ("A1", "C1", "NORTH", "ACTIVE", 2, -50, 100),
            ("A1", "C1", "NORTH", "REVIEW", 1, 25, 25),
            (None, None, None, None, 1, 25, 25),
        ],
    )
