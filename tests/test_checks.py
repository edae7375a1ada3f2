"""Tests for the reconciliation checks and the audit rows they produce."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from blotter.functions.times import utc
from blotter.layers import audit, curated, trades
from blotter.operators import checks
from blotter.operators.checks import NamedTable
from tests.builders import frame, make_trade
from tests.comparing import collect_dicts, collect_tuples, values


def outcome(result_df) -> tuple[str, str | None]:
    (row,) = collect_dicts(result_df)
    return row["status"], row["metric_value"]


def test_row_count_check_ignores_values(spark):
    source = NamedTable("here", spark.range(2))
    target = NamedTable("there", spark.range(7, 9))
    assert collect_tuples(checks.check_row_counts(source, target)) == [
        (
            "row_count_match",
            "here",
            "there",
            "PASS",
            "2:2",
            "source_count=2, target_count=2",
        )
    ]
    empty = NamedTable("nowhere", spark.range(0))
    assert outcome(checks.check_row_counts(source, empty)) == ("FAIL", "2:0")


@pytest.mark.parametrize(
    ("keys", "expected"),
    [
        ([], ("PASS", "0")),
        (["a", "A", "", None], ("PASS", "0")),
        (["a", None] * 3, ("FAIL", "2")),
    ],
)
def test_uniqueness_check_counts_duplicate_keys_not_rows(spark, keys, expected):
    table = NamedTable("table", frame(spark, "key string", zip(keys)))
    assert outcome(checks.check_unique_keys(table, ["key"])) == expected


@pytest.mark.parametrize(
    ("source", "target", "status"),
    [
        ([], [], "PASS"),
        (
            [("a", "b", math.nan), ("c", "", 0.0)],
            [("c", "", -0.0), ("a", "b", math.nan)],
            "PASS",
        ),
        ([("a", None, 1.0)], [(None, "a", 1.0)], "FAIL"),
        ([("a", None, 1.0)], [("a", "", 1.0)], "FAIL"),
        ([("ab", "c", 1.0)], [("a", "bc", 1.0)], "FAIL"),
        ([("a", "b", 1.0)], [("a", "b", 1.0)] * 3, "FAIL"),
        ([("a", "", 1.0), ("b", "", 2.0)], [("a", "", 2.0), ("b", "", 1.0)], "FAIL"),
    ],
)
def test_checksums_detect_differences_but_ignore_row_order(
    spark, source, target, status
):
    schema = "a string, b string, c double"
    tables = (
        NamedTable("side", frame(spark, schema, rows)) for rows in (source, target)
    )
    assert outcome(checks.check_checksums(*tables, ["a", "b", "c"]))[0] == status


def test_checksums_neither_overflow_nor_depend_on_integer_width(spark):
    bigint_df = spark.range(200_000)
    int_df = bigint_df.select(F.col("id").cast("int")).repartition(3)
    result_df = checks.check_checksums(
        NamedTable("wide", bigint_df), NamedTable("narrow", int_df), ["id"]
    )
    assert outcome(result_df)[0] == "PASS"


@pytest.mark.parametrize(
    ("texts", "limit", "expected"),
    [
        ([], 0, ("PASS", "0.000000")),
        (["", None], 0, ("FAIL", "0.500000")),
        (["", None], 0.5, ("PASS", "0.500000")),
        (["a", "b", None], 0.333333, ("FAIL", "0.333333")),
        (["a", None, None], 1, ("PASS", "0.666667")),
    ],
)
def test_null_rate_is_compared_to_threshold_before_rounding(
    spark, texts, limit, expected
):
    table = NamedTable("table", frame(spark, "text string", zip(texts)))
    assert outcome(checks.check_null_shares(table, {"text": limit})) == expected


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        (["5", "-5"], ("PASS", "0.00")),
        (["5", "-5.01"], ("WARN", "-0.01")),
        ([], ("WARN", None)),
    ],
)
def test_balance_check_warns_instead_of_failing(spark, amounts, expected):
    df = frame(spark, "signed_notional decimal(18,2)", zip(map(Decimal, amounts)))
    assert outcome(checks.check_balance(NamedTable("table", df))) == expected


def test_reconciliation_detects_duplicates_when_net_is_unchanged(spark):
    refined_df = trades.refine(
        frame(spark, "trade_events", [make_trade(1), make_trade(2, side="SELL")])
    )
    daily_df = curated.build_daily_summary(refined_df)
    audit_df = audit.reconcile_curated_tables(
        refined_df, daily_df, daily_df.union(daily_df), utc(2026, 1, 6)
    )
    assert collect_tuples(
        audit_df.where("status = 'FAIL'"), ["target_table", "check_name", "details"]
    ) == [
        (audit.POSITION_SUMMARY_NAME, "trade_count_match", "difference=-2"),
        (audit.POSITION_SUMMARY_NAME, "gross_notional_match", "difference=-50.00"),
    ]


def test_audit_table_requires_at_least_one_check():
    with pytest.raises(ValueError, match="at least one"):
        checks.build_audit_table([], utc(2026, 1, 1))


def test_standard_checks_detect_modified_stored_table(spark, warehouse):
    raw_df = frame(spark, "trade_events", [make_trade(1), make_trade(2, side="SELL")])
    stored_df, checksum = audit.store_with_checksum(warehouse, trades.refine(raw_df))
    baseline_audit_df = audit.standard_checks(
        raw_df, stored_df, checksum, utc(2026, 1, 6)
    )
    assert tuple(baseline_audit_df.columns) == checks.AUDIT_COLUMNS
    assert (
        collect_tuples(baseline_audit_df, ["status", "audit_ts"])
        == [("PASS", utc(2026, 1, 6))] * 5
    )

    modified_df = stored_df.withColumn("symbol", F.lower("symbol"))
    audit_df = audit.standard_checks(raw_df, modified_df, checksum, utc(2026, 1, 6))
    assert values(audit_df.where("status != 'PASS'"), "check_name") == [
        "checksum_match"
    ]
