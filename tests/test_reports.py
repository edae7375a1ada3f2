"""Tests for report sort order and moving average cost, which the reference SQL does not cover."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import pytest

from blotter.catalog import get_all_jobs
from blotter.reports.holdings import BOOK_KEYS, average_cost_positions
from tests.comparing import assert_same_rows, run_reference_query, collect_tuples


@pytest.mark.parametrize(
    ("job", "order", "descending"),
    [
        ("daily_symbol_notional", ["trade_date", "symbol"], False),
        ("buy_sell_imbalance", ["abs(net_signed_notional)"], True),
        ("exposure_watchlist", ["gross_notional"], True),
        ("audit_exceptions", ["audit_ts"], True),
        ("load_history", ["committed_at"], True),
    ],
)
def test_reports_are_sorted(spark, small_data, job, order, descending):
    rows = collect_tuples(get_all_jobs()[job](spark, small_data).selectExpr(*order))
    non_null_rows = [row for row in rows if None not in row]
    assert len(non_null_rows) > 1 and non_null_rows == sorted(
        non_null_rows, reverse=descending
    )


def replay_book_trades(trades: list[dict]) -> tuple:
    """Replay a book's trades in chronological order using exact rational arithmetic."""
    position = 0
    avg_cost = Fraction(0)
    cost = Fraction(0)
    proceeds = Fraction(0)
    for row in sorted(trades, key=lambda row: (row["trade_ts"], row["source_seq"])):
        price = Fraction(row["price"])
        direction = 1 if row["side"] == "BUY" else -1
        closed_qty = (
            min(row["quantity"], abs(position)) if position * direction < 0 else 0
        )
        cost += closed_qty * (avg_cost if position > 0 else price)
        proceeds += closed_qty * (price if position > 0 else avg_cost)
        remaining_qty = abs(position) - closed_qty
        opened_qty = row["quantity"] - closed_qty
        if opened_qty:
            avg_cost = (remaining_qty * avg_cost + opened_qty * price) / (
                remaining_qty + opened_qty
            )
        position += direction * row["quantity"]
    return position, float(avg_cost) if position else None, float(cost), float(proceeds)


@pytest.mark.parametrize(
    "setup", [("spark", "medium_data"), ("strained", "awkward_data")]
)
def test_average_costs_match_python_reference(request, setup):
    session, data_dir = map(request.getfixturevalue, setup)
    trades_by_book = defaultdict(list)
    for row in run_reference_query(data_dir, "bookable_trades"):
        trades_by_book[tuple(row[name] for name in BOOK_KEYS)].append(row)
    expected = [
        (*key, *replay_book_trades(trades)) for key, trades in trades_by_book.items()
    ]
    assert_same_rows(average_cost_positions(session, data_dir), expected)
