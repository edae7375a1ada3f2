"""A small synthetic dataset with many edge-case values, ties, duplicates and hot keys."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta, timezone
from random import Random

from blotter.functions.times import utc
from blotter.sources.feeds import ACCOUNT_FEED, TRADE_FEED, Feed
from tests.builders import make_account_event, make_trade

# Batch IDs have gaps, and some batches start exactly on the jobs' default input cutoffs.
LOAD_TIMESTAMPS = {
    1: utc(2026, 1, 9, 23),
    2: utc(2026, 1, 16, 23),
    3: utc(2026, 1, 31, 23),
    5: utc(2026, 2, 16),
    6: utc(2026, 2, 27, 23),
    7: utc(2026, 3, 1),
    8: utc(2026, 3, 15),
    9: utc(2026, 3, 16),
    12: utc(2026, 3, 20, 23),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2026-02-30T10:00:00Z",
    "05/01/2026",
    "2026-01-05T25:00:00Z",
]
UNKNOWN_FIELDS = [
    {"tier": 1, "urgent": True},
    {"tier": "1", "urgent": "maybe"},
    {"fees": {"clearing": 0.125, "waived": False, "parts": [0.5]}},
    {"fees": "none"},
]
# Synthetic, deliberately malformed input lines.
MALFORMED_LINES = [
    "",
    "  \t",
    "{}",
    '{"trade_id": "T1", "pri',
    "not json",
    "[1, 2]",
    '"text"',
    "null",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all eight input tables."""
    rng = Random(seed)
    trades = _add_duplicates(
        rng, [_random_trade(rng, seq) for seq in range(0, 1800, 3)]
    )
    events = _add_duplicates(
        rng, [_random_account_event(rng, seq) for seq in range(300)]
    )
    return {
        "trade_events": trades,
        "account_events": events,
        "trade_mirror": _generate_mirror_trades(rng, trades),
        "trade_lines": _lines(
            rng, TRADE_FEED, [_random_trade(rng, 0) for _ in range(200)]
        ),
        "account_lines": _lines(
            rng, ACCOUNT_FEED, [_random_account_event(rng, 0) for _ in range(100)]
        ),
        "load_log": _build_load_log(),
        "audit_history": [_random_audit_row(rng) for _ in range(150)],
        "settlement_holidays": [
            _random_holiday(rng, holiday_id) for holiday_id in range(90)
        ],
    }


def _weighted_choice(
    rng: Random, common_values: list, edge_cases: list, edge_case_rate: float = 0.1
) -> object:
    return rng.choice(edge_cases if rng.random() < edge_case_rate else common_values)


def _random_account_id(rng: Random, edge_cases: list) -> str | None:
    other_ids = [f"A{i}" for i in range(1, 21)]
    return _weighted_choice(rng, ["A0"] * 16 + other_ids, [None, "", "a1", *edge_cases])


def _random_timestamp(rng: Random, base_ts: datetime) -> str | None:
    """Return a timestamp at or shortly before `base_ts` in a random format, or an edge case."""
    ts = base_ts - timedelta(seconds=rng.choice([0, 0.5, 30, 60, 61, 300, 601, 86_400]))
    formatted_values = [
        ts.isoformat().replace("+00:00", "Z"),
        ts.astimezone(timezone(timedelta(hours=9))).isoformat(),
        ts.replace(tzinfo=None).isoformat(" "),
    ]
    edge_cases = [
        *INVALID_TIMESTAMPS,
        base_ts.date().isoformat(),
        "1970-01-01",
        "2062-01-01T00:00:00Z",
    ]
    return _weighted_choice(rng, formatted_values, edge_cases)


def _random_lineage(rng: Random, batch_id: int) -> dict:
    file_name = f"{LOAD_TIMESTAMPS[batch_id]:%Y%m%d}_{_weighted_choice(rng, ['gw1'], ['gw2'], 0.05)}_000.json"
    return {
        "batch_id": batch_id,
        "ingestion_ts": LOAD_TIMESTAMPS[batch_id],
        "source_file": file_name,
    }


def _random_trade(rng: Random, seq: int) -> dict:
    batch_id = rng.choice([*LOAD_TIMESTAMPS, 6, 6, 6])
    base_ts = _weighted_choice(
        rng, [LOAD_TIMESTAMPS[batch_id]], list(LOAD_TIMESTAMPS.values()), 0.2
    )
    settlement_date = (
        (base_ts + timedelta(days=rng.choice([-1, 1, 3, 3, 3]))).date().isoformat()
    )
    edge_case_rate = 0.15 if batch_id % 2 else 0.01
    return make_trade(
        seq,
        trade_id=_weighted_choice(
            rng, [f"T{rng.randrange(900)}"], [None, "", "t1", *["T1"] * 5], 0.2
        ),
        account_id=_random_account_id(rng, [" A1", "a2 ", "A404"]),
        symbol=_weighted_choice(
            rng, ["OAK", "OAK", "ELM"], [None, "", "oak", " ELM", "a/b=1%", "Ülm"]
        ),
        side=_weighted_choice(
            rng, ["BUY", "SELL"], [None, "", "buy", "SHORT"], edge_case_rate
        ),
        quantity=_weighted_choice(
            rng, [10, 10, 25, 700], [None, 0, -3, 5 * 10**9, 2**62], edge_case_rate
        ),
        price=_weighted_choice(
            rng,
            [9.5, 10.0, 10.00005, 10.125, 1.005],
            [None, 0.0, -2.0, 0.00004, 950.0, 1e18, math.nan, math.inf],
            edge_case_rate,
        ),
        trade_ts=_random_timestamp(rng, base_ts),
        currency=_weighted_choice(rng, ["EUR", "EUR", "EUR", None], ["", "eur", "JPY"]),
        venue=_weighted_choice(rng, ["V1", "V2"], [None, ""]),
        settlement_date=_weighted_choice(
            rng, [settlement_date], [None, "", "2026-13-01", "T+2"]
        ),
        execution_algo=_weighted_choice(rng, [None, "SLOW"], ["x" * 3000]),
        **_random_lineage(rng, batch_id),
    )


def _random_account_event(rng: Random, seq: int) -> dict:
    account_id = _random_account_id(rng, ["a3"])
    customer_id = f"C{sum(map(ord, account_id or '')) // 2}"
    return make_account_event(
        seq,
        _random_timestamp(rng, rng.choice(list(LOAD_TIMESTAMPS.values()))),
        account_id=account_id,
        customer_id=_weighted_choice(
            rng, [customer_id], [None, "", f"C{rng.randrange(55, 99)}"], 0.06
        ),
        status=_weighted_choice(
            rng, ["ACTIVE", "ACTIVE", "REVIEW", "SUSPENDED"], [None, "", "CLOSED"]
        ),
        region=_weighted_choice(rng, ["NORTH"], [None, "", "north", "Süd"]),
        credit_limit=_weighted_choice(
            rng, [2500.0], [None, 0.0, -1.0, 99.995, math.nan, 1e30]
        ),
        risk_score=_weighted_choice(rng, [3], [None, -1, 9, 99]),
        **_random_lineage(rng, rng.choice(list(LOAD_TIMESTAMPS))),
    )


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    with_duplicates = [*rows, *rng.sample(rows, 10), *[rows[0]] * 80]
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_mirror_trades(rng: Random, trades: list[dict]) -> list[dict]:
    faults = [
        [],
        [{}, {}],
        [{"source_seq": -1}],
        [{"price": 1.0, "side": "SELL"}],
        [{}, {"account_id": None}],
        [{"batch_id": 99}],
    ]
    return [
        {**row, **overrides}
        for row in trades
        if row["batch_id"] != 2
        for overrides in _weighted_choice(
            rng, [[{}]], faults, 0.2 if row["batch_id"] > 6 else 0
        )
    ]


def _lines(rng: Random, feed: Feed, rows: list[dict]) -> list[dict]:
    lines = []
    for line_no, row in enumerate(rows, start=1):
        file_name = rng.choice(
            ["20260401_old_000.json", "20260402_new_000.json", "_b 100%+ü=.json"]
        )
        fields = (
            feed.fields[:7]
            if "old" in file_name
            else rng.sample(feed.fields, len(feed.fields))
        )
        record = {
            field: _randomize_number_format(rng, row[field])
            for field in fields
            if rng.random() > 0.03
        }
        record.update(_weighted_choice(rng, [{}], UNKNOWN_FIELDS, 0.2))
        payload = _weighted_choice(rng, [json.dumps(record)], MALFORMED_LINES)
        lines.append({"source_file": file_name, "line_no": line_no, "payload": payload})
    return lines


def _randomize_number_format(rng: Random, value: object) -> object:
    """Randomly quote or corrupt a number. NaN, infinity and exponent forms are always quoted."""
    if not isinstance(value, int | float):
        return value
    json_value = (
        value if str(value).lstrip("-").replace(".", "").isdigit() else str(value)
    )
    return _weighted_choice(rng, [json_value], [str(value), "n/a", 7.9])


def _build_load_log() -> list[dict]:
    """Build the load log: batch 5 is uncommitted, batch 4 is empty, and 2 and 8 are overwrites."""
    start_times = {**LOAD_TIMESTAMPS, 4: utc(2026, 2, 9)}
    return [
        {
            "batch_id": batch_id,
            "committed_at": start_ts + timedelta(hours=1),
            "operation": "overwrite" if batch_id in (2, 8) else "append",
        }
        for batch_id, start_ts in start_times.items()
        if batch_id != 5
    ]


def _random_audit_row(rng: Random) -> dict:
    return {
        "check_name": _weighted_choice(
            rng, ["null_threshold"], ["checksum_match"], 0.3
        ),
        "source_table": _weighted_choice(rng, ["desk.trades"], ["Desk.trades"]),
        "target_table": "desk.trades",
        "status": _weighted_choice(
            rng, ["PASS", "PASS", "FAIL"], ["WARN", "pass", "PASS "]
        ),
        "metric_value": rng.choice([None, "0"]),
        "details": "",
        "audit_ts": utc(2026, 1, 1) + timedelta(days=rng.randrange(80)),
    }


def _random_holiday(rng: Random, holiday_id: int) -> dict:
    holiday_date = date(2026, 1, 1) + timedelta(days=rng.randrange(90))
    return {
        "holiday_id": holiday_id,
        "currency": _weighted_choice(rng, ["EUR"], [None, "eur", "JPY"], 0.2),
        "holiday_date": _weighted_choice(rng, [holiday_date], [None]),
    }
