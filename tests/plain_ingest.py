"""Pure-Python reference ingestion of the line tables, used to cross-check file-based runs."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq

from blotter.functions.times import utc
from blotter.sources.feeds import FEEDS, Feed
from tests.builders import write_tables


def write_reference_load(data_dir: str, output_dir: Path, keep_loaded: bool) -> str:
    """Write a data directory with the parsed lines as a new batch, numbered in sort order."""
    tables = {}
    for feed in FEEDS:
        existing_rows, lines = (
            pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
            for name in (feed.source_name, feed.lines_table)
        )
        rows = [_parse_line(feed, line) for line in lines if line["payload"].strip()]
        rows.sort(
            key=lambda row: [(value is not None, value) for value in row.values()]
        )
        lineage = {
            "source_name": feed.source_name,
            "ingestion_ts": utc(2100, 1, 1),
            "batch_id": 0,
        }
        new_rows = [
            {**_to_raw_row(row), **lineage, feed.arrival_number: 10**15 + rank}
            for rank, row in enumerate(rows)
        ]
        tables[feed.source_name] = (
            [*existing_rows, *new_rows] if keep_loaded else new_rows
        )
    return write_tables(output_dir, **tables)


def _parse_line(feed: Feed, line: dict) -> dict:
    try:
        payload = json.loads(line["payload"], parse_float=str, parse_int=str)
    except ValueError:
        payload = None
    fields = payload if isinstance(payload, dict) else {}
    typed_fields = {name: _parse_field(name, fields.get(name)) for name in feed.fields}
    return {"source_file": line["source_file"], **typed_fields}


def _parse_field(name: str, text: str | None) -> object:
    parsers = {
        "quantity": lambda: int(_parse_decimal(text, "1", ROUND_DOWN, 2**63)),
        "risk_score": lambda: int(_parse_decimal(text, "1", ROUND_DOWN, 2**31)),
        "price": lambda: float(_parse_decimal(text, "0.0001", ROUND_HALF_UP, 10**14)),
        "credit_limit": lambda: float(
            _parse_decimal(text, "0.01", ROUND_HALF_UP, 10**16)
        ),
        "trade_ts": lambda: _parse_timestamp(text),
        "event_ts": lambda: _parse_timestamp(text),
        "settlement_date": lambda: date.fromisoformat(text),
    }
    try:
        return parsers[name]() if name in parsers and text is not None else text
    except (ArithmeticError, ValueError):
        return None


def _parse_decimal(text: str, quantum: str, rounding: str, limit: int) -> Decimal:
    number = Decimal(text).quantize(Decimal(quantum), rounding)
    if abs(number) >= limit:
        raise OverflowError(text)
    return number


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _to_raw_row(row: dict) -> dict:
    return {
        name: v.isoformat() if isinstance(v, date) else v for name, v in row.items()
    }
