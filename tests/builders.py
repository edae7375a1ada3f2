"""Builders for small test inputs. All trades, accounts and customers in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.functions.times import utc
from blotter.sources.feeds import SCHEMAS, Feed

_LINES_SCHEMA = "source_file string, line_no bigint, payload string"
TABLE_SCHEMAS = {
    **SCHEMAS,
    "trade_lines": _LINES_SCHEMA,
    "account_lines": _LINES_SCHEMA,
    "load_log": "batch_id bigint, committed_at timestamp, operation string",
    "settlement_holidays": "holiday_id bigint, currency string, holiday_date date",
    "audit_history": (
        "check_name string, source_table string, target_table string, status string, "
        "metric_value string, details string, audit_ts timestamp"
    ),
}

Rows = Iterable[Mapping | tuple]


def make_trade(seq: int, **overrides: object) -> dict:
    """Build a valid raw trade with an ID derived from `seq`, then apply `overrides`."""
    return {
        "source_seq": seq,
        "trade_id": f"T{seq}",
        "account_id": "A1",
        "symbol": "OAK",
        "side": "BUY",
        "quantity": 10,
        "price": 2.5,
        "trade_ts": "2026-01-05T10:00:00Z",
        "currency": "EUR",
        "venue": "V1",
        "settlement_date": "2026-01-07",
        "execution_algo": None,
        "source_file": "20260105_gw1_000.json",
        "source_name": "trade_events",
        "ingestion_ts": utc(2026, 1, 5, 23),
        "batch_id": 1,
        **overrides,
    }


def make_account_event(
    seq: int, event_ts: str | None = "2026-01-01", **overrides: object
) -> dict:
    """Build a raw event for an active account, then apply `overrides`."""
    return {
        "event_seq": seq,
        "account_id": "A1",
        "customer_id": "C1",
        "status": "ACTIVE",
        "region": "NORTH",
        "credit_limit": 2500.0,
        "risk_score": 3,
        "event_ts": event_ts,
        "source_file": "20260105_crm1_000.json",
        "source_name": "account_events",
        "ingestion_ts": utc(2026, 1, 5, 23),
        "batch_id": 1,
        **overrides,
    }


def to_arrow(schema: str, rows: Rows) -> pa.Table:
    """Convert rows to an Arrow table. `schema` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from rows. See `to_arrow` for `schema`."""
    return spark.createDataFrame(to_arrow(schema, rows))


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_inbox_file(inbox_dir: Path, table: str, rows: Rows) -> None:
    """Atomically add a Parquet file to a stream's inbox directory."""
    table_dir = inbox_dir / table
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / "_arriving"
    pq.write_table(to_arrow(table, rows), temp_path)
    temp_path.rename(table_dir / file_name)


def write_landing_file(
    landing_dir: Path, feed: Feed, file_name: str, lines: Iterable[Mapping | str]
) -> None:
    """Write a JSON Lines file. Strings are written verbatim; rows keep only the feed's fields."""

    def serialize_line(line: Mapping | str) -> str:
        if isinstance(line, str):
            return line
        return json.dumps(
            {field: line[field] for field in feed.fields if field in line}
        )

    feed_dir = landing_dir / feed.landing_folder
    feed_dir.mkdir(parents=True, exist_ok=True)
    (feed_dir / file_name).write_text(
        "".join(f"{serialize_line(line)}\n" for line in lines), encoding="utf-8"
    )


def list_data_files(directory: str | Path) -> set[Path]:
    """List Parquet files recursively. Spark's file names are unique, so rewrites are detectable."""
    return set(Path(directory).rglob("*.parquet"))
