"""Input table schemas and definitions of the trade and account feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.files import join_path
from blotter.sources.tables import BRONZE_ACCOUNT_EVENTS, BRONZE_TRADES

_LOADER_COLUMNS = (
    "source_file string, source_name string, ingestion_ts timestamp, batch_id bigint"
)

# Explicit schemas for the tables that can be read as streams.
SCHEMAS = {
    "trade_events": (
        "source_seq bigint, trade_id string, account_id string, symbol string, side string, "
        "quantity bigint, price double, trade_ts string, currency string, venue string, "
        f"settlement_date string, execution_algo string, {_LOADER_COLUMNS}"
    ),
    "account_events": (
        "event_seq bigint, account_id string, customer_id string, status string, region string, "
        f"credit_limit double, risk_score int, event_ts string, {_LOADER_COLUMNS}"
    ),
    "trade_mirror": (
        "source_seq bigint, trade_id string, account_id string, symbol string, side string, "
        "quantity bigint, price double, batch_id bigint"
    ),
}


@dataclass(frozen=True)
class Feed:
    """Configuration for an upstream source of JSON Lines files."""

    label: str
    source_name: str
    landing_folder: str
    lines_table: str
    raw_table: str
    arrival_number: str
    fields: tuple[str, ...]

    @property
    def id_field(self) -> str:
        """The name of the feed's business key field."""
        return self.fields[0]


TRADE_FEED = Feed(
    label="trades",
    source_name="trade_events",
    landing_folder="trades",
    lines_table="trade_lines",
    raw_table=BRONZE_TRADES,
    arrival_number="source_seq",
    fields=(
        "trade_id",
        "account_id",
        "symbol",
        "side",
        "quantity",
        "price",
        "trade_ts",
        "currency",
        "venue",
        "settlement_date",
        "execution_algo",
    ),
)
ACCOUNT_FEED = Feed(
    label="accounts",
    source_name="account_events",
    landing_folder="account_events",
    lines_table="account_lines",
    raw_table=BRONZE_ACCOUNT_EVENTS,
    arrival_number="event_seq",
    fields=(
        "account_id",
        "customer_id",
        "status",
        "region",
        "credit_limit",
        "risk_score",
        "event_ts",
    ),
)
FEEDS = (TRADE_FEED, ACCOUNT_FEED)


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(join_path(data_dir, f"{table}.parquet"))
