"""The refined trade layer: type casting, pricing, validation and deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, TimestampType

from blotter.functions.compare import first_matching_label
from blotter.functions.decimals import AMOUNT_TYPE, PRICE_TYPE, compute_notional
from blotter.functions.times import utc, utc_date
from blotter.operators.ranking import first_per_key, desc_nulls_last_order
from blotter.operators.schema import add_missing_columns, cast_columns
from blotter.sources.feeds import TRADE_FEED

BUY, SELL = "BUY", "SELL"
VALID = "VALID"

# Defaults for fields that producers added later, and for a missing ingestion timestamp.
NEW_FIELD_DEFAULTS = {"currency": "USD", "venue": "UNKNOWN", "settlement_date": None}
UNKNOWN_INGESTION_TS = utc(1970, 1, 1)

TRADE_COLUMN_TYPES = {
    "quantity": LongType(),
    "price": PRICE_TYPE,
    "trade_ts": TimestampType(),
    "settlement_date": DateType(),
}
CORE_COLUMNS = (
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
    "notional",
    "signed_notional",
    "validation_status",
    "ingestion_ts",
)
REFINED_COLUMNS = (
    *CORE_COLUMNS,
    "execution_algo",
    "source_file",
    "source_name",
    "batch_id",
    "source_seq",
)
# The economic terms of a trade, and the sort columns for execution order.
TRADE_TERM_COLUMNS = ("account_id", "symbol", "side", "quantity", "price", "trade_ts")
TRADE_ORDER = ("trade_ts", "source_seq")


def validation_rules() -> dict[str, Column]:
    """Return the failure condition for each validation status, in order of precedence.

    A null quantity, price or side passes validation. Pass more rules to `refine` to be stricter.
    """
    return {
        "INVALID_MISSING_TRADE_ID": F.isnull("trade_id"),
        "INVALID_QUANTITY": F.col("quantity") <= 0,
        "INVALID_PRICE": F.col("price") <= 0,
        "INVALID_SIDE": ~F.col("side").isin(BUY, SELL),
    }


def is_valid() -> Column:
    """Return whether a trade passed validation."""
    return F.col("validation_status") == VALID


def sign_by_side(amount: Column) -> Column:
    """Return `amount` when the side is exactly BUY, otherwise `-amount`."""
    return F.when(F.col("side") == BUY, amount).otherwise(-amount)


def amount_for_side(side: str, amount: Column) -> Column:
    """Return `amount` for trades on the given side, otherwise zero."""
    return F.when(F.col("side") == side, amount).otherwise(0)


def trade_date() -> Column:
    """Return the UTC date of the trade timestamp."""
    return utc_date(F.col("trade_ts")).alias("trade_date")


def backfill_defaults(raw_df: DataFrame, fill_nulls: bool = False) -> DataFrame:
    """Add columns missing from an older batch, using their default values.

    With `fill_nulls`, also fill nulls with the defaults, so the result does not depend on whether
    old and new files were read together.
    """
    defaults = {
        name: F.lit(value).cast("string") for name, value in NEW_FIELD_DEFAULTS.items()
    }
    df = add_missing_columns(
        raw_df, {**defaults, "ingestion_ts": F.lit(UNKNOWN_INGESTION_TS)}
    )
    if not fill_nulls:
        return df
    fill_columns = [
        name for name, value in NEW_FIELD_DEFAULTS.items() if value is not None
    ]
    return df.withColumns(
        {name: F.coalesce(name, defaults[name]) for name in fill_columns}
    )


def get_message_sort_columns(columns: Sequence[str]) -> list[str]:
    """Return the columns that sort a trade's messages by arrival, given the available `columns`.

    Messages sort by ingestion time and sequence number. Rows from files have no sequence number and
    sort by delivery, file name, typed values and raw text, so deduplication is deterministic.
    """
    if "source_seq" in columns and "delivery_no" not in columns:
        return ["ingestion_ts", "source_seq"]
    lineage = ("delivery_no", "ingestion_ts", "source_seq", "source_file")
    return [
        name
        for name in (*lineage, *TRADE_FEED.fields[1:], "line_text")
        if name in columns
    ]


def parse_trade_messages(
    raw_df: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Cast, price and validate every raw message, including replays."""
    return _price_and_validate(
        cast_columns(backfill_defaults(raw_df), TRADE_COLUMN_TYPES), rules
    )


def refine(
    raw_df: DataFrame,
    rules: Mapping[str, Column] | None = None,
    keep_null_ids: bool = False,
) -> DataFrame:
    """Cast, price and validate trades, keeping the latest message per trade_id even if invalid.

    Unknown columns pass through. Rows with a null id are treated as one trade unless
    `keep_null_ids` is set, in which case only their exact duplicates are removed.
    """
    typed_df = cast_columns(backfill_defaults(raw_df), TRADE_COLUMN_TYPES)
    sort_columns = get_message_sort_columns(typed_df.columns)
    keys = [F.col("trade_id")]
    if keep_null_ids:
        keys.append(F.when(F.isnull("trade_id"), F.struct(*sort_columns)))
    return _price_and_validate(
        first_per_key(typed_df, keys, desc_nulls_last_order(sort_columns)), rules
    )


def filter_valid(trades: DataFrame, having: Sequence[str] = ()) -> DataFrame:
    """Return valid trades, dropping any with a null in one of the `having` columns."""
    valid_df = trades.where(is_valid())
    return valid_df.dropna(subset=list(having)) if having else valid_df


def filter_bookable(trades: DataFrame) -> DataFrame:
    """Return valid trades with a non-null account, symbol, side, notional and timestamp."""
    return filter_valid(
        trades, having=["account_id", "symbol", "side", "notional", "trade_ts"]
    )


def _price_and_validate(
    typed_df: DataFrame, rules: Mapping[str, Column] | None
) -> DataFrame:
    notional = compute_notional(F.col("quantity"), F.col("price")).try_cast(AMOUNT_TYPE)
    status = first_matching_label(
        validation_rules() if rules is None else rules, otherwise=VALID
    )
    df = typed_df.withColumn("notional", notional).withColumns(
        {
            "signed_notional": sign_by_side(F.col("notional")),
            "validation_status": status,
        }
    )
    known_columns = [name for name in REFINED_COLUMNS if name in df.columns]
    return df.select(
        *known_columns,
        *(f"`{name}`" for name in df.columns if name not in known_columns),
    )
