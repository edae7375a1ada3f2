"""Exact arithmetic. Monetary values are always decimals, so sums do not depend on partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

PRICE_TYPE = DecimalType(18, 4)
AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(38, 2)
UNROUNDED_TYPE = DecimalType(38, 4)
UNITS_TYPE = DecimalType(38, 0)

# Fits any 64-bit integer and leaves enough precision to multiply by a price exactly.
_INTEGRAL_TYPE = DecimalType(19, 0)
_NUMBER_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"
_PLAIN_NUMBER_PATTERN = r"^-?\d{1,18}+(?:\.\d{1,18}+)?\z"
# At this exponent magnitude, a number overflows or underflows to 0 in every decimal type.
_OUT_OF_RANGE = 40


def parse_decimal(text: Column, target_type: DecimalType) -> Column:
    """Parse a numeric string, rounding half away from zero; return null if invalid or too large."""
    return _normalize_numeric_string(text, target_type.scale + 1).try_cast(target_type)


def parse_integer(text: Column, target_type: DataType) -> Column:
    """Parse a numeric string, truncating any fraction; return null if invalid or too large."""
    return F.when(text.rlike(r"^-?\d+\z"), text.try_cast(target_type)).otherwise(
        _normalize_numeric_string(text, 0)
        .try_cast(DecimalType(38, 18))
        .try_cast(target_type)
    )


def compute_notional(quantity: Column, price: Column) -> Column:
    """Multiply quantity by price without rounding."""
    return (quantity.cast(_INTEGRAL_TYPE) * price).cast(UNROUNDED_TYPE)


def total(amount: Column | str) -> Column:
    """Return an aggregate for the exact sum of the amounts, or null if there are none."""
    return F.sum(
        (F.col(amount) if isinstance(amount, str) else amount).cast(TOTAL_TYPE)
    )


def null_to_zero(column: Column | str) -> Column:
    """Replace nulls in `column` with zero."""
    return F.coalesce(column, F.lit(0))


def ratio_half_up(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide a non-negative number by a count, rounding half up; return null for a zero count.

    Uses integer division to avoid double rounding: decimal division first rounds to an
    intermediate scale, which can change the final result.
    """
    count = F.nullif(denominator, F.lit(0)).cast(DecimalType(30, 0))
    scaled_numerator = numerator.cast(UNROUNDED_TYPE) * (2 * 10**places)
    scaled_quotient = F.call_function("div", scaled_numerator + count, count * 2)
    return (scaled_quotient * F.lit(Decimal(1).scaleb(-places))).cast(
        DecimalType(18, places)
    )


def _normalize_numeric_string(text: Column, places: int) -> Column:
    """Normalize a numeric string for a fast cast, exact to `places`; return null if non-numeric.

    Rescaling 1e-99999999 would take minutes, and a long run of nines would round up. Numbers
    not in short, plain notation are therefore rewritten as 0.<digits>e<exponent>.
    """
    digits = F.regexp_replace(text, r"(?s)^[^1-9eE]++|[eE].*|\D", "")
    exponent = null_to_zero(
        F.regexp_extract(text, r"[eE]([+-]?\d+)", 1).try_cast("double")
    )
    point_pos = (
        F.length(digits) - F.length(F.regexp_extract(text, r"\.(\d*)", 1)) + exponent
    )
    point_pos = F.least(
        F.greatest(point_pos, F.lit(-_OUT_OF_RANGE)), F.lit(_OUT_OF_RANGE)
    ).cast("int")
    sign = F.regexp_extract(text, r"^\s*(-?)", 1)
    mantissa = F.left(digits, point_pos + places)
    normalized = F.when(digits == "", "0").otherwise(
        F.format_string("%s0.%s0e%d", sign, mantissa, point_pos)
    )
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text).when(
        text.rlike(_NUMBER_PATTERN), normalized
    )
