"""Conform data from any schema version to a target schema without failing on invalid values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from blotter.functions.decimals import parse_decimal, parse_integer
from blotter.functions.times import (
    from_utc_ntz,
    parse_date,
    parse_instant,
    to_utc_ntz,
    utc_date,
)


def add_missing_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = {
        name: value
        for name, value in defaults.items()
        if name.lower() not in existing_cols
    }
    return df.withColumns(missing_cols) if missing_cols else df


def safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value, returning null if it is malformed or out of range. Timestamps use UTC."""
    if source_type == target_type:
        return value
    match source_type, target_type:
        case StringType(), TimestampType():
            return parse_instant(value)
        case StringType(), TimestampNTZType():
            return to_utc_ntz(parse_instant(value))
        case StringType(), DateType():
            return parse_date(value)
        case StringType(), DecimalType():
            return parse_decimal(value, target_type)
        case StringType(), IntegralType():
            return parse_integer(value, target_type)
        case TimestampType(), TimestampNTZType():
            return to_utc_ntz(value)
        case TimestampType(), DateType():
            return utc_date(value)
        case TimestampNTZType() | DateType(), TimestampType():
            return from_utc_ntz(value.cast("timestamp_ntz"))
    return value.try_cast(target_type)


def cast_columns(df: DataFrame, target_types: Mapping[str, DataType]) -> DataFrame:
    """Cast the columns in `target_types` and leave all others unchanged."""
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    missing_cols = [name for name in target_types if name.lower() not in source_types]
    if missing_cols:
        raise ValueError(f"required columns are missing: {', '.join(missing_cols)}")
    return df.withColumns(
        {
            name: safe_cast(F.col(name), source_types[name.lower()], dtype)
            for name, dtype in target_types.items()
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform `df` to `schema`, matching columns by name regardless of case or order.

    Extra columns are dropped and missing ones are filled with null. Unlike `DataFrame.to`, a value
    that cannot be cast becomes null instead of failing the load.
    """
    canonical_names = {name.lower(): name for name in schema.fieldNames()}
    renamed_df = df.toDF(
        *(canonical_names.get(name.lower(), name) for name in df.columns)
    )
    defaults = {field.name: F.lit(None).cast(field.dataType) for field in schema}
    typed_df = cast_columns(
        add_missing_columns(renamed_df, defaults),
        {field.name: field.dataType for field in schema},
    )
    return typed_df.select(*schema.fieldNames())
