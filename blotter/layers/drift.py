"""Turning every field that a producer adds, unannounced, into a typed column of its own."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from blotter.functions.json_text import last_member_types
from blotter.layers.raw import EXTRA_FIELDS

# The column with each row's line as it was sent.
LINE_TEXT = "line_text"

# Objects and arrays stay nested. Their members are text, so no change inside them can fail a load.
_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "object": "map<string,string>",
    "array": "array<string>",
}
_BIGINT_DIGITS, _DECIMAL_DIGITS = 18, 38


class DriftedField(NamedTuple):
    """A field as the producer names it, its JSON kind, and the column that holds it."""

    name: str
    kind: str
    column: str
    data_type: str

    def value(self) -> Column:
        """The typed column. Its metadata keeps the field's own name."""
        text = F.col(EXTRA_FIELDS)[self.name]
        is_nested = self.kind in ("object", "array")
        typed = (
            F.from_json(text, self.data_type)
            if is_nested
            else text.cast(self.data_type)
        )
        return typed.alias(self.column, metadata={"field_name": self.name})


def find_drifted_fields(
    raw: DataFrame, reserved: Collection[str], max_fields: int = 5000
) -> list[DriftedField]:
    """The unknown fields of all rows, which need `extra_fields` and `line_text`.

    A field whose values are all of one JSON type gets that kind, and any other is text. Numbers get
    the first of bigint, decimal and double that holds them all. A name that is not a plain
    identifier, or that clashes in any case with another or a `reserved` one, is given a suffix.
    More than `max_fields` fields are an error, as no table could usefully have so many columns.
    """
    text = F.col(EXTRA_FIELDS)[F.col("field_name")]
    json_type = F.col("json_type")
    number = F.when(json_type == "number", text)
    found = (
        raw.where(F.size(EXTRA_FIELDS) > 0)
        .select(EXTRA_FIELDS, F.inline(last_member_types(F.col(LINE_TEXT))))
        .where(F.map_contains_key(EXTRA_FIELDS, F.col("field_name")))
        .groupBy("field_name")
        .agg(
            F.collect_set(F.nullif(json_type, F.lit("null"))).alias("kinds"),
            F.max(F.length(F.regexp_extract(number, r"\d+", 0))).alias("digits"),
            F.max(F.length(F.regexp_extract(number, r"\.(\d+)", 1))).alias("places"),
            F.bool_or(number.rlike("[eE]")).alias("has_exponent"),
        )
        .orderBy(F.desc("field_name"))
        .take(max_fields + 1)
    )
    if len(found) > max_fields:
        raise ValueError(f"the producer sends more than {max_fields} unknown fields")

    taken = {name.lower() for name in reserved}
    fields = []
    for field in found:
        kind = field.kinds[0] if len(field.kinds) == 1 else "string"
        data_type = _number_type(field) if kind == "number" else _TYPES[kind]
        column = _column_name(field.field_name, taken)
        taken.add(column.lower())
        fields.append(DriftedField(field.field_name, kind, column, data_type))
    return fields[::-1]


def with_drifted_columns(raw: DataFrame, fields: Sequence[DriftedField]) -> DataFrame:
    """Raw rows with a column for each field in place of `extra_fields`."""
    return raw.select("*", *(field.value() for field in fields)).drop(EXTRA_FIELDS)


def describe_drifted_columns(rows: DataFrame) -> DataFrame:
    """Per drifted column of a stored table: `field_name`, `kind`, `filled_rows` and `row_count`."""
    kinds = {data_type: kind for kind, data_type in _TYPES.items()}
    described = [
        F.struct(
            F.lit(column.metadata["field_name"]),
            F.lit(kinds.get(column.dataType.simpleString(), "number")),
            F.count(column.name),
        )
        for column in rows.schema
        if "field_name" in column.metadata
    ]
    shape = "array<struct<field_name: string, kind: string, filled_rows: bigint>>"
    columns = F.array(*described).cast(shape).alias("columns")
    counted = rows.agg(columns, F.count("*").alias("row_count"))
    return counted.select(F.inline("columns"), "row_count")


def _number_type(field: Row) -> str:
    if field.has_exponent or field.digits + field.places > _DECIMAL_DIGITS:
        return "double"
    is_whole = not field.places and field.digits <= _BIGINT_DIGITS
    return "bigint" if is_whole else f"decimal({_DECIMAL_DIGITS},{field.places})"


def _column_name(name: str, taken: Collection[str]) -> str:
    column = name
    while column.lower() in taken or not re.fullmatch(
        r"[A-Za-z][A-Za-z0-9_]{0,127}", column
    ):
        digest = hashlib.sha256(column.encode()).hexdigest()[:8]
        column = f"field_{re.sub(r'[^A-Za-z0-9]+', '_', name)[:64]}_{digest}"
    return column
