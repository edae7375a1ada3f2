"""The raw layer: every ingested line as text, with source and ingestion-time metadata."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from blotter.functions.json_text import (
    get_member_text,
    parse_object_members,
    get_unknown_members,
)
from blotter.operators.schema import safe_cast
from blotter.sources.feeds import Feed

EXTRA_FIELDS = "extra_fields"


def parse_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each non-blank `payload` into string columns for `fields`. Other columns pass through.

    Unknown fields go into the `extra_fields` map, so a producer can add a field or change its type
    without schema inference or a schema conflict. A line that is not a single JSON object is
    preserved in `corrupt_record`.
    """
    members = F.col("_members")
    return (
        lines.where(F.col("payload").rlike(r"(?U)\S"))
        .withColumn("_members", parse_object_members(F.col("payload")))
        .select(
            *(get_member_text(members, name).alias(name) for name in fields),
            get_unknown_members(members, fields).alias(EXTRA_FIELDS),
            F.when(members.isNull(), F.col("payload")).alias("corrupt_record"),
            *(name for name in lines.columns if name != "payload"),
        )
    )


def to_raw(lines: DataFrame, feed: Feed, run_ts: datetime | Column) -> DataFrame:
    """Parse a feed's lines into raw rows with source_file, source_name and ingestion_ts."""
    lineage = {"source_name": F.lit(feed.source_name), "ingestion_ts": F.lit(run_ts)}
    return parse_lines(lines, feed.fields).withColumns(lineage)


def promote(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Promote fields in `extra_fields` to typed columns; values that cannot be cast become null.

    `schema_ddl` is a DDL string such as "urgent boolean, tags array<string>". Raw and refined rows
    both retain the map, so a new field is available on all stored rows without reloading any files.
    """

    def cast_field(field: StructField) -> Column:
        text = F.col(EXTRA_FIELDS)[field.name]
        if isinstance(field.dataType, AtomicType):
            return safe_cast(text, StringType(), field.dataType)
        return F.from_json(text, field.dataType)

    return df.withColumns(
        {field.name: cast_field(field) for field in StructType.fromDDL(schema_ddl)}
    )


def split_by_ingestion_time(
    df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those ingested before `cutoff` and those ingested at or after it."""
    ingestion_ts = F.col("ingestion_ts")
    return df.where(ingestion_ts < cutoff), df.where(ingestion_ts >= cutoff)
