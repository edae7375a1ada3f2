"""Schema evolution for partitioned tables, with the schema stored alongside the data."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from blotter.sources.files import glob, join_path, read_text, write_text


class SchemaHistory:
    """A table's schema revisions, stored as small JSON files under `<table>/_schema`.

    Reading with the latest schema returns null for columns missing from older files, without
    opening every file's footer as `mergeSchema` would.
    """

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._spark = spark
        self._path = join_path(table_path, "_schema")

    def read(self) -> StructType:
        """Return the latest schema, or an empty schema before the first write."""
        revisions = self._revisions()
        if not revisions:
            return StructType()
        return StructType.fromJson(json.loads(read_text(self._spark, revisions[-1])))

    def extend(self, incoming_schema: StructType) -> None:
        """Add missing fields as nullable. Raise `ValueError` if a field's type changes."""
        schema = self.read()
        existing_types = {
            field.name.lower(): field.dataType.simpleString() for field in schema
        }
        for field in incoming_schema:
            incoming_type = field.dataType.simpleString()
            if existing_types.get(field.name.lower(), incoming_type) != incoming_type:
                raise ValueError(
                    f"{field.name} is {existing_types[field.name.lower()]}, not {incoming_type}"
                )
        new_fields = [
            StructField(f.name, f.dataType)
            for f in incoming_schema
            if f.name.lower() not in existing_types
        ]
        if new_fields:
            revision_path = join_path(
                self._path, f"{len(self._revisions()) + 1:06d}.json"
            )
            write_text(
                self._spark, revision_path, StructType([*schema, *new_fields]).json()
            )

    def _revisions(self) -> list[str]:
        return glob(self._spark, join_path(self._path, "*.json"))
