"""Helpers for comparing results with each other and with the library's reference SQL queries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.statements import build_statement
from tests.builders import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str, tables: Iterable[str] = TABLE_SCHEMAS) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in tables:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> list[dict]:
    """Run the named reference query in DuckDB and return its rows."""
    return run_sql(data_dir, build_statement(name)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving row order."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, column: str) -> list:
    """Collect one column as a list, preserving row order."""
    return [value for (value,) in collect_tuples(df, [column])]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_tuples(
    result: DataFrame | pa.Table, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Collect rows as tuples, preserving row order and converting timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = (
        table.column(name).to_pylist() for name in columns or table.column_names
    )
    return [tuple(map(_to_utc, row)) for row in zip(*column_values)]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates. Only floats have a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(side) if isinstance(side, DataFrame) else side, key=_sort_key
        )
        for side in (actual, expected)
    )
    for one, other in zip(actual_rows, expected_rows):
        assert len(one) == len(other) and all(
            map(_values_match, one, other)
        ), f"{one} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ignored_columns: Sequence[str] = ()
) -> None:
    """Assert that `df` matches the SQL query's columns and rows, excluding `ignored_columns`."""
    expected = run_sql(data_dir, sql)
    assert [
        name for name in df.columns if name not in ignored_columns
    ] == expected.column_names
    assert_same_rows(
        collect_tuples(df, expected.column_names), collect_tuples(expected)
    )


def mask_checksums(audit_df: DataFrame) -> DataFrame:
    """Null out the checksum metric in audit rows, since other engines cannot reproduce it."""
    masked_metric = F.when(
        F.col("check_name") != "checksum_match", F.col("metric_value")
    )
    return audit_df.withColumn("metric_value", masked_metric)


def _to_utc(value: object) -> object:
    return (
        value.astimezone(timezone.utc)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> list[tuple]:
    exact = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    rounded = [(True, f"{value:.6e}") for value in row if isinstance(value, float)]
    return [tuple(value is None for value in row), *exact, *rounded]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
