"""Tests for timestamp, number and JSON parsing, and for exact decimal arithmetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from blotter.functions import decimals, times
from blotter.functions.json_text import member_types
from blotter.functions.times import utc
from blotter.layers.raw import parse_lines, promote
from blotter.operators.schema import conform_to_schema
from tests.builders import frame
from tests.comparing import collect_dicts, collect_tuples, values


def parse_texts(spark, parser, texts) -> dict:
    df = frame(spark, "text string", [(text,) for text in texts])
    return dict(collect_tuples(df.select("text", parser(F.col("text")).alias("read"))))


def parse(spark, payloads, fields=("a", "b")) -> list[dict]:
    return collect_dicts(
        parse_lines(frame(spark, "payload string", [(p,) for p in payloads]), fields)
    )


def test_timestamps_parse_as_utc_regardless_of_session_time_zone(strained):
    expected = {
        "2026-03-04T05:06:07Z": utc(2026, 3, 4, 5, 6, 7),
        "2026-03-04T05:06:07.250Z": utc(2026, 3, 4, 5, 6, 7, 250_000),
        "2026-03-04 05:06:07Z": utc(2026, 3, 4, 5, 6, 7),
        "2026-03-04T05:06:07+09:00": utc(2026, 3, 3, 20, 6, 7),
        "2026-03-04T05:06:07-03:30": utc(2026, 3, 4, 8, 36, 7),
        "2026-03-04 05:06:07": utc(2026, 3, 4, 5, 6, 7),
        "2026-03-04T05:06": utc(2026, 3, 4, 5, 6),
        "2026-03-04": utc(2026, 3, 4),
        "1969-12-31T23:59:59.5Z": utc(1969, 12, 31, 23, 59, 59, 500_000),
    }
    assert parse_texts(strained, times.parse_instant, expected) == expected


def test_invalid_or_partial_dates_and_timestamps_parse_as_null(spark):
    invalid_dates = [
        "2026-02-29",
        "04-03-2026",
        "04/03/2026",
        "2026",
        "10:30",
        "now",
        "",
        None,
    ]
    invalid_timestamps = [*invalid_dates, "2026-03-04T24:00:00Z", "2026-03-04T10:61:00"]
    assert parse_texts(spark, times.parse_date, invalid_dates) == dict.fromkeys(
        invalid_dates
    )
    assert parse_texts(spark, times.parse_instant, invalid_timestamps) == dict.fromkeys(
        invalid_timestamps
    )


def test_date_and_ntz_conversions_use_utc(strained):
    timestamps = [utc(2026, 3, 4, 23, 59, 59), utc(1969, 12, 31, 23, 59, 59, 999_999)]
    timestamp_col = F.col("instant")
    ntz_col = times.to_utc_ntz(timestamp_col)
    result_df = frame(strained, "instant timestamp", zip(timestamps)).select(
        times.utc_date(timestamp_col), ntz_col, times.from_utc_ntz(ntz_col)
    )
    assert collect_tuples(result_df) == [
        (ts.date(), ts.replace(tzinfo=None), ts) for ts in timestamps
    ]


def test_weekdays_between_matches_numpy_busday_count(spark):
    days = [date(1969, 12, 22) + timedelta(days=n) for n in range(21)]
    date_ranges = [(start, end) for start in days for end in days if start <= end]
    counts_df = frame(spark, "start date, end date", date_ranges).select(
        times.weekdays_between(F.col("start"), F.col("end")).alias("days")
    )
    one_day = timedelta(days=1)
    assert values(counts_df, "days") == [
        np.busday_count(a + one_day, b + one_day) for a, b in date_ranges
    ]


def test_parse_integer_truncates_fractional_part(spark):
    expected = {
        "10": 10,
        "10.9": 10,
        "-10.9": -10,
        "1e3": 1000,
        "0.99999999999999999999999": 0,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "0.99999999999999999999e0": 0,
        "1e00002": 100,
        " +.0125E+3 ": 12,
        "-0.000e99999": 0,
        "1e-99999999": 0,
        "1e99999999999999999999": None,
        "1" + "0" * 500 + "e-499": 10,
        "n/a": None,
        "": None,
    }
    actual = parse_texts(
        spark, lambda text: decimals.parse_integer(text, LongType()), expected
    )
    assert actual == expected


def test_parse_decimal_rounds_half_away_from_zero(spark):
    expected = {
        "1.00005": Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"),
        "1.000049999": Decimal("1.0000"),
        "2.5E2": Decimal(250),
        "1e18": None,
        "1e-10000": Decimal(0),
        "-5e-00005": Decimal("-0.0001"),
        "4.99999999999999999999999999999999999999999e-5": Decimal(0),
        "0." + "0" * 60 + "125e62": Decimal("12.5"),
        "NaN": None,
        "1,5": None,
    }
    actual = parse_texts(
        spark, lambda text: decimals.parse_decimal(text, decimals.PRICE_TYPE), expected
    )
    assert actual == expected


def test_ratio_avoids_double_rounding(spark):
    pairs = [(Decimal("0.0001"), 2), (Decimal("49.9999"), 10**6), (Decimal(10**13), 3)]
    df = frame(spark, "total decimal(38,4), n bigint", [*pairs, (Decimal(1), 0)])
    ratios_df = df.select(
        decimals.ratio_half_up(F.col("total"), F.col("n"), 4).alias("ratio")
    )
    expected = [
        (total / n).quantize(Decimal("0.0001"), ROUND_HALF_UP) for total, n in pairs
    ]
    assert values(ratios_df, "ratio") == [*expected, None]


def test_conform_to_schema_ignores_case_and_nulls_failed_casts(strained):
    df = frame(
        strained,
        "Extra string, AT timestamp, Amount decimal(38,2)",
        [("x", utc(2026, 1, 1), Decimal("9.99")), ("y", None, Decimal(10**30))],
    )
    conformed_df = conform_to_schema(
        df, StructType.fromDDL("amount decimal(5,2), absent date, at timestamp_ntz")
    )
    assert collect_dicts(conformed_df) == [
        {"amount": Decimal("9.99"), "absent": None, "at": datetime(2026, 1, 1)},
        {"amount": None, "absent": None, "at": None},
    ]


def test_json_values_preserve_original_text(spark):
    expected = {
        '{"a": 1.50, "b": 1E+3}': ("1.50", "1E+3"),
        '{"b":-0.0,"a":123456789012345678901234567890}': (
            "123456789012345678901234567890",
            "-0.0",
        ),
        '{"a": 1, "a": 2, "b": 3, "b": null}': ("2", None),
        '{"A": 1, "b": true}': (None, "true"),
        r'{"a": "x\": 1.0, ü\n", "b": ""}': ('x": 1.0, ü\n', ""),
        '  {"a": {"n":[1.10,"2"]}}  ': ('{"n":[1.10,"2"]}', None),
        "{}": (None, None),
    }
    rows = parse(spark, expected)
    assert [(row["a"], row["b"]) for row in rows] == list(expected.values())
    assert not any(row["corrupt_record"] for row in rows)


def test_preserves_unicode_noncharacters_in_keys_and_values(spark):
    record = {
        "a": "x\ufdd0\ufdefy\ufdd0\ufdd1",
        "b": "\\ufdd0",
        "\ufdd0\ufdef": "\ufdd0",
    }
    for row in parse(
        spark, [json.dumps(record), json.dumps(record, ensure_ascii=False)]
    ):
        assert {"a": row["a"], "b": row["b"], **dict(row["extra_fields"])} == record


def test_lines_other_than_single_json_object_are_marked_corrupt(spark):
    # Synthetic lines, deliberately malformed for this test.
    truncated = ['{"a": 1', '{"a": "x', '{"a": 1,}']
    trailing_content = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
    ]
    non_objects = ['[{"a": 1}]', "[]", "null", "7", '"a"', "text"]
    nonstandard = [
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1.}',
        "{1: 2}",
    ]
    corrupt_lines = [*truncated, *trailing_content, *non_objects, *nonstandard]
    rows = parse(spark, ["", " \t", *corrupt_lines])
    assert [row["corrupt_record"] for row in rows] == corrupt_lines
    assert {(row["a"], row["b"]) for row in rows} == {(None, None)}


def test_unknown_fields_can_be_promoted_to_typed_columns(spark):
    payloads = ['{"tags": ["a", 1], "tier": 2.0}', '{"tags": 5, "tier": "gold"}', "{}"]
    parsed_df = parse_lines(frame(spark, "payload string", zip(payloads)), ["a"])
    promoted_df = promote(parsed_df, "tags array<string>, tier int")
    assert collect_tuples(promoted_df, ["tags", "tier"]) == [
        (["a", "1"], 2),
        (None, None),
        (None, None),
    ]


def test_parses_very_long_lines_without_truncation(spark):
    note = 'line\n"7" \\ ' * 20_000
    numbers = list(range(20_000))
    (row,) = parse(spark, [json.dumps({"note": note, "numbers": numbers, "a": 0.25})])
    extra_fields = dict(row["extra_fields"])
    assert (row["a"], extra_fields["note"], json.loads(extra_fields["numbers"])) == (
        "0.25",
        note,
        numbers,
    )


_TEXT_STRATEGY = st.text(st.sampled_from('ab1-.e"\\{}[]:, \n\tü株😀'), max_size=6)
_JSON_VALUE_STRATEGY = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | _TEXT_STRATEGY,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(_TEXT_STRATEGY, inner, max_size=3),
    max_leaves=4,
)
_JSON_TYPES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(_TEXT_STRATEGY, _JSON_VALUE_STRATEGY, max_size=4),
        min_size=8,
        max_size=8,
    )
)
def test_arbitrary_json_objects_round_trip(spark, records):
    payloads = [json.dumps(record) for record in records]
    types_by_payload = parse_texts(spark, member_types, payloads)
    for record, payload, row in zip(
        records, payloads, parse(spark, payloads, fields=["unsent"])
    ):
        parsed = {
            name: (
                text
                if text is None or isinstance(record[name], str)
                else json.loads(text)
            )
            for name, text in row["extra_fields"]
        }
        assert parsed == record
        assert {
            member["field_name"]: member["json_type"]
            for member in types_by_payload[payload]
        } == {
            name: _JSON_TYPES.get(type(value), "number")
            for name, value in record.items()
        }
