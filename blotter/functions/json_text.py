"""Parse JSON objects into strings without schema inference, preserving numeric literals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_PATTERN = r'"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Resumes at the end of the previous match and skips strings and punctuation to the next number.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^"\d-])*+)({_NUMBER_PATTERN})(?=\s*+[,}}\]])'
)
# Resumes the same way and skips field names to the next string value.
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}(?=\s*+:)|[^"])*+){_STRING_PATTERN}'
)
# Two noncharacters, which Unicode reserves for a program's internal use.
_SENTINEL = "\ufdd0\ufdef"
# If the input contains the first one, literally or JSON-escaped, a third is appended to escape it.
_SENTINEL_COLLISION_PATTERN = rf"{_SENTINEL[0]}|(?<!\\)(?:\\\\)*+\\u(?i:fdd0)"
_ESCAPED_SENTINEL = "\ufdd0\ufdd1"


def parse_object_members(line: Column) -> Column:
    """Return a line's JSON members in reverse order, or null unless it is exactly one object.

    Access them with `get_member_names` and `get_member_text`. Spark's parser would convert 1.50 or
    1e3 to a double, so numbers are wrapped in sentinel-delimited strings to preserve them verbatim.
    """
    may_contain_sentinel = line.contains(_SENTINEL[0]) | line.contains("\\u")
    escaped = F.regexp_replace(
        line, _SENTINEL_COLLISION_PATTERN, f"$0{_ESCAPED_SENTINEL[1]}"
    )
    line = F.when(may_contain_sentinel, escaped).otherwise(line)
    return F.reverse(
        _parse_single_object(
            F.regexp_replace(
                line, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2{_SENTINEL}"'
            )
        )
    )


def get_member_names(members: Column) -> Column:
    """Return the field names from `parse_object_members`, including fields set to JSON null."""
    return members["key"]


def get_member_text(members: Column, name: Column | str) -> Column:
    """Return a field's last value, or null if absent. Strings are unescaped; others stay JSON."""
    value = F.get(
        members, (F.array_position(get_member_names(members), name) - 1).cast("int")
    )["value"]
    for marker in (f'"{_SENTINEL}', f'{_SENTINEL}"', _SENTINEL):
        value = F.replace(value, F.lit(marker))
    return _unescape_sentinel(value)


def get_unknown_members(members: Column, known_fields: Sequence[str]) -> Column:
    """Return a map from each field not in `known_fields` to its `get_member_text` value."""

    def to_map_entry(name: Column) -> Column:
        return F.struct(_unescape_sentinel(name), get_member_text(members, name))

    unknown_fields = F.array_except(
        get_member_names(members), F.lit(list(known_fields))
    )
    return F.map_from_entries(F.transform(unknown_fields, to_map_entry))


def member_types(line: Column) -> Column:
    """Return distinct (field_name, json_type) pairs, or null unless the line is one JSON object."""
    return F.array_distinct(_ordered_member_types(line))


def last_member_types(line: Column) -> Column:
    """Like `member_types`, but use only the last value of a duplicate key."""

    def keep_last_occurrence(types: Column) -> Column:
        reversed_names = F.reverse(types["field_name"])
        return F.filter(
            types,
            lambda t, i: F.array_position(reversed_names, t["field_name"])
            == F.size(types) - i,
        )

    return F.transform(F.array(_ordered_member_types(line)), keep_last_occurrence)[0]


def _unescape_sentinel(text: Column) -> Column:
    return F.replace(text, F.lit(_ESCAPED_SENTINEL), F.lit(_SENTINEL[0]))


def _ordered_member_types(line: Column) -> Column:
    # Blank out string values so each value's type can be inferred from its first character.
    members = _parse_single_object(
        F.regexp_replace(line, _NEXT_STRING_VALUE_PATTERN, '$1""')
    )

    def infer_member_type(member: Column) -> Column:
        value = member["value"]
        json_type = (
            F.when(value.isNull(), "null")
            .when(value == "", "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        return F.struct(member["key"].alias("field_name"), json_type.alias("json_type"))

    return F.transform(members, infer_member_type)


def _parse_single_object(line: Column) -> Column:
    """Parse a line into (key, value) strings; return null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. Wrapping the line in an array
    whose second element must be the sentinel object forces it to parse the whole line.
    """
    wrapped = F.concat(F.lit("["), line, F.lit(f',{{"{_SENTINEL}":""}}]'))
    parsed = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def get_entries_if_valid(items: Column) -> Column:
        return F.when(
            F.get(items, 1)[_SENTINEL].isNotNull(), F.map_entries(F.get(items, 0))
        )

    # Bind `parsed` to a lambda variable; referencing it twice would parse the JSON twice.
    return F.transform(F.array(parsed), get_entries_if_valid)[0]
