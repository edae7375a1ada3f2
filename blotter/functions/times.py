"""Parse and bucket timestamps in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_HOUR_MINUTE_PATTERN = r"[T ]\d\d?:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
# Maps each accepted format to a replacement that fills in any missing time, seconds or zone.
_TIMESTAMP_REWRITES = {
    f"({_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN} ?{_ZONE_PATTERN})": "$1",
    f"({_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN})": "$1Z",
    f"({_DATE_PATTERN}{_HOUR_MINUTE_PATTERN})": "$1:00Z",
    f"({_DATE_PATTERN})": "$1T00:00:00Z",
    f"({_DATE_PATTERN})({_ZONE_PATTERN})": "$1T00:00:00$2",
}
_FRIDAY = 4
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc(year: int, month: int, day: int, *time_parts: int) -> datetime:
    """Build a UTC datetime; `time_parts` are the optional hour, minute, second and microsecond."""
    return datetime(year, month, day, *time_parts, tzinfo=timezone.utc)


def now() -> datetime:
    """Return the current UTC time. Call once per job so all its tables share one timestamp."""
    return datetime.now(timezone.utc)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC and midnight; return null if invalid.

    The format is validated first because a plain cast also accepts year-only or time-only input.
    """
    # Fast path: nearly all values are full timestamps ending in Z, detectable without a regex.
    is_canonical = text.endswith("Z") & (text.substr(11, 1) == "T") & (text >= "0001")
    normalized = F.when(is_canonical, text)
    for format_pattern, replacement in _TIMESTAMP_REWRITES.items():
        pattern = rf"^\s*{format_pattern}\s*\z"
        normalized = normalized.when(
            text.rlike(pattern), F.regexp_replace(text, pattern, replacement)
        )
    return normalized.try_cast("timestamp")


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date; return null for invalid dates or malformed input."""
    return F.when(text.rlike(f"^ *{_DATE_PATTERN}"), text).try_cast("date")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def is_weekend(day: Column) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return F.weekday(day) > _FRIDAY


def weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays (Monday to Friday) from `start` (exclusive) to `end` (inclusive)."""
    weeks = (
        F.datediff(F.date_sub(end, F.weekday(end)), F.date_sub(start, F.weekday(start)))
        / 7
    )
    start_weekday, end_weekday = (
        F.least(F.weekday(day), F.lit(_FRIDAY)) for day in (start, end)
    )
    return weeks.cast("int") * 5 + end_weekday - start_weekday


def floor_timestamp(timestamp: Column, seconds: int) -> Column:
    """Round `timestamp` down to a multiple of `seconds` since the Unix epoch."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / seconds) * seconds)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, for comparison with `micros_between`."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from `start` to `end` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_NTZ_EPOCH))


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a timestamp, interpreting it as UTC."""
    return F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), timestamp_ntz)
    )
