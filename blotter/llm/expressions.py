"""Row-level text and array helpers built from native Spark expressions."""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to `count` (exclusive)."""
    empty_array = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(empty_array)


def extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract the given capture group from all leftmost non-overlapping matches."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def occurrences(text: Column | str, pattern: str) -> Column:
    """Count the leftmost non-overlapping matches of `pattern`."""
    return F.regexp_count(text, F.lit(pattern))


def non_blank_lines(text: Column | str) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the inclusive prefix scan of an integer array, by default a cumulative sum.

    `combine` must be associative with identity 0. Appending to an array copies it, so a naive scan
    would be quadratic. Instead, the array is scanned in blocks, each starting from an initial value
    taken from a scan of the block totals.
    """

    def scan(elements: Column, initial: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), value))

        return F.aggregate(elements, F.array(initial).cast("array<int>"), accumulate)

    def split_into_blocks(elements: Column) -> Column:
        def get_block(block_index: Column) -> Column:
            offset = block_index * _SCAN_BLOCK_SIZE
            size = F.least(F.size(elements) - offset, F.lit(_SCAN_BLOCK_SIZE))
            return F.transform(indices(size), lambda i: elements[offset + i])

        return F.transform(
            indices(F.ceil(F.size(elements) / _SCAN_BLOCK_SIZE).cast("int")), get_block
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda b: F.aggregate(b, F.lit(0), lambda acc, x: combine(acc, x))
        )
        initial_values = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                initial_values,
                lambda b, init: F.slice(scan(b, init), 2, F.size(b)),
            )
        )

    return let(let(values, split_into_blocks), scan_blocks)


def covered_length(starts: Column, width: Column) -> Column:
    """Count the positions covered by at least one window. `starts` must be in ascending order."""

    def sum_coverage(offsets: Column) -> Column:
        increments = F.transform(
            offsets, lambda start, i: F.least(F.get(offsets, i + 1) - start, width)
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return let(starts, sum_coverage)


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
