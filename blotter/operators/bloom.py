"""A split-block Bloom filter stored as a table, so it can scale beyond one machine's memory.

Each key hashes to one block of eight 64-bit words and sets one bit in each word. The filter is
built with an aggregation by block and probed with a join on the block index.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

# 14 bits per key gives a false positive rate of about 0.2%.
BITS_PER_KEY = 14
# Maximum size of a broadcast filter: a 128 MB bitset, enough for 76 million keys.
MAX_BROADCAST_BLOCKS = 2**21

_WORDS = [f"word_{index}" for index in range(8)]
_BITS_PER_BLOCK = 64 * len(_WORDS)


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter from the non-null values of `key`."""
    keys = df.select(key).dropna()
    num_blocks = _blocks_needed(keys)
    return _build_blocks(keys, num_blocks).withColumn(
        "blocks", F.lit(num_blocks).cast("bigint")
    )


def probe_filter(
    df: DataFrame, bloom_filter: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add `output_col`: true for every key in the filter, and false for nearly all others."""
    size_row = bloom_filter.select("blocks").first()
    joined = df.join(
        bloom_filter, _might_contain([key], size_row.blocks if size_row else 1), "left"
    )
    return joined.select(*df.columns, F.isnotnull("block").alias(output_col))


class BloomSplitter:
    """Split rows by whether they might match `join_keys`, without shuffling them.

    The filter size is capped, so the false positive rate rises once the keys exceed its capacity.
    `join_keys` is scanned more than once, so pass a materialized table or a projection of one.
    """

    def __init__(self, join_keys: DataFrame) -> None:
        required_blocks = _blocks_needed(join_keys)
        num_blocks = min(required_blocks, MAX_BROADCAST_BLOCKS)
        if num_blocks < required_blocks:
            logger.warning(
                "the screen holds %.1f times the keys it has room for",
                required_blocks / num_blocks,
            )
        self._filter = F.broadcast(
            _build_blocks(join_keys, num_blocks).alias("_filter")
        )
        # Equal values produce the same hash only if they have the same type.
        key_cols = [
            F.col(field.name).try_cast(field.dataType) for field in join_keys.schema
        ]
        self._is_hit = _might_contain(key_cols, num_blocks, "_filter.")

    def likely(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return df.join(self._filter, self._is_hit, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the complement of `likely`: rows that definitely have no matching key."""
        return df.join(self._filter, self._is_hit, "left_anti")


def bloom_prefilter(df: DataFrame, join_keys: DataFrame) -> DataFrame:
    """Keep all rows that match `join_keys`, plus a few false positives, without shuffling `df`.

    Use before an exact join of a large table with a key set too big to broadcast. See
    `BloomSplitter`.
    """
    return BloomSplitter(join_keys).likely(df)


def _blocks_needed(keys: DataFrame) -> int:
    distinct_count = keys.agg(
        F.approx_count_distinct(F.xxhash64(*keys.columns))
    ).first()[0]
    return distinct_count * BITS_PER_KEY // _BITS_PER_BLOCK + 1


def _build_blocks(keys: DataFrame, num_blocks: int) -> DataFrame:
    words = (
        F.bit_or(mask).alias(word) for word, mask in _bit_masks(keys.columns).items()
    )
    return keys.groupBy(_block_index(keys.columns, num_blocks).alias("block")).agg(
        *words
    )


def _might_contain(
    key: Sequence[Column | str], num_blocks: int, col_prefix: str = ""
) -> Column:
    bit_checks = (
        F.col(col_prefix + word).bitwiseAND(mask) != 0
        for word, mask in _bit_masks(key).items()
    )
    return reduce(
        operator.and_,
        bit_checks,
        _block_index(key, num_blocks) == F.col(f"{col_prefix}block"),
    )


def _block_index(key: Sequence[Column | str], num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(num_blocks))


def _bit_masks(key: Sequence[Column | str]) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, selected by six bits of a second hash."""
    second_hash = F.xxhash64(*key, F.lit("bits"))
    one = F.lit(1).cast("bigint")
    return {
        word: F.call_function(
            "shiftleft",
            one,
            F.shiftright(second_hash, 6 * index).bitwiseAND(63).cast("int"),
        )
        for index, word in enumerate(_WORDS)
    }
