"""Detect benchmark contamination in training documents, allowing for word substitutions.

Words are lowercased alphanumeric runs, so matching ignores case, punctuation and whitespace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.corpus import row_join_key
from blotter.llm.strings import (
    GOLDEN_GAMMA,
    hash_strings,
    mix64,
    to_list_array,
    split_words,
)
from blotter.llm.tasks import map_batches, map_texts
from blotter.operators.joins import lookup, salted_lookup
from blotter.operators.ranking import first_per_key
from blotter.sources.scratch import materialize

_SEEDS_SCHEMA = "words array<string>, seeds array<struct<seed: long, before: long, places: array<int>>>"
_BYTES_PER_SEED = 96
# Number of word pairs compared per vectorized chunk.
_CHUNK_WORDS = 1 << 18
_BLOOM_NUM_HASHES = 4
_BLOOM_BITS_PER_SEED = 128
_MAX_FILTER_BITS = 1 << 29


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the spaced seed masks guaranteed to detect every overlap.

    A document overlaps a benchmark item if it contains `window` consecutive words of the item with
    at most `substitutions` of them replaced. Shorter items must match exactly and in full. Items
    with fewer than `min_words` words are too short to indicate contamination and never match. A
    mask hashes the words at its 1 positions and ignores those at its 0 positions.
    """

    masks: tuple[str, ...] = (
        "111111",
        "11110011",
        "101010111",
        "1101001011",
        "110010001011",
    )
    window: int = 13
    substitutions: int = 3
    min_words: int = 8

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"no mask finds an overlap with words {replaced} replaced"
                )
        if min(map(len, self.masks)) > self.min_words:
            raise ValueError("no mask fits the shortest items")

    def of(
        self,
        words: pa.ListArray,
        seed_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> pa.ListArray:
        """Compute each text's seeds for every mask. `seed_filter` returns the seed indices to keep.

        Each entry lists the word positions (`places`) that share a `seed` and a preceding seed
        (`before`). That is the same mask's seed one word earlier, or null at the first word.
        """
        hashes = hash_strings(words.values)
        text_offsets = words.offsets.to_numpy()
        keys, seed_tables = ["text", "seed", "before"], []
        for mask_index, mask in enumerate(self.masks):
            seeds = np.full(max(len(hashes) - len(mask) + 1, 0), mask_index, np.uint64)
            for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
                seeds *= GOLDEN_GAMMA
                seeds += hashes[offset : offset + len(seeds)]
            seeds = mix64(seeds)
            starts = seed_filter(seeds) if seed_filter else np.arange(len(seeds))
            starts = starts[
                starts + len(mask)
                <= text_offsets[np.searchsorted(text_offsets, starts, "right")]
            ]
            text_indices = np.searchsorted(text_offsets, starts, "right") - 1
            signed_seeds = seeds.view(np.int64)
            positions = (starts - text_offsets[text_indices]).astype(np.int32)
            prev_seeds = pa.array(signed_seeds[starts - 1], mask=positions == 0)
            seed_tables.append(
                pa.table(
                    [text_indices, signed_seeds[starts], prev_seeds, positions],
                    [*keys, "place"],
                )
            )
        groups = pa.concat_tables(seed_tables).group_by(keys, use_threads=False)
        entries = groups.aggregate([("place", "list")]).sort_by("text")
        fields = [
            entries[name].combine_chunks() for name in ("seed", "before", "place_list")
        ]
        entry_offsets = np.searchsorted(
            entries["text"].to_numpy(), np.arange(len(text_offsets))
        )
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["seed", "before", "places"]),
            entry_offsets,
        )

    def overlap(self, passage: np.ndarray, item: np.ndarray, shifts: np.ndarray) -> int:
        """Return the maximum number of item words covered by matching windows at any one shift.

        Words must be encoded as non-negative integers.
        """
        width = min(len(item), self.window)
        max_mismatches = self.substitutions if width == self.window else 0
        padding = np.full(len(item), -1, passage.dtype)
        alignments = sliding_window_view(
            np.concatenate([padding, passage, padding]), len(item)
        )
        max_overlap = 0
        chunk_size = max(_CHUNK_WORDS // len(item), 1)
        for chunk_start in range(0, len(shifts), chunk_size):
            aligned_words = alignments[
                shifts[chunk_start : chunk_start + chunk_size] + len(item)
            ]
            # A single position outside the passage disqualifies the window.
            mismatches = np.where(
                aligned_words < 0, max_mismatches + 1, aligned_words != item
            )
            is_match = np.pad(
                _rolling_sums(mismatches, width) <= max_mismatches, [(0,), (width - 1,)]
            )
            max_overlap = max(
                max_overlap,
                np.count_nonzero(_rolling_sums(is_match, width), axis=1).max(),
            )
        return max_overlap


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    max_broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, `item_ids` and `overlap_words` for each document.

    `benchmark` needs `item_id` and `text`. `overlap_words` is the size of the largest overlap. The
    corpus is scanned once and prefiltered so that only documents with a benchmark seed reach the
    join. The benchmark is broadcast if it fits in `max_broadcast_bytes`; otherwise a salted shuffle
    join is used. Only the first of consecutive seed hits is expanded, which avoids a cross product
    of positions for repetitive text.

    Null or empty text on either side never matches. Items with identical words are deduplicated,
    keeping the smallest id. Duplicate documents and those with null ids each get an output row. An
    empty benchmark marks every document clean, and empty input produces empty output.
    """
    prefiltered, overlaps = _find_overlaps(docs, benchmark, seeds, max_broadcast_bytes)
    overlaps_by_doc = overlaps.groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("overlap_words").alias("overlap_words"),
    )
    item_ids = F.coalesce("item_ids", F.array())
    return lookup(prefiltered.select("row"), overlaps_by_doc, ["row"]).select(
        "row.doc_id",
        F.isnotnull("overlap_words").alias("contaminated"),
        F.size(item_ids).alias("n_items"),
        item_ids.alias("item_ids"),
        F.coalesce("overlap_words", F.lit(0)).alias("overlap_words"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    max_broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Drop the rows that `build_contamination_report` would flag, leaving the rest unchanged."""
    _, overlaps = _find_overlaps(docs, benchmark, seeds, max_broadcast_bytes)
    contaminated_keys = materialize(overlaps.select("row").distinct())
    return docs.join(
        contaminated_keys, row_join_key(docs) == contaminated_keys["row"], "left_anti"
    )


class _SeedBloomFilter:
    """A Bloom filter capped at 64 MB. Saturation adds false positives but never false negatives."""

    def __init__(self, seeds: DataFrame, count: int) -> None:
        n_bits = min(
            1 << max(count * _BLOOM_BITS_PER_SEED, 63).bit_length(), _MAX_FILTER_BITS
        )
        self._last = n_bits - 1
        base_hash = F.col("seed").bitwiseAND(self._last)
        stride = F.shiftrightunsigned("seed", 32)
        probes = [
            (base_hash + probe * stride).bitwiseAND(self._last)
            for probe in range(_BLOOM_NUM_HASHES)
        ]
        nonzero_words = (
            seeds.select(F.explode(F.array(*probes)).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
            .toArrow()
        )
        bitset = np.zeros(n_bits // 64, "<i8")
        bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._bytes = bitset.view(np.uint8)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the filter."""
        candidates = np.flatnonzero(self._has(seeds))
        for probe in range(1, _BLOOM_NUM_HASHES):
            candidates = candidates[
                self._has(seeds[candidates] + probe * (seeds[candidates] >> 32))
            ]
        return candidates

    def _has(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = (hashes & self._last).view(np.int64)
        return (
            self._bytes[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7) & 1
        ).view(bool)


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, max_broadcast_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return all documents keyed by `row`, and their overlaps (`row`, `item_id`, `overlap_words`)."""
    items = _extract_benchmark_seeds(benchmark, seeds)
    item_seeds = items.select(
        "item", F.inline("seeds").alias("seed", "item_before", "item_places")
    )
    n_words, word_bytes = items.agg(
        F.sum(F.size("words")), F.sum(F.octet_length(F.array_join("words", "")))
    ).first()
    n_seeds = len(seeds.masks) * (n_words or 0)
    can_broadcast = _BYTES_PER_SEED * n_seeds + (word_bytes or 0) <= max_broadcast_bytes

    def join_benchmark(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        if can_broadcast:
            return df.join(F.broadcast(lookup_df), join_key)
        return salted_lookup(df, lookup_df, [join_key], "row", "inner")

    prefiltered = _prefilter_docs(docs, seeds, _SeedBloomFilter(item_seeds, n_seeds))
    alignments = (
        join_benchmark(prefiltered.select("row", F.inline("seeds")), item_seeds, "seed")
        # Skip hits whose preceding seeds also match: the earlier hit yields the same shift.
        .where(F.coalesce(F.col("before") != F.col("item_before"), F.lit(True)))
        .select("row", "item", F.explode("places").alias("place"), "item_places")
        .select("row", "item", "place", F.explode("item_places").alias("item_place"))
        .groupBy("row", "item")
        .agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts"))
    )
    item_words = items.select("item", "item_id", F.col("words").alias("item_words"))
    candidate_docs = (
        prefiltered.where(F.isnotnull("words"))
        .select("row", "words")
        .dropDuplicates(["row"])
    )
    pairs = join_benchmark(alignments, item_words, "item").join(candidate_docs, "row")
    return prefiltered, _verify_candidates(pairs, seeds).where(
        F.col("overlap_words") > 0
    )


def _verify_candidates(pairs: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Compute `overlap_words` for each document/item pair by comparing words at its `shifts`."""
    start = F.greatest(F.array_min("shifts"), F.lit(0))
    length = F.array_max("shifts") + F.size("item_words") - start
    passages = pairs.withColumns(
        {"start": start, "words": F.slice("words", start + 1, length)}
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_cols = [batch["words"], batch["item_words"]]
            word_ids = (
                pa.concat_arrays([col.flatten() for col in word_cols])
                .dictionary_encode()
                .indices
            )
            end_offsets = np.cumsum(
                [col.value_lengths().to_numpy() for col in word_cols]
            )
            sequences = np.split(word_ids.to_numpy(), end_offsets)
            overlap_sizes = [
                seeds.overlap(
                    passage, item, shifts.values.to_numpy() - passage_start.as_py()
                )
                for passage, item, shifts, passage_start in zip(
                    sequences, sequences[len(batch) :], batch["shifts"], batch["start"]
                )
            ]
            keys = batch.select(["row", "item_id"])
            yield keys.append_column(
                "overlap_words", pa.array(overlap_sizes, pa.int32())
            )

    schema = pairs.select("row", "item_id").schema.add("overlap_words", "integer")
    return map_batches(passages, verify, schema)


def _rolling_sums(rows: np.ndarray, width: int) -> np.ndarray:
    """Sum each sliding window of `width` elements along each row."""
    prefix_sums = np.zeros((len(rows), rows.shape[1] + 1), np.int32)
    np.cumsum(rows, axis=1, out=prefix_sums[:, 1:])
    return prefix_sums[:, width:] - prefix_sums[:, :-width]


def _extract_benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    def extract_seeds(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        return [words, seeds.of(words)]

    items = map_texts(benchmark.select("item_id", "text"), extract_seeds, _SEEDS_SCHEMA)
    eligible_items = items.where(F.size("words") >= seeds.min_words)
    keyed_items = eligible_items.withColumn(
        "item", F.unhex(F.md5(F.array_join("words", " ")))
    )
    return materialize(
        first_per_key(keyed_items, ["item"], [F.asc_nulls_last("item_id")])
    )


def _prefilter_docs(
    docs: DataFrame, seeds: SpacedSeeds, bloom_filter: _SeedBloomFilter
) -> DataFrame:
    """Return each document's seeds that pass the Bloom filter, and its words if any seed passes."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def prefilter_batch(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        candidate_seeds = seeds.of(words, broadcast_filter.value.passing)
        candidate_indices = pc.if_else(
            pc.greater(candidate_seeds.value_lengths(), 0), np.arange(len(texts)), None
        )
        return [words.take(candidate_indices), candidate_seeds]

    return materialize(
        map_texts(
            docs.select(row_join_key(docs).alias("row"), "text"),
            prefilter_batch,
            _SEEDS_SCHEMA,
        )
    )
