"""Near-duplicate detection with SimHash, using an exact tiled comparison of fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from blotter.llm.corpus import row_join_key
from blotter.llm.tasks import map_batches, map_texts
from blotter.operators.components import connected_components
from blotter.operators.joins import lookup, salted_lookup
from blotter.operators.ranking import first_per_key
from blotter.session import shuffle_partitions
from blotter.sources.scratch import materialize

_SEED = 42
_BITS = 64
# Number of 64-bit words to compare or bit-count per chunk, small enough to fit in the CPU cache.
_CHUNK_WORDS = 1 << 16
_MAX_SHARED_BLOCKS = 4


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: `shingle_words` per shingle and a maximum Hamming distance of `radius`.

    `tile_rows` (tile size) and `lane_rows` (LSH bucket size) only affect performance, never the
    result; see `find_similar_pairs`.
    """

    shingle_words: int = 4
    radius: int = 4
    tile_rows: int = 1 << 13
    lane_rows: int = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash, the bitwise majority of its XXH64 shingle hashes, as a signed int.

    Ties leave a bit unset, and only ASCII letters are lowercased. A text shorter than one shingle
    is treated as a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _CHUNK_WORDS):
        bits = np.unpackbits(hashes[start : start + _CHUNK_WORDS].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Null and empty texts have fingerprint 0 and are matched like any other text. Duplicate rows are
    preserved. `component_id` is null only if every id in the connected component is null. Empty
    input produces empty output.
    """
    fingerprints, groups = _compute_components(docs, config)
    labelled = salted_lookup(fingerprints, groups, ["fingerprint"], "row", "inner")
    return labelled.select(
        "row.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep the row with the smallest id, unchanged, in each `find_near_duplicate_groups` component.

    Null ids sort last, and ties on id are broken by row content. Texts are shuffled once, and
    duplicate rows are removed within each input partition before that shuffle.
    """
    _, groups = _compute_components(docs, config)
    canonical_keys = groups.select(F.col("first").alias("row")).distinct()
    keyed = docs.select(row_join_key(docs).alias("row"), F.struct("*").alias("doc"))
    deduplicated = first_per_key(
        keyed, ["row"], [F.to_json(F.col("doc").dropFields("text"))]
    )
    return deduplicated.join(canonical_keys, "row").select("doc.*")


def find_similar_pairs(
    fingerprints: DataFrame, count: int, config: SimHash
) -> DataFrame:
    """Return edges (`one`, `other`) that connect distinct fingerprints within the Hamming radius.

    Fingerprints with the same popcount are split into tiles of about `tile_rows`. Two tiles are
    compared exhaustively, but only if their popcounts differ by at most the radius. Each tile pair
    emits a spanning forest, which preserves the connected components exactly while producing one
    edge per near-duplicate instead of one per pair.

    Exhaustive comparison is quadratic, so when `count` exceeds `lane_rows`, fingerprints are first
    bucketed with `build_lsh_masks` and tiles are only compared within a bucket (the `lane` column).
    """
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in build_lsh_masks(count, config))
    )
    bucketed = fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).select(
        "fingerprint",
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "lane"
        ),
        F.bit_count("fingerprint").alias("ones"),
    )
    keys = ["lane", "ones"]
    tile_counts = bucketed.groupBy(*keys).agg(
        F.ceil(F.count("*") / config.tile_rows).alias("tiles")
    )
    tiles = materialize(
        salted_lookup(bucketed, tile_counts, keys, "fingerprint", "inner")
        .groupBy(*keys, F.pmod(F.hash("fingerprint"), F.col("tiles")).alias("tile"))
        .agg(F.collect_list("fingerprint").alias("values"))
    )
    candidate_popcount = F.explode(
        F.sequence(F.col("ones"), F.col("ones") + config.radius)
    )
    left_tiles = tiles.select(
        "lane",
        candidate_popcount.alias("ones"),
        F.struct("ones", "tile").alias("place"),
        "values",
    )
    right_tiles = tiles.select(
        *keys,
        F.struct("ones", "tile").alias("other_place"),
        F.col("values").alias("others"),
    )
    tile_pairs = (
        left_tiles.join(right_tiles, keys)
        .where(F.col("place") <= F.col("other_place"))
        .repartition(
            shuffle_partitions(tiles.sparkSession), "lane", "place", "other_place"
        )
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                compare_tiles(
                    left.values.to_numpy(), right.values.to_numpy(), config.radius
                )
                for left, right in zip(batch["values"], batch["others"])
            ]
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), names=["one", "other"]
            )

    return map_batches(
        tile_pairs.select("values", "others"), compare_batches, "one long, other long"
    )


def build_lsh_masks(count: int, config: SimHash) -> list[int]:
    """Build signed bitmasks such that fingerprints within the radius match under at least one.

    If the bits are split into radius + k blocks, at least k blocks must be identical. Uses the
    smallest k that reduces the average bucket size to `lane_rows`; k = 0 gives a single bucket.
    """
    for num_shared in range(_MAX_SHARED_BLOCKS + 1):
        num_blocks = max(config.radius + num_shared, 1)
        if count <= config.lane_rows << num_shared * (_BITS // num_blocks):
            break
    blocks = [
        sum(1 << bit for bit in range(i, _BITS, num_blocks)) for i in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, num_shared)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a spanning forest of the matches between two tiles, as a (2, n) fingerprint array.

    The tiles must be either identical or disjoint.
    """
    offset = 0 if left[0] == right[0] else len(left)
    roots = np.arange(offset + len(right))
    has_edges = False
    rows = left.view(np.uint64)[:, None]
    columns = right.view(np.uint64)
    chunk_rows = max(_CHUNK_WORDS // len(right), 1)
    xor_buffer = np.empty((min(chunk_rows, len(left)), len(right)), np.uint64)
    for start in range(0, len(left), chunk_rows):
        chunk = rows[start : start + chunk_rows]
        distances = np.bitwise_count(
            np.bitwise_xor(chunk, columns, xor_buffer[: len(chunk)])
        )
        is_match = distances <= radius
        # Discount self-matches when a tile is compared with itself.
        if np.count_nonzero(is_match) > (0 if offset else len(chunk)):
            row, column = np.divmod(np.flatnonzero(is_match), len(right))
            _union_sets(roots, start + row, offset + column)
            has_edges = True
    if not has_edges:
        return np.empty((2, 0), left.dtype)
    nodes = np.concatenate([left[:offset], right])
    is_child = roots != np.arange(len(roots))
    return np.stack([nodes[is_child], nodes[roots[is_child]]])


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. Every node points directly to its root on entry and exit."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _compute_components(
    docs: DataFrame, config: SimHash
) -> tuple[DataFrame, DataFrame]:
    """Map `row` keys to fingerprints, and fingerprints to their group's canonical key (`first`)."""

    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        contents = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return [
            pa.array(
                [fingerprint(t, config.shingle_words) for t in contents], pa.int64()
            )
        ]

    keyed = docs.select(row_join_key(docs).alias("row"), "text")
    fingerprints = materialize(map_texts(keyed, fingerprint_batch, "fingerprint long"))

    # Identical fingerprints are combined map-side, so any number of duplicates becomes one node.
    rank = F.struct(F.isnull("row.doc_id").alias("is_null"), "row")
    observation = Observation()
    nodes = fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    nodes = materialize(nodes.observe(observation, F.count("*").alias("count")))
    edges = find_similar_pairs(nodes, observation.get["count"], config)
    roots = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    components = lookup(nodes, roots, ["fingerprint"])
    components = materialize(
        components.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    canonical_keys = components.groupBy("root").agg(F.min("rank")["row"].alias("first"))
    groups = salted_lookup(components, canonical_keys, ["root"], "fingerprint", "inner")
    return fingerprints, groups.select("fingerprint", "first")
