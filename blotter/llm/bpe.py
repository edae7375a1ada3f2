"""Byte-level BPE encoding and decoding using a published rank file."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Mapping
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.perfect_hash import PerfectHash
from blotter.llm.strings import (
    SPACE,
    classify_bytes,
    from_flat_bytes,
    to_flat_bytes,
    to_list_array,
)
from blotter.llm.tasks import map_texts, ship_library

# The pre-tokenization regex the rank files were trained with, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Maximum number of merge cache entries: about 100 MB per Python worker.
_REMEMBERED_PIECES = 690_000
_MAX_CACHED_PIECE_BYTES = 32

MergeFn = Callable[[bytes], list[int]]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load a rank file as a token-to-id map. Defaults to the multilingual file in TOKENIZER_DIR."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
    ) as rank_file:
        pairs = (line.split() for line in rank_file if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


class BytePairCodec:
    """Batch BPE encoder and decoder. Its size depends on the vocabulary, so it can be broadcast.

    Lookup has two tiers. Pre-tokens that are already in the vocabulary are resolved by a vectorized
    minimal perfect hash. The rest go through BPE merging, with results kept in a bounded cache.
    Pass `merge` to replace `merge_bytes` with an implementation that returns the same ids.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], merge: MergeFn | None = None
    ) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 bytes")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.size = max(id_to_token) + 1
        self._tokens = pa.array(
            map(id_to_token.get, range(self.size)), pa.large_binary()
        )
        self._whole = PerfectHash(pa.array(ranks.keys(), pa.large_binary()))
        self._whole_ids = np.fromiter(ranks.values(), np.int32)
        self._merged = _MergeCache(merge or partial(merge_bytes, dict(ranks)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Special token strings are treated as ordinary text."""
        pieces = pre_tokenize(texts)
        dict_encoded = pieces.values.dictionary_encode()
        packed, offsets = to_flat_bytes(
            self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return to_list_array(
            packed.view(np.int32), offsets[pieces.offsets.to_numpy()] // 4
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Raises `ValueError` for an out-of-vocabulary id."""
        ids = token_ids.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, self.size))
        if (
            not pc.all(in_range, min_count=0).as_py()
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("a token id is not in the vocabulary")
        data, offsets = to_flat_bytes(tokens)
        counts = token_ids.value_lengths().fill_null(0).to_numpy()
        return from_flat_bytes(data, offsets[np.append(0, np.cumsum(counts))]).cast(
            pa.binary()
        )

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token, packed into bytes as 32-bit integers."""
        positions = self._whole.find(pieces)
        is_miss = positions < 0
        direct_ids = from_flat_bytes(
            self._whole_ids[positions].view(np.uint8), 4 * np.arange(len(pieces) + 1)
        )
        misses = pieces.filter(is_miss).to_numpy(zero_copy_only=False)
        merged_ids = pa.array(
            list(map(self._merged.__getitem__, misses)), pa.large_binary()
        )
        return pc.replace_with_mask(direct_ids, pa.array(is_miss), merged_ids)


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize each document's full text, returning `doc_id`, `token_ids` and `lossless`.

    `lossless` is true if the ids decode back to the text. No shuffle is needed. Null or empty text
    produces no ids and counts as lossless. Null document ids and duplicate rows are preserved, and
    empty input produces empty output.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        token_ids = broadcast_codec.value.encode(texts)
        return [
            token_ids,
            pc.equal(broadcast_codec.value.decode(token_ids), texts.cast(pa.binary())),
        ]

    schema = "token_ids array<int>, lossless boolean"
    return map_texts(docs.select("doc_id", "text"), encode_batch, schema)


def decode(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids`, returning `doc_id` and `decoded`. A null list decodes to empty bytes."""
    ship_library(encoded.sparkSession)
    broadcast_codec = encoded.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(token_ids)

    return encoded.select("doc_id", decode_batch("token_ids").alias("decoded"))


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode each document, returning `doc_id`, `id_bytes` and the `decoded` bytes.

    `id_bytes` holds the token ids as little-endian 32-bit integers, for use in binary files and
    checksums. Edge cases are handled as in `encode`.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        token_ids = broadcast_codec.value.encode(texts)
        data = token_ids.values.to_numpy().astype("<u4").view(np.uint8)
        id_bytes = from_flat_bytes(
            data, 4 * token_ids.offsets.to_numpy().astype(np.int64)
        )
        return [id_bytes.cast(pa.binary()), broadcast_codec.value.decode(token_ids)]

    return map_texts(
        docs.select("doc_id", "text"),
        round_trip_batch,
        "id_bytes binary, decoded binary",
    )


def pre_tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into the matches of `SPLIT_PATTERN`, returned as bytes.

    The pattern looks at most three characters ahead, so boundary detection can be vectorized.
    Splits occur where the character class changes, before the last whitespace character preceding
    other text, and after a contraction. A space stays attached to the text that follows it.
    """
    data, offsets = to_flat_bytes(texts)
    char_classes = classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 3, bool)
    is_text_boundary[offsets] = True
    is_piece_start = is_text_boundary.copy()
    is_piece_start[1 : len(data)] |= char_classes[1:] != char_classes[:-1]

    is_space = char_classes == SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1 : len(data)]
    is_piece_start[1 : len(data)] &= ~(is_last_space & (data[:-1] == ord(" ")))
    last_spaces = np.flatnonzero(is_last_space)
    while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation_byte
    is_piece_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_piece_start[: len(data)])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[data[matches + i] == letter]
        is_piece_start[matches + 1] = False
        is_piece_start[matches + 1 + len(suffix)] = True

    piece_offsets = np.flatnonzero(is_piece_start)
    return to_list_array(
        from_flat_bytes(data, piece_offsets), np.searchsorted(piece_offsets, offsets)
    )


def merge_bytes(ranks: Mapping[bytes, int], piece: bytes) -> list[int]:
    """Encode a pre-token by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    Segments form a linked list indexed by byte offset and candidate merges are kept in a heap, so
    n bytes take O(n log n) steps. Stale heap entries are skipped when popped.
    """
    size, get_rank = len(piece), ranks.get
    tombstone = size + 1
    next_start = [*range(1, tombstone + 1), tombstone]
    prev_start = list(range(-1, size))
    merge_heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, end = heappop(merge_heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, tombstone, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(merge_heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(merge_heap, (rank, start, next_start[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


class _MergeCache(dict):
    """Cache of packed ids by pre-token. When full, evicts the newer half, which tends to be rarer."""

    def __init__(self, merge: MergeFn) -> None:
        self._merge = merge

    def __missing__(self, piece: bytes) -> bytes:
        packed = array("i", self._merge(piece)).tobytes()
        if len(self) >= _REMEMBERED_PIECES:
            for _ in range(len(self) // 2):
                self.popitem()
        if len(piece) <= _MAX_CACHED_PIECE_BYTES:
            self[piece] = packed
        return packed
