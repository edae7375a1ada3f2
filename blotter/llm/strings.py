"""Vectorized string splitting and hashing on the byte buffers of Arrow arrays."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

LETTER, NUMBER, SPACE, OTHER = range(4)
_CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
_NUM_CODE_POINTS = 0x110000

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def to_flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary = strings.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat bytes and boundary offsets. Inverse of `to_flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and boundary offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte of valid UTF-8 with its character's class: LETTER, NUMBER, SPACE or OTHER."""
    table = _build_char_class_table()
    classes = np.frombuffer(bytearray(data).translate(table[:256].tobytes()), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_offsets[widths == width]
        code_points = data[starts].astype(np.int32) & (0x7F >> width)
        for i in range(1, width):
            code_points = code_points << 6 | data[starts + i] & 0x3F
        char_classes = table[code_points]
        for i in range(width):
            classes[starts + i] = char_classes
    return classes


def split_words(texts: pa.Array, punctuation: bytes = b"") -> pa.ListArray:
    """Tokenize texts into lowercase alphanumeric words, plus one token per `punctuation` byte."""
    data, offsets = to_flat_bytes(pc.utf8_lower(texts))
    in_word = classify_bytes(data) <= NUMBER
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    in_token = in_word
    for mark in punctuation:
        in_token = in_token | (data == mark)
    is_start = in_token & ~continues_word[:-1]
    token_bytes = data[in_token]
    tokens = from_flat_bytes(
        token_bytes, np.append(np.flatnonzero(is_start[in_token]), len(token_bytes))
    )
    list_offsets = np.searchsorted(np.flatnonzero(is_start), offsets)
    return to_list_array(tokens.cast(pa.binary()).view(pa.string()), list_offsets)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing its bytes weighted by per-position keys."""
    data, offsets = to_flat_bytes(strings)
    lengths = np.diff(offsets)
    counters = np.arange(lengths.max(initial=0), dtype=np.uint64) + (seed << 32 | 1)
    keys = mix64(counters * GOLDEN_GAMMA)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(keys[positions] * data, out=prefix_sums[1:])
    return mix64(np.diff(prefix_sums[offsets]) + lengths.astype(np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix with full avalanche, to uint64 values."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class using tiktoken's regex engine.

    Libraries support different Unicode versions, and any disagreement about a letter would change
    token ids. An encoding with only single-byte tokens emits exactly the bytes its pattern matches.
    """
    all_chars = (
        np.arange(_NUM_CODE_POINTS, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    table = np.full(_NUM_CODE_POINTS, OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        encoding = tiktoken.Encoding(
            "classes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(encoding.encode_ordinary(all_chars)).decode()
        table[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = char_class
    return table
