"""Test byte-level BPE against tiktoken, and the perfect hash it uses."""

from __future__ import annotations

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from blotter.llm import bpe, jobs
from blotter.llm.perfect_hash import PerfectHash
from tests.builders import frame
from tests.comparing import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.texts import EDGE_CASE_ROWS

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("  \n\t'''strevmldS1.é 　中😀\x1c\x85́"), max_size=12
)


@pytest.fixture(scope="module")
def codec(ranks) -> bpe.BytePairCodec:
    return bpe.BytePairCodec(ranks)


@pytest.mark.parametrize("size", [1, 2, 3, 17, None])
def test_perfect_hash_is_minimal_and_collision_free(ranks, size):
    keys = pa.array(list(ranks)[:size])
    index = PerfectHash(keys)
    assert (
        sorted(index.slots(keys)) == list(range(len(keys))) == index.find(keys).tolist()
    )
    assert index.find(pa.array([b"", b"no such token"])).tolist() == [-1, -1]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=6))
def test_pre_tokenize_matches_split_pattern(texts):
    expected = [
        [piece.encode() for piece in regex.findall(bpe.SPLIT_PATTERN, t)] for t in texts
    ]
    assert bpe.pre_tokenize(pa.array(texts)).to_pylist() == expected


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=6))
@example(["\u058b's is a letter only in later versions of Unicode"])
def test_codec_matches_tiktoken_and_round_trips(codec, library_encoding, texts):
    token_ids = codec.encode(pa.array(["skipped", *texts])[1:])
    assert token_ids.to_pylist() == list(map(library_encoding.encode_ordinary, texts))
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_full_cache_does_not_affect_encoding(ranks, library_encoding, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_PIECES", 4)
    text = " ".join(f"zq{letter}xvk" for letter in "abcdefgabcdefg") + "<|endoftext|>"
    encoded = bpe.BytePairCodec(ranks).encode(pa.array([text]))
    assert encoded.to_pylist() == [library_encoding.encode_ordinary(text)]


@pytest.mark.parametrize("unknown", [-1, 10**6, None])
def test_decode_rejects_unknown_token_id(codec, unknown):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[5, unknown]], pa.list_(pa.int32())))


def test_edge_case_rows_round_trip(spark, odd_docs, no_docs, codec, library_encoding):
    encoded = bpe.encode(odd_docs, codec)
    expected = [
        (doc_id, library_encoding.encode_ordinary(text or ""), True)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert "Exchange" not in get_physical_plan(encoded)
    assert_same_rows(encoded, expected)
    assert_same_rows(
        bpe.decode(encoded, codec), [(k, (t or "").encode()) for k, t in EDGE_CASE_ROWS]
    )
    null_ids_df = frame(spark, "doc_id bigint, token_ids array<int>", [(1, None)])
    assert collect_tuples(bpe.decode(null_ids_df, codec)) == [(1, b"")]
    assert collect_tuples(bpe.encode(no_docs, codec)) == []


def test_token_digests_job_hashes_every_document(spark, small_data, library_encoding):
    def compute_digests(doc: dict) -> tuple:
        ids = np.array(library_encoding.encode_ordinary(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), doc["text"].encode())
        )
        return doc["doc_id"], len(ids), *digests

    docs = pq.read_table(Path(small_data, "documents.parquet")).to_pylist()
    assert_same_rows(jobs.token_digests(spark, small_data), map(compute_digests, docs))
