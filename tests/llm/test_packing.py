"""Test best-fit packing against a linear search, and stored matrices against source documents."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.llm import bpe, packing
from blotter.llm.__main__ import main
from blotter.sources.tables import IncompleteTableError
from tests.comparing import assert_same_rows, collect_dicts, collect_tuples, values
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_prose

SEQUENCE_LENGTH = 64


def reference_remaining_capacities(sizes: list[int], capacity: int) -> list[int]:
    remaining = []
    for size in sizes:
        best_fit = min(
            (free_space for free_space in remaining if free_space >= size), default=None
        )
        if best_fit is not None:
            remaining.remove(best_fit)
        remaining.append((best_fit or capacity) - size)
    return sorted(remaining)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_best_fit_matches_linear_search(case):
    capacity, sizes = case
    loads = np.bincount(packing.pack_best_fit(sizes, capacity), sizes) if sizes else []
    assert sorted(capacity - load for load in loads) == reference_remaining_capacities(
        sizes, capacity
    )


def test_packing_preserves_all_tokens(
    spark, odd_docs, ranks, library_encoding, tmp_path
):
    output_dir = str(tmp_path / "packed here")
    eos_id = len(ranks)
    manifest = collect_dicts(
        packing.write_packed(
            odd_docs, ranks, output_dir, SEQUENCE_LENGTH, shard_bytes=200_000
        )
    )
    actual = []
    for row in collect_dicts(packing.read_packed(spark, output_dir)):
        ids, bounds = np.frombuffer(row["input_ids"], "<u2").tolist(), row["cu_seqlens"]
        assert len(ids) == SEQUENCE_LENGTH and set(ids[row["n_tokens"] :]) <= {eos_id}
        assert bounds == [*row["position_resets"], row["n_tokens"]] and bounds[0] == 0
        segments = (ids[start:end] for start, end in pairwise(bounds))
        actual += zip(row["doc_ids"], row["doc_offsets"], segments, strict=True)

    tokenized = [
        (doc_id, [*library_encoding.encode_ordinary(t or ""), eos_id])
        for doc_id, t in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, offset, ids[offset : offset + SEQUENCE_LENGTH])
        for doc_id, ids in tokenized
        for offset in range(0, len(ids), SEQUENCE_LENGTH)
    ]
    assert_same_rows(actual, expected)

    assert len(manifest) > 1
    for entry in manifest:
        ids = np.load(f"{output_dir}/{entry['ids_file']}", mmap_mode="r")
        positions = np.load(f"{output_dir}/{entry['segments_file']}")[
            "position_ids"
        ].astype(int)
        assert ids.shape == positions.shape == (entry["n_sequences"], SEQUENCE_LENGTH)
        assert ((np.diff(positions) == 1) | (positions[:, 1:] == 0)).all()


def test_packs_millions_of_consecutive_spaces(spark, ranks, tmp_path):
    text = " " * 3_000_000 + "x"
    packing.write_packed(documents(spark, [(1, text)]), ranks, str(tmp_path))
    rows = collect_tuples(
        packing.read_packed(spark, str(tmp_path)), ["doc_offsets", "input_ids"]
    )
    ids = np.frombuffer(b"".join(input_ids for _, input_ids in sorted(rows)), "<u2")
    (decoded,) = bpe.BytePairCodec(ranks).decode(pa.array([ids[ids < len(ranks)]]))
    assert decoded.as_py() == text.encode()


def test_packing_is_efficient_and_independent_of_partitioning(spark, ranks, tmp_path):
    docs = documents(
        spark, [(seed, generate_prose(seed, words=seed % 90)) for seed in range(400)]
    )
    baseline, repartitioned = (
        collect_tuples(
            packing.write_packed(df, ranks, str(tmp_path), sequence_length=256)
        )
        for df in (docs.coalesce(1), docs.repartition(3))
    )
    ((_, _, n_sequences, n_tokens),) = baseline
    assert baseline == repartitioned and n_tokens / (256 * n_sequences) > 0.98


def test_duplicate_rows_do_not_skew_shards_regardless_of_order(
    spark, ranks, library_encoding, tmp_path
):
    rows = [
        (
            (doc_id, generate_prose(doc_id, 30))
            if doc_id % 3
            else (None, generate_prose(0, 30))
        )
        for doc_id in range(1800)
    ]
    docs = documents(spark, rows)
    baseline, reordered = (
        packing.write_packed(df, ranks, str(tmp_path / name), shard_bytes=20_000)
        for name, df in (
            ("first", docs),
            ("again", docs.sortWithinPartitions(F.desc("text"))),
        )
    )
    token_counts = values(baseline, "n_tokens")
    assert sum(token_counts) == sum(
        len(library_encoding.encode_ordinary(text)) + 1 for _, text in rows
    )
    assert max(token_counts) < sum(token_counts) / 10
    assert_same_rows(baseline, reordered)


def test_missing_manifest_raises_and_empty_input_writes_no_sequences(
    spark, no_docs, ranks, tmp_path
):
    with pytest.raises(IncompleteTableError):
        packing.read_packed(spark, str(tmp_path))
    packing.write_packed(no_docs, ranks, str(tmp_path))
    assert values(packing.read_packed(spark, str(tmp_path)), "sequence") == []


def test_cli_writes_packed_sequences_to_output_dir(spark, tmp_path):
    documents(spark, [(1, generate_prose(1))]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    path_args = ["--data", str(tmp_path), "--output", str(tmp_path / "index")]
    main(["packed_sequences", *path_args, "--set", f"output_dir={tmp_path}/packed"])
    (ids_path,) = (tmp_path / "packed").glob("*.ids.npy")
    assert np.load(ids_path).shape == (1, 2048)
    assert values(spark.read.parquet(str(tmp_path / "index")), "doc_ids") == [[1]]
