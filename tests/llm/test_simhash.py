"""Test SimHash fingerprints and clustering against an all-pairs Python reference."""

from __future__ import annotations

import re
from functools import cache
from random import Random

import numpy as np
import pytest
import xxhash

from blotter.llm import jobs
from blotter.llm.simhash import (
    SimHash,
    compare_tiles,
    drop_near_duplicates,
    build_lsh_masks,
    find_near_duplicate_groups,
)
from tests.comparing import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_prose


@cache
def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    groups: list[set[int]] = []
    for fingerprint in fingerprints:
        connected = [
            group
            for group in groups
            if any((fingerprint ^ fp).bit_count() <= 4 for fp in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            {fingerprint}.union(*connected)
        ]

    def get_min_doc_id(fingerprint: int) -> int | None:
        (group,) = (group for group in groups if fingerprint in group)
        ids = (
            doc_id
            for (doc_id, _), fp in zip(rows, fingerprints)
            if fp in group and doc_id is not None
        )
        return min(ids, default=None)

    return [
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def generate_near_duplicate_chain(seed: int, count: int) -> list[str]:
    """Generate texts by successive one-word edits, so distant texts match only transitively."""
    rng = Random(seed)
    words = generate_prose(seed, words=300).split()
    texts = []
    for i in range(count):
        words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    return texts


DUPLICATE_TEXTS = [
    *generate_near_duplicate_chain(1, 80),
    *generate_near_duplicate_chain(2, 40),
    *[generate_prose(3)] * 70,
]
ROWS = [*EDGE_CASE_ROWS, *enumerate(DUPLICATE_TEXTS, 50)]


def test_near_duplicates_job_matches_brute_force(spark, tmp_path):
    documents(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in reference_clusters(ROWS)
    ]
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(jobs.near_duplicates(spark, str(tmp_path)), expected)


def test_small_tiles_and_many_lsh_buckets_do_not_affect_groups(strained):
    groups = find_near_duplicate_groups(
        documents(strained, ROWS), SimHash(tile_rows=2, lane_rows=1)
    )
    unsigned = [
        (doc_id, fp % 2**64, group_id)
        for doc_id, fp, group_id in collect_tuples(groups)
    ]
    assert_same_rows(unsigned, reference_clusters(ROWS))


@pytest.mark.parametrize("count", [10**6, 10**8, 10**11, 10**18])
def test_near_duplicate_fingerprints_always_share_an_lsh_bucket(count):
    rng = Random(count)
    masks = build_lsh_masks(count, SimHash())
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_dense_cluster_yields_linear_edge_count():
    fingerprints = np.array([1 << a | 1 << b for a in range(63) for b in range(a)])
    assert compare_tiles(fingerprints, fingerprints, radius=4).shape == (
        2,
        len(fingerprints) - 1,
    )
    assert compare_tiles(fingerprints[:900], fingerprints[900:], radius=4).shape == (
        2,
        len(fingerprints) - 1,
    )
    assert compare_tiles(fingerprints, fingerprints, radius=1).shape == (2, 0)


def test_deduplication_keeps_one_unmodified_row_per_group(spark, odd_docs):
    dropped_rows = [(2, ""), EDGE_CASE_ROWS[2], (None, None)]
    expected = [row for row in dict.fromkeys(EDGE_CASE_ROWS) if row not in dropped_rows]
    result = drop_near_duplicates(odd_docs)
    assert result.columns == odd_docs.columns
    assert_same_rows(result, documents(spark, expected))


def test_deduplication_shuffles_text_once(strained):
    plan = get_physical_plan(
        drop_near_duplicates(documents(strained, [(1, "a"), (2, "a")]))
    )
    assert len(re.findall(r"\) Exchange\nInput.*\bdoc#", plan)) == 1


def test_identical_rows_are_partially_deduplicated_before_shuffle(strained):
    result = drop_near_duplicates(
        documents(
            strained, [(1, generate_prose(1)), *[(None, generate_prose(2))] * 300]
        )
    )
    operators = re.findall(r"^\(\d+\) (\w+)", get_physical_plan(result), re.MULTILINE)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert_same_rows(
        result.select("doc_id", "text"),
        [(1, generate_prose(1)), (None, generate_prose(2))],
    )


def test_empty_input_returns_no_groups(no_docs):
    assert collect_tuples(find_near_duplicate_groups(no_docs)) == []
