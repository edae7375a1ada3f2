"""Test spaced-seed search against a brute-force comparison of all window pairs."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest

from blotter.llm import decontamination
from blotter.llm.decontamination import (
    SpacedSeeds,
    build_contamination_report,
    drop_contaminated,
)
from tests.builders import frame
from tests.comparing import assert_same_rows, collect_tuples, values
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    add_conflicting_columns,
)

ITEM = generate_prose(100, words=30)
SHORT_ITEM = generate_prose(101, words=9)
TINY_ITEM = generate_prose(102, words=7)
DISTINCT_BENCHMARK_ITEMS = list(
    enumerate([ITEM, SHORT_ITEM, TINY_ITEM, None, "", f"Question: {ITEM}"])
)
BENCHMARK_ITEMS = [*DISTINCT_BENCHMARK_ITEMS, (0, ITEM), (9, ITEM.upper())]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def replaced(passage: list[str], positions: tuple[int, ...]) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(passage)
    )


def benchmark(spark, items=BENCHMARK_ITEMS):
    return add_conflicting_columns(frame(spark, "item_id bigint, text string", items))


def reference_overlap(doc: list[str], item: list[str]) -> int:
    width = min(13, len(item))
    max_mismatches = 3 if len(item) >= 13 else 0
    covered_by_offset: dict[int, set[int]] = {}
    for item_pos in range(len(item) - width + 1) if len(item) >= 8 else ():
        for doc_pos in range(len(doc) - width + 1):
            if (
                sum(
                    map(
                        str.__ne__,
                        item[item_pos : item_pos + width],
                        doc[doc_pos : doc_pos + width],
                    )
                )
                <= max_mismatches
            ):
                covered_by_offset.setdefault(doc_pos - item_pos, set()).update(
                    range(item_pos, item_pos + width)
                )
    return max(map(len, covered_by_offset.values()), default=0)


def reference_report(
    doc_id: int, text: str, items: list[tuple] = DISTINCT_BENCHMARK_ITEMS
) -> tuple:
    overlaps = {
        item_id: reference_overlap(words(text), words(item)) for item_id, item in items
    }
    matched_ids = sorted(item_id for item_id, overlap in overlaps.items() if overlap)
    return (
        doc_id,
        bool(matched_ids),
        len(matched_ids),
        matched_ids,
        max(overlaps.values()),
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_finds_exactly_the_overlaps_within_mismatch_tolerance(
    spark, strained, monkeypatch, is_large
):
    window = words(ITEM)[5:18]
    passages = [
        *(replaced(window, positions) for positions in combinations(range(13), 3)),
        *(replaced(window, (0, 1, 2, last)) for last in range(3, 13)),
        replaced(words(ITEM), tuple(range(0, 30, 5))),
        ITEM.upper().replace(" ", ",\n  "),
        SHORT_ITEM,
        replaced(words(SHORT_ITEM), (8,)),
        TINY_ITEM,
    ]
    texts = [
        f"{generate_prose(i, i % 4)} {text} {generate_prose(i, i % 3)}"
        for i, text in enumerate(passages)
    ]
    # A match must not span adjacent documents.
    rows = list(enumerate([*texts, " ".join(window[:7]), " ".join(window[7:])]))

    session, broadcast_limit = (strained, 0) if is_large else (spark, 1 << 20)
    if is_large:
        monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 64)
    docs = documents(session, rows)
    report = build_contamination_report(
        docs, benchmark(session), max_broadcast_bytes=broadcast_limit
    )
    assert_same_rows(report, [reference_report(*row) for row in rows])


def test_repetitive_texts_match_brute_force(spark):
    rng = Random(0)

    def generate_repetitive_text() -> str:
        phrases = (rng.choices("abc", k=rng.randint(1, 4)) for _ in range(4))
        return " ".join(
            word for phrase in phrases for word in phrase * rng.randint(1, 8)
        )

    items = list(enumerate(dict.fromkeys(generate_repetitive_text() for _ in range(8))))
    rows = [(doc_id, generate_repetitive_text()) for doc_id in range(80)]
    report = build_contamination_report(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(report, [reference_report(*row, items) for row in rows])


def test_repeated_word_does_not_cause_quadratic_matching(spark):
    docs = documents(spark, [(1, "0 " * 50_000)])
    items = benchmark(spark, [(7, "0 " * 1000)])
    assert collect_tuples(build_contamination_report(docs, items)) == [
        (1, True, 1, [7], 1000)
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        SpacedSeeds(masks=("111111",))


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(spark):
    contaminated_rows = [
        (6, ITEM),
        (6, ITEM),
        (None, ITEM),
        (20, f"{generate_prose(1, 50_000)} {ITEM}"),
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    items = benchmark(spark, [(None, ITEM)])
    assert_same_rows(drop_contaminated(docs, items), documents(spark, EDGE_CASE_ROWS))
    expected = [
        *((doc_id, False) for doc_id, _ in EDGE_CASE_ROWS),
        *((doc_id, True) for doc_id, _ in contaminated_rows),
    ]
    assert_same_rows(
        build_contamination_report(docs, items).select("doc_id", "contaminated"),
        expected,
    )


def test_empty_tables(spark, no_docs):
    assert collect_tuples(build_contamination_report(no_docs, benchmark(spark))) == []
    report = build_contamination_report(
        documents(spark, [(1, ITEM), (2, "")]), benchmark(spark, [])
    )
    assert values(report, "contaminated") == [False, False]
