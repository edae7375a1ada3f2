"""Test the pipeline from raw documents to tokens, with a case injected for each stage."""

from __future__ import annotations

import corpus_pipeline
from blotter.sources.scratch import materialize
from tests.builders import frame
from tests.comparing import assert_same_rows, collect_tuples, values
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_prose

BENCHMARK_PASSAGE = generate_prose(999, words=25)
CLEAN_DOCS = [(doc_id, generate_prose(doc_id)) for doc_id in range(100, 160)]
# These texts are deliberately corrupted, and the password is fake.
LOW_QUALITY_DOCS = [
    (doc_id, generate_prose(doc_id).replace(" ", "%%% ")) for doc_id in range(200, 220)
]
INJECTED_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, CLEAN_DOCS[1][1].replace("\n", " ")),
    (302, f"{generate_prose(302)} {BENCHMARK_PASSAGE}"),
    (303, f"{generate_prose(303)} password=madeup1234"),
]


def write_corpus_data(spark, data_dir, rows) -> str:
    labels = [
        *((doc_id, 1) for doc_id, _ in CLEAN_DOCS),
        *((doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[:15]),
    ]
    tables = {
        "documents": documents(spark, rows),
        "labels": frame(spark, "doc_id bigint, quality int", labels),
        "benchmark": frame(
            spark, "item_id bigint, text string", [(0, BENCHMARK_PASSAGE)]
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_handles_injected_cases_and_keeps_clean_documents(
    spark, tmp_path, library_encoding
):
    encoded = corpus_pipeline.run(
        spark,
        write_corpus_data(
            spark, tmp_path, [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *INJECTED_DOCS]
        ),
    )
    decoded = [
        (doc_id, library_encoding.decode(ids))
        for doc_id, ids, *_ in collect_tuples(encoded)
    ]
    assert_same_rows(
        decoded, [*CLEAN_DOCS, (303, f"{generate_prose(303)} password=[REDACTED]")]
    )
    assert all(values(encoded, "lossless"))


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path, odd_docs):
    data_dir = write_corpus_data(spark, tmp_path, [])
    dropped_counts = []
    for _, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, odd_docs, data_dir))
        assert (
            stage is corpus_pipeline.encode_tokens or result.dtypes == odd_docs.dtypes
        )
        dropped_counts.append(len(EDGE_CASE_ROWS) - result.count())
    assert dropped_counts == [0, 4, 0, 0, 0]


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert (
        collect_tuples(
            corpus_pipeline.run(spark, write_corpus_data(spark, tmp_path, []))
        )
        == []
    )
