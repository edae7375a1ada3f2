"""Test the rule ensemble on held-out labels, and weak supervision against reference counts."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import jobs, quality_classifier, quality_rules
from blotter.llm.corpus import read_table
from blotter.llm.regression import fit_logistic, probability
from tests.builders import frame
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
    values,
)
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_prose

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_low_quality_text(seed: int) -> str:
    """Generate prose deliberately corrupted with symbols between words."""
    return generate_prose(seed).replace(" ", ["### ", " | ", "!! "][seed % 3])


def reference_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, len(words) < 50 or 2 * len(repeated) > len(words)


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 12)) < 0.3
    labels = rng.random(3000) < probability(3.0 * features[:, 0] - 2.0 * features[:, 1])
    intercept, *weights = fit_logistic(features, labels, lasso=40.0)
    gradient = features.T @ (
        probability(intercept + features @ np.array(weights)) - labels
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-40, 40], abs=0.5)
        and np.abs(gradient[2:]).max() <= 40
    )


def test_predicts_held_out_quality_labels(spark, medium_data):
    scores = jobs.quality_scores(spark, medium_data)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scores))
    labels = read_table(spark, medium_data, "labels")
    rows = collect_dicts(scores.where("held_out").join(labels, "doc_id"))
    assert (
        len(rows) > 50
        and np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95
    )


def test_training_excludes_held_out_labels(spark):
    labels = spark.range(500).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("quality")
    )
    training_ids = values(
        jobs.QUALITY_HOLDOUT.training_labels(labels, "quality"), "doc_id"
    )
    assert sorted(training_ids) == [
        doc_id for doc_id in range(500) if zlib.crc32(b"%d" % doc_id) % 5
    ]


def test_sparse_model_filters_documents_and_scores_edge_cases(spark, odd_docs, no_docs):
    docs = documents(
        spark,
        [
            (
                doc_id,
                (
                    generate_prose(doc_id)
                    if doc_id % 4
                    else generate_low_quality_text(doc_id)
                ),
            )
            for doc_id in range(200)
        ],
    )
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(150)]
    labels = frame(spark, LABELS_SCHEMA, [*label_rows, (None, 1), (160, None)])
    model = quality_classifier.train(docs, labels, max_rows=120)
    assert 0 < len(model.weights) < 15 and " if " in str(model)

    filtered_df = quality_classifier.filter_by_quality(docs, model, 0.3)
    assert_same_rows(filtered_df, docs.where("doc_id % 4 > 0"))
    scores = collect_tuples(quality_classifier.score(odd_docs, model))
    assert [doc_id for doc_id, _ in scores] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 <= score <= 1 for _, score in scores) and scores[0][1] == scores[1][1]
    assert collect_tuples(quality_classifier.score(no_docs, model)) == []


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([(4, 1), (6, 1)], 0.9, 1)]
)
def test_score_is_constant_with_too_few_labels(spark, odd_docs, labels, low, high):
    model = quality_classifier.train(odd_docs, frame(spark, LABELS_SCHEMA, labels))
    (score,) = set(values(quality_classifier.score(odd_docs, model), "score"))
    assert low <= score <= high


def test_base_counts_match_python_reference(spark, no_docs):
    rng = Random(3)
    fuzzed_texts = [
        "".join(rng.choices("ab  \n\r#😀", k=size)) for size in range(0, 600, 3)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*fuzzed_texts, "a a a a", "a b c", "a b c " * 20_000]),
    ]
    docs = documents(spark, rows)
    assert not re.search(
        "Python|Arrow|Exchange",
        get_physical_plan(quality_rules.compute_text_metrics(docs)),
    )
    classified_df = quality_rules.classify_documents(docs)
    base_counts_df = classified_df.select(
        "doc_id", *quality_rules.BASE_COUNTS, "base_failed"
    )
    assert_same_rows(
        base_counts_df, [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    )
    assert classified_df.where("base_failed AND kept").isEmpty()
    assert collect_tuples(quality_rules.classify_documents(no_docs)) == []


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.6, 1, -1)
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    model = quality_rules.fit_label_model(Counter(map(tuple, votes.tolist())), 5)
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.6, *accuracies], abs=0.02
    )


def test_keeps_documents_failing_one_rule_and_rejects_those_failing_many(spark):
    symbol_heavy_text = generate_prose(500, words=200) + " $$$$$$$$$$$$$$$$$$$$$$$$$"
    rows = [
        *(
            (
                doc_id,
                (
                    generate_prose(doc_id)
                    if doc_id % 5
                    else generate_low_quality_text(doc_id)
                ),
            )
            for doc_id in range(100)
        ),
        (501, symbol_heavy_text),
    ]
    results_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(
            quality_rules.classify_documents(documents(spark, rows))
        )
    }
    assert results_by_id[501]["objections"] == "symbols"
    assert all(row["kept"] == (doc_id % 5 > 0) for doc_id, row in results_by_id.items())
