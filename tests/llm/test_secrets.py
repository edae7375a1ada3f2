"""Test secret detection against a Python regex reference. All credentials here are fake."""

from __future__ import annotations

import hashlib
import re
import string
from random import Random

import pytest

from blotter.llm import jobs, secrets
from tests.builders import frame
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
    values,
)
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_prose

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
# Synthetic fragments that combine into secrets, near misses and overlapping matches.
TEXT_FRAGMENTS = [
    "Token",
    "api_key",
    "secret",
    "=",
    " : ",
    "'",
    " ",
    "😀",
    "AKIA",
    "ZZ99ZZ",
    "00ff" * 4,
    ".",
]


def reference_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


@pytest.fixture(scope="module")
def model(odd_docs) -> secrets.RandomnessModel:
    return secrets.train(secrets.build_training_samples(odd_docs))


def test_base_spans_match_python_reference(spark, tmp_path):
    rng = Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(300)]
    texts += [text for _, text in EDGE_CASE_ROWS]
    texts += ["é token=madeup12 " * 3000, "token=secret = madeup12"]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = jobs.secret_spans(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))

    rows = sorted(collect_dicts(result), key=lambda row: row["doc_id"])
    for row, text in zip(rows, texts, strict=True):
        expected = reference_spans(text)
        base_spans = [
            span for span in row["spans"].split(",") if span and "random" not in span
        ]
        assert base_spans == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        for kind, *_ in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
    assert all(any(row[f"n_{kind}"] for row in rows) for kind, *_ in REFERENCE_RULES)


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    # Fake credentials: a hex value, and a random value following one that is too short to match.
    texts = [
        f'😀 token = "{"0f" * 20}"',
        "secret=short API_KEY:q8Zk2LxP0vWm7RtY4bNc9HsJ1dGf",
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans_by_id = dict(
        collect_tuples(jobs.secret_spans(spark, str(tmp_path)), ["doc_id", "spans"])
    )
    assert spans_by_id == {0: "assign:2:51,hex:11:51", 1: "assign:13:49"}


def test_model_distinguishes_unseen_random_tokens_from_identifiers(spark, model):
    rng = Random(1)
    alphabet = string.ascii_letters + string.digits
    tokens = ["".join(rng.choices(alphabet, k=32)) for _ in range(200)]
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "calculate_monthly_interest_2024",
        "MAXIMUM_RETRY_ATTEMPTS_EXCEEDED",
        "usr/share/applications/defaults",
        "internationalization",
        "state-of-the-art-approach",
        "2024-01-15-release-notes",
        generate_prose(77, words=5000),
    ]
    docs = documents(spark, enumerate(tokens + non_secrets))
    spans = values(secrets.find_secrets(docs, model), "spans")
    full_token_span = [{"kind": "random", "start": 0, "end": 32}]
    assert spans[: len(tokens)].count(full_token_span) >= 0.97 * len(tokens)
    assert spans[len(tokens) :] == [[]] * len(non_secrets)


def test_redacts_overlapping_secrets_and_preserves_other_text(spark, no_docs, model):
    redacted = {
        f'😀 token = "{"0f" * 20}" ü': '😀 token = "[REDACTED]" ü',
        f"secret=x.{'ab' * 16}.tail and AKIA{'Z9' * 8}": "secret=[REDACTED] and [REDACTED]",
        "q8Zk2LxP0vWm7RtY4bNc9HsJ1dGf": "[REDACTED]",
        "é token=madeup12 " * 3000: "é token=[REDACTED] " * 3000,
    }
    docs = documents(spark, [*EDGE_CASE_ROWS, *enumerate(redacted)])
    expected = documents(spark, [*EDGE_CASE_ROWS, *enumerate(redacted.values())])
    assert_same_rows(secrets.redact(docs, model), expected)
    assert collect_tuples(secrets.redact(no_docs, model)) == []
    lengths = values(secrets.redact(docs, model, length_column="n_chars"), "n_chars")
    assert lengths == [None] * len(EDGE_CASE_ROWS) + list(map(len, redacted.values()))


def test_finds_all_spans_in_large_secret_dense_document(spark, model):
    line, count = "é token=madeup123 ", 150_000
    (spans,) = values(
        secrets.find_secrets(documents(spark, [(1, line * count)]), model), "spans"
    )
    starts = range(line.index("madeup"), len(line) * count, len(line))
    assert spans == [
        {"kind": "assign", "start": start, "end": start + 9} for start in starts
    ]


def test_training_without_valid_samples_yields_zero_ratios(spark):
    samples = frame(
        spark, "sample string, is_random boolean", [(None, True), ("unlabelled", None)]
    )
    assert not any(secrets.train(samples).ratios)
