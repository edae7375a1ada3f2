"""Test the abuse grammar and toxicity model training. All abusive sentences are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import jobs, toxicity
from blotter.llm.abuse_grammar import Lexicon, score_clauses
from blotter.llm.corpus import read_table
from blotter.llm.transducers import Transducer
from tests.builders import frame
from tests.comparing import collect_tuples, values
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_prose

LABELS_SCHEMA = "doc_id bigint, label int"


def weights(*texts: str) -> list[float]:
    return score_clauses(pa.array(texts), Lexicon()).total.tolist()


def test_composition_chains_transducers_and_multiplies_weights():
    parity = Transducer(
        0, lambda state, bit: (state ^ bit, state ^ bit, 0.5 if bit else 1.0)
    )
    repeats = Transducer(
        None, lambda prev, bit: (bit, bit, 3.0 if bit == prev else 1.0)
    )
    assert (
        parity.then(repeats).tabulate([0, 1]).weight([1, 0, 0, 1, 1]) == 0.5**3 * 3.0**2
    )


def test_insult_weight_depends_on_clause_context():
    scores = weights(
        "You stupid idiot",
        "You are an idiot.",
        "What an idiot.",
        "He said you are an idiot.",
        "You aren't an idiot.",
        "You are kind.",
    )
    assert scores == sorted(set(scores), reverse=True) and scores[-1] == 0


@pytest.mark.parametrize(
    "text, weight",
    [
        ("I will kill you", 1.5),
        ("Kill the process", 0),
        ("I would never hurt you", 0.075),
        ("The sign read “you idiot”", 0.1),
        ("“Fine.” You idiot", 1),
        ("Not now. You idiot", 1),
        ("It is not late but you are a moron", 1),
        ("Thank you\nkill the lights", 0),
        ("You idiot! You idiot!", 2),
    ],
)
def test_scopes_end_at_clause_boundaries(text, weight):
    assert weights("you not", text, "kill") == pytest.approx([0, weight, 0])


def test_predicts_held_out_toxicity_labels(spark, medium_data):
    labels = read_table(spark, medium_data, "labels")
    scores = jobs.toxicity_scores(spark, medium_data)
    rows = collect_tuples(
        scores.where("held_out").join(labels, "doc_id"), ["toxic", "predicted"]
    )
    recall, specificity = (
        np.mean([predicted == k for label, predicted in rows if label == k])
        for k in (1, 0)
    )
    assert recall >= 0.9 and specificity >= 0.95


def test_selects_repeated_terms_and_ignores_chance_cooccurrence():
    term_counts = {
        "repeated": {1: 3, 2: 3},
        "shared": {3: 1, 4: 1, 5: 1},
        "spammed": {6: 5000, 7: 1},
    }
    costs = {"repeated": 1.9, "shared": 0.0, "spammed": 1.9}
    candidates = {
        term: toxicity.CandidateTerm(*np.array(list(counts.items())).T, costs[term])
        for term, counts in term_counts.items()
    }
    assert toxicity.choose_terms(candidates) == ["repeated"]


def test_learns_unknown_insult_and_its_inflections_despite_duplicates(spark):
    def generate_abusive_text(seed: int) -> str:
        return f"{generate_prose(seed, 40)} zorblax{seed % 5} {generate_prose(-seed, 40)} zorblax{seed % 7}."

    rows = [
        (
            doc_id,
            generate_prose(doc_id) if doc_id % 6 else generate_abusive_text(doc_id),
        )
        for doc_id in range(300)
    ]
    duplicates = [(doc_id, rows[0][1]) for doc_id in range(300, 420, 6)]
    label_rows = [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows + duplicates]
    labels = frame(spark, LABELS_SCHEMA, [*label_rows, (None, 1)])
    model = toxicity.train(documents(spark, rows + duplicates), labels)
    assert {stem for stem in model.lexicon.stems if stem.startswith("z")} == {"zorbla"}
    unseen_texts = [
        f"{generate_prose(900, 30)} zorblaxen zorblaxi",
        generate_prose(901),
        generate_prose(0, 40),
    ]
    scores = values(
        toxicity.score(documents(spark, enumerate(unseen_texts)), model), "score"
    )
    assert scores[0] > 0.5 > 0.3 > max(scores[1:])


def test_scores_edge_case_rows_without_labels(spark, odd_docs, no_docs):
    model = toxicity.train(odd_docs, frame(spark, LABELS_SCHEMA, [(6, None)]))
    assert model == toxicity.ToxicityModel()
    trailing_abuse_row = (
        30,
        generate_prose(30, words=60_000) + " I will hurt you, you moron.",
    )
    scores = collect_tuples(
        toxicity.score(documents(spark, [*EDGE_CASE_ROWS, trailing_abuse_row]), model)
    )
    assert [(doc_id, score > 0.3) for doc_id, score, *_ in scores] == [
        *((doc_id, False) for doc_id, _ in EDGE_CASE_ROWS),
        (30, True),
    ]
    assert collect_tuples(toxicity.score(no_docs, model)) == []
