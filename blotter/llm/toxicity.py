"""Score document toxicity from the clauses matched by the abuse grammar.

Labels are used both to extend the lexicon with corpus-specific insults in any language, and to
calibrate clause weights into a probability.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.abuse_grammar import TokenKind, Lexicon, score_clauses
from blotter.llm.corpus import sample_labelled_docs
from blotter.llm.expressions import let, logistic, extract_matches, safe_divide
from blotter.llm.regression import fit_logistic
from blotter.llm.tasks import map_texts
from blotter.operators.joins import lookup
from blotter.operators.ranking import first_per_key
from blotter.session import shuffle_partitions
from blotter.sources.scratch import materialize, temporary_steps

_CLAUSE_SCORES_SCHEMA = "n_words long, n_clauses long, total double, strongest double"
_STEM_LENGTHS = (4, 5, 6)
_STEM_WILDCARD = "*"
# Minimum ratio of a term's frequency in toxic documents to its frequency in clean ones.
_MIN_LIFT = 3.5
# Penalty for each clean document containing a term, assuming balanced classes.
_FALSE_POSITIVE_COST = 8.0
# Cap on the occurrences per toxic document that count towards a term's gain.
_MAX_OCCURRENCES = 4
# Decay factor applied to a toxic document's weight for each selected term it contains.
_EXPLAINED = 0.7
_MIN_GAIN = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon plus the logistic regression intercept and coefficients for `features`."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    weights: Sequence[float] = (-4.0, 1.5, 2.5, 0.8)


class CandidateTerm(NamedTuple):
    """A term's toxic document ids, per-document occurrence counts and false positive cost."""

    doc_ids: np.ndarray
    occurrences: np.ndarray
    cost: float


def features() -> list[Column]:
    """Return features for total clause weight, maximum clause weight and weight per 100 words."""
    return [
        F.log1p("total"),
        F.col("strongest"),
        F.sqrt(100 * safe_divide("total", "n_words")),
    ]


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 20_000
) -> ToxicityModel:
    """Fit a model on up to `max_rows` documents listed in `labels` (`doc_id`, `label` 0 or 1).

    At most `max_terms` words and stems are considered for the lexicon. If there are no usable
    labels, returns the default English-only model.
    """
    default = ToxicityModel()
    with temporary_steps():
        sample = materialize(
            _deduplicate_sample(sample_labelled_docs(docs, labels, max_rows))
        )
        terms = choose_terms(_find_candidate_terms(sample, max_terms))
        insults = {
            term: TokenKind.INSULT
            for term in terms
            if not term.endswith(_STEM_WILDCARD)
        }
        stems = frozenset(
            term.removesuffix(_STEM_WILDCARD) for term in terms if term not in insults
        )
        lexicon = Lexicon({**insults, **default.lexicon.words}, stems)
        features_df = _compute_clause_scores(sample, lexicon).select(
            "doc_id", "label", F.array(*features()).alias("values")
        )
        table = (
            features_df.distinct()
            .orderBy(*features_df.columns)
            .limit(max_rows)
            .toArrow()
        )
    values = (
        table["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(features()))
    )
    is_toxic = table["label"].to_numpy() == 1
    weights = fit_logistic(values, is_toxic, ridge=1.0, prior=default.weights)
    return ToxicityModel(lexicon, tuple(weights.tolist()))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `doc_id`, `score`, `n_clauses` and `clause_weight`, without a shuffle.

    Null or empty text matches no clauses and gets the lowest score. Null ids and duplicate rows are
    preserved, and empty input produces empty output.
    """
    intercept, *weights = model.weights
    log_odds = sum(
        (w * feature for w, feature in zip(weights, features())), F.lit(intercept)
    )
    return _compute_clause_scores(docs.select("doc_id", "text"), model.lexicon).select(
        "doc_id",
        logistic(log_odds).alias("score"),
        "n_clauses",
        F.col("total").alias("clause_weight"),
    )


def choose_terms(candidates: Mapping[str, CandidateTerm]) -> list[str]:
    """Greedily select terms by marginal gain, down-weighting toxic documents already covered.

    Real insults are selected first because they occur in more toxic documents and more often in
    each. That leaves little gain for benign words that a few toxic documents share by chance.
    """
    all_ids = np.unique(
        np.concatenate([[0], *(ids for ids, _, _ in candidates.values())])
    )
    doc_indices = {
        term: np.searchsorted(all_ids, ids) for term, (ids, _, _) in candidates.items()
    }
    doc_weights = np.ones(len(all_ids))

    def make_heap_entry(term: str) -> tuple[float, bool, int, str]:
        _, occurrences, cost = candidates[term]
        gain = (
            doc_weights[doc_indices[term]] @ np.minimum(occurrences, _MAX_OCCURRENCES)
            - cost
        )
        return -gain, term.endswith(_STEM_WILDCARD), -len(term), term

    def is_redundant(term: str, other: str) -> bool:
        adds_no_docs = _stem_covers_term(term, other) and len(doc_indices[term]) == len(
            doc_indices[other]
        )
        return _stem_covers_term(other, term) or adds_no_docs

    heap = [make_heap_entry(term) for term in candidates]
    selected = []
    heapify(heap)
    while heap and -heap[0][0] >= _MIN_GAIN:
        cached_entry = heappop(heap)
        term = cached_entry[-1]
        if any(is_redundant(term, other) for other in selected):
            continue
        if (current_entry := make_heap_entry(term)) != cached_entry:
            heappush(heap, current_entry)
        else:
            selected.append(term)
            doc_weights[doc_indices[term]] *= _EXPLAINED
    return selected


def _stem_covers_term(stem: str, term: str) -> bool:
    return stem.endswith(_STEM_WILDCARD) and term.startswith(
        stem.removesuffix(_STEM_WILDCARD)
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Deduplicate by the MinHash of five-word shingles, which near-duplicates usually share.

    Otherwise every word in a heavily duplicated toxic text would look like an insult.
    """

    def compute_minhash(words: Column) -> Column:
        def hash_shingle(_: Column, start: Column) -> Column:
            return F.xxhash64(
                *(F.get(words, (start + i) % F.size(words)) for i in range(5))
            )

        return F.array_min(F.transform(words, hash_shingle))

    hashed_df = sample.withColumn(
        "signature", let(F.split("text", " "), compute_minhash)
    )
    return first_per_key(hashed_df, ["signature", "label"], ["doc_id", "text"]).drop(
        "signature"
    )


def _find_candidate_terms(
    sample: DataFrame, max_terms: int
) -> dict[str, CandidateTerm]:
    """Find words, and stems shared by several words, that have high lift in toxic documents."""
    word = F.col("word")
    is_toxic = F.col("label") == 1
    prior_odds = sample.agg(
        (F.count_if(is_toxic) + 1) / (F.count_if(~is_toxic) + 1)
    ).first()[0]
    stems = (
        F.when(
            F.length(word) >= n, F.concat(F.left(word, F.lit(n)), F.lit(_STEM_WILDCARD))
        )
        for n in _STEM_LENGTHS
    )
    words = F.explode(extract_matches(F.lower("text"), r"[\p{L}\p{N}]+"))
    term_counts = (
        sample.repartition(shuffle_partitions(sample.sparkSession), "doc_id")
        .select("doc_id", "label", words.alias("word"))
        .select(
            "doc_id", "label", "word", F.explode(F.array(word, *stems)).alias("term")
        )
        .dropna()
        .groupBy("doc_id", "label", "term")
        .agg(
            F.count("*").alias("occurrences"),
            F.min(F.xxhash64(word)).alias("first"),
            F.max(F.xxhash64(word)).alias("last"),
        )
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    top_terms = (
        term_counts.groupBy("term")
        .agg(
            F.count_if(is_toxic).alias("toxic"),
            F.count_if(~is_toxic).alias("clean"),
            (F.min("first") != F.max("last")).alias("is_inflected"),
        )
        .where(
            (toxic_count >= 2) & (toxic_count >= _MIN_LIFT * prior_odds * clean_count)
        )
        .where(F.col("is_inflected") | ~F.col("term").endswith(_STEM_WILDCARD))
        .orderBy(F.desc("toxic"), "term")
        .limit(max_terms)
    )
    candidates = (
        lookup(term_counts.where(is_toxic), F.broadcast(top_terms), ["term"], "inner")
        .groupBy(
            "term", (_FALSE_POSITIVE_COST * prior_odds * clean_count).alias("cost")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("doc_id", "occurrences"))).alias(
                "uses"
            )
        )
        .toArrow()
    )
    return {
        term.as_py(): CandidateTerm(
            *(col.to_numpy() for col in postings.values.flatten()), cost.as_py()
        )
        for term, cost, postings in zip(*candidates.columns)
    }


def _compute_clause_scores(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    def score_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(column) for column in score_clauses(texts, lexicon)]

    return map_texts(df, score_batch, _CLAUSE_SCORES_SCHEMA)
