"""Quality filtering by weak supervision, using native Spark expressions and no labelled data.

Each rule is a labelling function that votes good, votes bad or abstains. Rule accuracies are
estimated from agreement between rules across the corpus, so no single rule can veto a document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.corpus import null_to_empty
from blotter.llm.expressions import (
    WORD_PATTERN,
    covered_length,
    indices,
    let,
    logistic,
    extract_matches,
    occurrences,
    safe_divide,
    non_blank_lines,
)
from blotter.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_REPEAT_WINDOW = 3
# A typical prose word: letters, with an optional leading capital and trailing punctuation.
_PLAIN_WORD_PATTERN = (
    r"""(?<!\S)["'(]?\p{L}\p{Ll}*+[\p{Ll}\p{Lo}\p{M}'’-]*+[.,;:!?]?["')]?(?!\S)"""
)
_SENTENCE_END_PATTERN = r"""[.!?](?<=[\p{Ll}\p{Lo}].)["')]?(?!\S)"""

# Vote patterns are counted on the executors; 12 rules produce at most 3**12 patterns to collect.
_MAX_RULES = 12
# Pseudo-count of documents used to smooth each estimate away from 0 and 1.
_PRIOR_DOCUMENTS = 4
_PRIOR_ACCURACY = 0.8
_PRIOR_GOOD_SHARE = 0.7
_MAX_ITERATIONS = 200


def standard_rules() -> dict[str, Column]:
    """Return the default voting rules over the columns of `compute_text_metrics`.

    Prose indicators can vote good or bad. Defect checks only vote bad or abstain.
    """
    plain_word_ratio = safe_divide("n_plain_words", "n_words")
    sentences_per_word = safe_divide("n_sentences", "n_words")
    non_letter_ratio = safe_divide("n_non_letters", "word_chars")
    mean_word_length = safe_divide("word_chars", "n_words")
    return {
        "plain_words": _vote(good=plain_word_ratio >= 0.8, bad=plain_word_ratio < 0.6),
        "letters": _vote(good=non_letter_ratio <= 0.08, bad=non_letter_ratio > 0.2),
        "sentences": _vote(
            good=sentences_per_word.between(0.04, 0.3), bad=sentences_per_word < 0.005
        ),
        "symbols": _vote(bad=safe_divide("n_symbols", "n_words") > 0.1),
        "word_length": _vote(bad=~mean_word_length.between(3, 10)),
        "letterless_words": _vote(
            bad=safe_divide("n_letterless_words", "n_words") > 0.2
        ),
        "shouting": _vote(bad=safe_divide("n_upper_case", "word_chars") > 0.3),
        "repeated_lines": _vote(bad=safe_divide("n_dup_lines", "n_lines") > 0.3),
        "repeated_words": _vote(bad=safe_divide("n_repeat_words", "n_words") > 0.3),
    }


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: Sequence[float]

    def log_odds(self, votes: Sequence[Column] | Sequence[int]) -> Column | float:
        """Return the log-odds of good quality, assuming rule errors are independent."""
        weighted_votes = (
            vote * _logit(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )
        return sum(weighted_votes, _logit(self.good_share))


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the counts the rules use, computed on the full text without a shuffle.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    the words covered by any repeated word trigram, including its first occurrence.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": occurrences(text, r"[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, F.col("hashed")),
        "n_lines": F.size(lines),
        "n_plain_words": occurrences(text, _PLAIN_WORD_PATTERN),
        "n_letterless_words": occurrences(text, r"(?<!\S)[^\s\p{L}]++(?!\S)"),
        "n_sentences": occurrences(text, _SENTENCE_END_PATTERN),
        "n_non_letters": occurrences(text, r"[^\p{L}\s\p{M}]"),
        "n_upper_case": occurrences(text, r"\p{Lu}"),
    }
    return (
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .withColumns(
            {
                "words": extract_matches(text, WORD_PATTERN),
                "lines": non_blank_lines(text),
            }
        )
        .withColumn("hashed", _hash_windows(words))
        .select(
            "doc_id",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote pattern.

    Accuracies are clamped to at least 0.5 so that the good and bad classes cannot swap.
    """
    model = LabelModel(_PRIOR_GOOD_SHARE, [_PRIOR_ACCURACY] * n_rules)
    for _ in range(_MAX_ITERATIONS):
        expected_good, expected_correct, vote_counts = (
            0.0,
            [0.0] * n_rules,
            [0] * n_rules,
        )
        for votes, count in pattern_counts.items():
            posterior = 0.5 + 0.5 * math.tanh(model.log_odds(votes) / 2)
            expected_good += count * posterior
            for rule_index, vote in enumerate(votes):
                if vote != ABSTAIN:
                    expected_correct[rule_index] += count * (
                        posterior if vote == GOOD else 1 - posterior
                    )
                    vote_counts[rule_index] += count
        accuracies = [
            max(_smoothed_rate(*counts, _PRIOR_ACCURACY), 0.5)
            for counts in zip(expected_correct, vote_counts)
        ]
        good_share = _smoothed_rate(
            expected_good, sum(pattern_counts.values()), _PRIOR_GOOD_SHARE
        )
        delta = math.dist(
            [good_share, *accuracies], [model.good_share, *model.accuracies]
        )
        model = LabelModel(good_share, accuracies)
        if delta < 1e-7:
            break
    return model


def classify_documents(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    threshold: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return `doc_id`, `BASE_COUNTS`, `base_failed`, `kept`, `quality` and `objections` per row.

    `quality` is the posterior probability of good quality and `objections` lists the rules that
    voted bad. A document is kept if `quality` is at least `threshold` and it passes the base length
    and repetition checks. The input is scanned once, and the model is fitted on all documents.

    Null or empty text has no words and fails the base checks. Null ids and duplicate rows are
    preserved. Empty input returns an empty DataFrame.
    """
    rules = standard_rules() if rules is None else rules
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"there must be 1 to {_MAX_RULES} rules")
    metrics_df = materialize(compute_text_metrics(docs))
    votes = [F.coalesce(rule, F.lit(ABSTAIN)) for rule in rules.values()]
    pattern_counts = metrics_df.groupBy(F.array(*votes)).count().collect()
    model = fit_label_model(
        {tuple(pattern): count for pattern, count in sorted(pattern_counts)}, len(rules)
    )

    quality = logistic(model.log_odds(votes))
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    failed_rules = (F.when(vote == BAD, name) for name, vote in zip(rules, votes))
    return metrics_df.select(
        "doc_id",
        *BASE_COUNTS,
        base_failed.alias("base_failed"),
        (~base_failed & (quality >= threshold)).alias("kept"),
        quality.alias("quality"),
        F.concat_ws(",", *failed_rules).alias("objections"),
    )


def _vote(bad: Column, good: Column | None = None) -> Column:
    bad_vote = F.when(bad, BAD)
    return (bad_vote if good is None else bad_vote.when(good, GOOD)).otherwise(ABSTAIN)


def _hash_windows(words: Column) -> Column:
    """Return sorted longs, one per n-gram: hash in the high 32 bits, start index in the low 32."""

    def hash_ngrams(bound_words: Column) -> Column:
        def hash_ngram(start: Column) -> Column:
            ngram_words = (
                bound_words[start + offset] for offset in range(_REPEAT_WINDOW)
            )
            return F.shiftleft(F.xxhash64(*ngram_words), 32).bitwiseOR(start)

        return F.transform(
            indices(F.size(bound_words) - _REPEAT_WINDOW + 1), hash_ngram
        )

    return F.sort_array(let(words, hash_ngrams))


def _count_repeated_words(words: Column, ngram_hashes: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Hashes filter out the many unique n-grams, and the remaining candidates are compared exactly.
    """

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            previous_key = key(F.get(entries, i - 1))
            next_key = key(F.get(entries, i + 1))
            return (key(entry) == previous_key) | (key(entry) == next_key)

        return F.filter(entries, is_duplicate)

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND((1 << 32) - 1).cast("int")
        ngram_words = (words[start + offset] for offset in range(_REPEAT_WINDOW))
        return F.struct(
            F.concat_ws(" ", *ngram_words).alias("window"), start.alias("start")
        )

    candidates = F.transform(
        find_duplicates(ngram_hashes, lambda entry: F.shiftright(entry, 32)),
        resolve_ngram,
    )
    repeated_ngrams = let(
        F.sort_array(candidates),
        lambda x: find_duplicates(x, lambda entry: entry["window"]),
    )
    return covered_length(F.sort_array(repeated_ngrams["start"]), F.lit(_REPEAT_WINDOW))


def _smoothed_rate(successes: float, trials: float, prior: float) -> float:
    return (successes + _PRIOR_DOCUMENTS * prior) / (trials + _PRIOR_DOCUMENTS)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
