"""An interpretable, rule-based quality classifier evaluated with native Spark expressions.

Implements RuleFit from Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008):
rules are extracted from the paths of shallow boosted trees, and lasso selects a sparse subset.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.corpus import sample_labelled_docs, null_to_empty
from blotter.llm.expressions import (
    WORD_PATTERN,
    let,
    logistic,
    extract_matches,
    occurrences,
    safe_divide,
    non_blank_lines,
)
from blotter.llm.regression import fit_logistic, probability

_ROWS_PER_TREE = 4000
_MIN_LEAF_ROWS = 2
_LEARNING_RATE = 1.0

Values = TypeVar("Values", Column, np.ndarray)


def compute_text_features(text: Column, words: Column) -> dict[str, Column]:
    """Return the language-independent text features available to the rules."""
    n_words = F.size(words)
    n_chars = F.length(text)
    lines = non_blank_lines(text)
    consecutive_repeats = F.filter(words, lambda word, i: word == F.get(words, i - 1))
    return {
        "n_words": n_words.cast("double"),
        "chars_per_word": safe_divide(n_chars, n_words),
        "distinct_word_share": safe_divide(F.size(F.array_distinct(words)), n_words),
        "stutter_share": safe_divide(F.size(consecutive_repeats), n_words),
        "symbols_per_word": safe_divide(
            occurrences(text, r"[#*$%&|<>{}\[\]\\^~=_]"), n_words
        ),
        "exclamations_per_word": safe_divide(occurrences(text, r"[!?]"), n_words),
        "stops_per_word": safe_divide(occurrences(text, r"[.,;:](?!\S)"), n_words),
        "upper_case_share": safe_divide(occurrences(text, r"\p{Lu}"), n_chars),
        "digit_share": safe_divide(occurrences(text, r"[0-9]"), n_chars),
        "words_per_line": safe_divide(n_words, occurrences(text, r"\n") + 1),
        "distinct_line_share": let(
            lines, lambda x: safe_divide(F.size(F.array_distinct(x)), F.size(x))
        ),
    }


class Condition(NamedTuple):
    """A threshold test on one feature: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, features: Mapping[str, Values]) -> Values:
    """Return whether all conditions hold. Accepts arrays for training and columns for scoring."""
    predicates = (
        (features[name] > threshold) == above for name, above, threshold in rule
    )
    return reduce(and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability of good quality, computing only the features the rules use."""
        used_features = {
            condition.statistic for rule in self.weights for condition in rule
        }

        def compute_log_odds(features: Column) -> Column:
            terms = (
                F.when(evaluate_rule(r, features), w).otherwise(0.0)
                for r, w in self.weights.items()
            )
            return sum(terms, F.lit(self.intercept))

        return logistic(
            let(_build_feature_struct(text, used_features), compute_log_odds)
            if used_features
            else F.lit(self.intercept)
        )

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    n_trees: int = 40,
    max_depth: int = 3,
    lasso: float = 0.5,
) -> RuleEnsemble:
    """Fit a rule ensemble on up to `max_rows` documents in `labels` (`doc_id`, `label` 0 or 1).

    Features are collected to the driver; the text stays on the executors. Without usable labels
    every score is 0.5. With only one class, every score is close to that class's label.
    """
    features_df = sample_labelled_docs(docs, labels, max_rows).select(
        "doc_id", _build_feature_struct("text").alias("values"), "label"
    )
    table = (
        features_df.distinct()
        .orderBy("doc_id", "values", "label")
        .limit(max_rows)
        .toArrow()
    )
    feature_structs = table["values"].combine_chunks()
    features = {
        field.name: feature_structs.field(field.name).to_numpy()
        for field in feature_structs.type
    }
    is_good = table["label"].to_numpy() == 1

    rules = sorted(
        set(_generate_boosted_rules(features, is_good, n_trees, max_depth)),
        key=lambda r: (len(r), r),
    )
    # Deduplicate rules that match the same rows, keeping the shortest.
    unique_rules: dict[bytes, Rule] = {}
    for rule in rules:
        unique_rules.setdefault(
            np.packbits(evaluate_rule(rule, features)).tobytes(), rule
        )
    rule_matches = np.array(
        [evaluate_rule(rule, features) for rule in unique_rules.values()], bool
    )
    intercept, *weights = fit_logistic(
        rule_matches.reshape(len(unique_rules), len(table)).T, is_good, lasso
    )
    nonzero_weights = {
        rule: float(weight)
        for rule, weight in zip(unique_rules.values(), weights)
        if weight
    }
    return RuleEnsemble(float(intercept), nonzero_weights)


def score(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return `doc_id` and `score` for each row's full text, without a shuffle or Python UDF.

    Null text is scored as empty text, whose features are all 0. Null ids and duplicate rows are
    preserved. Empty input returns an empty DataFrame.
    """
    return docs.select("doc_id", model.score("text").alias("score"))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, with their columns unchanged."""
    return docs.where(model.score("text") >= threshold)


def _build_feature_struct(
    text: Column | str, feature_names: set[str] | None = None
) -> Column:
    """Build a struct of the named features, or of all features by default."""

    def build_struct(words: Column) -> Column:
        features = compute_text_features(null_to_empty(text), words)
        return F.struct(
            *(features[name].alias(name) for name in sorted(feature_names or features))
        )

    return let(extract_matches(null_to_empty(text), WORD_PATTERN), build_struct)


def _generate_boosted_rules(
    features: Mapping[str, np.ndarray],
    is_good: np.ndarray,
    n_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield the path to each non-root node as a rule."""
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(is_good))

    def grow_tree(
        path: Rule, row_indices: np.ndarray, residuals: np.ndarray
    ) -> Iterator[Rule]:
        candidate_features = rng.permutation(sorted(features))[
            : len(features) // 2
        ].tolist()
        splits = [
            (
                *_find_best_split(features[name][row_indices], residuals[row_indices]),
                name,
            )
            for name in candidate_features
        ]
        gain, threshold, name = max(splits)
        if len(path) == max_depth or gain <= 0:
            log_odds[evaluate_rule(path, features) if path else ...] += (
                _LEARNING_RATE * residuals[row_indices].mean()
            )
            return
        for above in (False, True):
            branch = (*path, Condition(name, above, threshold))
            yield tuple(sorted(branch))
            yield from grow_tree(
                branch,
                row_indices[(features[name][row_indices] > threshold) == above],
                residuals,
            )

    for _ in range(n_trees if 0 < is_good.sum() < len(is_good) else 0):
        sample_indices = rng.integers(
            len(is_good), size=min(len(is_good), _ROWS_PER_TREE)
        )
        yield from grow_tree((), sample_indices, is_good - probability(log_odds))


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the gain and threshold of the split that most reduces squared error."""
    order = np.argsort(values, kind="stable")
    values, n_rows = values[order], len(values)
    n_left = np.arange(1, n_rows)
    gains = (
        np.cumsum(residuals[order] - residuals.mean())[:-1] ** 2
        * n_rows
        / (n_left * (n_rows - n_left))
    )
    is_valid_split = (values[:-1] < values[1:]) & (
        np.minimum(n_left, n_rows - n_left) >= _MIN_LEAF_ROWS
    )
    gains = np.where(is_valid_split & (gains > 1e-9), gains, 0.0)
    if not gains.any():
        return 0.0, 0.0
    best_index = gains.argmax()
    return float(gains[best_index]), float(values[best_index : best_index + 2].mean())
