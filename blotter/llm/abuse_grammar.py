"""A weighted grammar for scoring abusive clauses, composed from five finite-state transducers.

An insult scores highest when it targets someone ("you idiot"), lower when it has no target, and
lowest when it is negated ("you are not an idiot") or in reported speech ("he called me an idiot").
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.strings import split_words
from blotter.llm.transducers import ArcTable, Transducer


class TokenKind(IntEnum):
    """Word and punctuation classes that form the grammar's input alphabet."""

    OTHER = 0
    INSULT = 1
    THREAT = 2
    TARGET = 3
    NEGATION = 4
    REPORT = 5
    QUOTE = 6
    END = 7


# English vocabulary for each token kind.
_ENGLISH_WORDS = {
    TokenKind.INSULT: "asshole bastard cretin disgusting dumb idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum stupid worthless",
    TokenKind.THREAT: "beat choke destroy hurt kill murder punch shoot slap smash stab strangle",
    TokenKind.TARGET: "her him them u you your yourself yourselves",
    TokenKind.NEGATION: "cannot hardly neither never no nobody nor not",
    TokenKind.REPORT: "alleged called claimed quoted reported said says shouted told wrote",
    TokenKind.END: "but however",
}
_PUNCTUATION_KINDS = {**dict.fromkeys(".!?;\n", TokenKind.END), '"': TokenKind.QUOTE}
# Expand contractions, normalize curly quotes, and move a closing quote inside its clause.
_NORMALIZATION_RULES = {"(?i)n['’]t": " not", "[“”]": '"', '([.!?])"': r'"\1'}

_NEGATION_WINDOW = 3
_NEGATED, _REPORTED = 0.05, 0.1
_UNTARGETED_WEIGHTS = {TokenKind.INSULT: 0.5, TokenKind.THREAT: 0.0}
_THREAT_WEIGHT = 1.5
_MAX_INSULTS = 3


@dataclass(frozen=True)
class Lexicon:
    """Maps words to token kinds. An unclassified word starting with one of `stems` is an insult."""

    words: Mapping[str, TokenKind] = field(
        default_factory=lambda: {
            word: kind
            for kind, vocab in _ENGLISH_WORDS.items()
            for word in vocab.split()
        }
    )
    stems: frozenset[str] = frozenset()

    def classify(self, tokens: pa.Array) -> np.ndarray:
        """Return the `TokenKind` of each lowercased word or punctuation mark."""
        encoded = tokens.dictionary_encode()
        vocab = {**self.words, **_PUNCTUATION_KINDS}
        vocab_indices = pc.index_in(
            encoded.dictionary, pa.array(vocab.keys())
        ).fill_null(len(vocab))
        kinds = np.array([*vocab.values(), TokenKind.OTHER], np.uint8)[
            vocab_indices.to_numpy()
        ]
        for length in set(map(len, self.stems)):
            prefixes = pc.utf8_slice_codeunits(encoded.dictionary, 0, length)
            has_stem = pc.is_in(prefixes, pa.array(self.stems)).to_numpy(
                zero_copy_only=False
            )
            kinds[has_stem & (kinds == TokenKind.OTHER)] = TokenKind.INSULT
        return kinds[encoded.indices.to_numpy()]


class ClauseScores(NamedTuple):
    """Per-text word count, matching clause count, and total and maximum clause weight."""

    n_words: np.ndarray
    n_clauses: np.ndarray
    total: np.ndarray
    strongest: np.ndarray


def score_clauses(texts: pa.Array, lexicon: Lexicon) -> ClauseScores:
    """Score the clauses of each text. Only clauses with an insult or threat can score above zero."""
    if pc.any(pc.match_substring_regex(texts, "['’\"“”]")).as_py():
        for pattern, replacement in _NORMALIZATION_RULES.items():
            texts = pc.replace_substring_regex(texts, pattern, replacement)
    tokens = split_words(texts, "".join(_PUNCTUATION_KINDS).encode())
    text_offsets = tokens.offsets.to_numpy()
    kinds = np.insert(lexicon.classify(tokens.values), text_offsets[1:], TokenKind.END)
    text_offsets = text_offsets + np.arange(len(text_offsets))

    clause_offsets = np.append(0, np.flatnonzero(kinds == TokenKind.END) + 1)
    trigger_indices = np.flatnonzero(
        (kinds == TokenKind.INSULT) | (kinds == TokenKind.THREAT)
    )
    clause_indices = np.unique(
        np.searchsorted(clause_offsets, trigger_indices, "right") - 1
    )
    starts = clause_offsets[clause_indices]
    ends = clause_offsets[clause_indices + 1]
    weights = np.array(
        [
            grammar().weight(kinds[start:end].tobytes())
            for start, end in zip(starts, ends)
        ]
    )
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    total_weights, max_weights = np.zeros((2, len(texts)))
    np.add.at(total_weights, text_indices, weights)
    np.maximum.at(max_weights, text_indices, weights)
    n_words = np.diff(text_offsets) - np.diff(
        np.searchsorted(clause_offsets, text_offsets)
    )
    n_clauses = np.bincount(text_indices[weights > 0], minlength=len(texts))
    return ClauseScores(n_words, n_clauses, total_weights, max_weights)


@cache
def grammar() -> ArcTable:
    """Build the composed transducer. A clause's score is the weight of its path through END."""
    negation = Transducer(0, _negation_transition)
    reported = Transducer((False, False), _reported_speech_transition)
    insult = Transducer((0.0, 0), _insult_transition)
    threat = Transducer(0.0, _threat_transition)
    composed = (
        negation.then(reported)
        .then(insult)
        .then(threat)
        .then(Transducer(False, _target))
    )
    return composed.tabulate([_Token(kind) for kind in TokenKind])


class _Token(NamedTuple):
    """A token and its weight multiplier, `force`. END tokens carry the clause's match weights."""

    kind: TokenKind
    force: float = 1.0
    insult: float = 0.0
    threat: float = 0.0


def _negation_transition(reach: int, token: _Token) -> tuple[int, _Token, float]:
    """Down-weight tokens in the window after a negation; `reach` is the remaining window size."""
    if token.kind in (TokenKind.NEGATION, TokenKind.END):
        return _NEGATION_WINDOW if token.kind == TokenKind.NEGATION else 0, token, 1.0
    if reach:
        return reach - 1, token._replace(force=token.force * _NEGATED), 1.0
    return 0, token, 1.0


def _reported_speech_transition(
    state: tuple[bool, bool], token: _Token
) -> tuple[tuple, _Token, float]:
    """Down-weight quoted tokens and the rest of a clause after a reporting verb."""
    is_reported, is_quoted = state
    if token.kind == TokenKind.END:
        return (False, False), token, 1.0
    next_state = (
        is_reported or token.kind == TokenKind.REPORT,
        is_quoted != (token.kind == TokenKind.QUOTE),
    )
    return (
        next_state,
        token._replace(force=token.force * _REPORTED) if any(state) else token,
        1.0,
    )


def _insult_transition(
    state: tuple[float, int], token: _Token
) -> tuple[tuple, _Token, float]:
    """Track a clause's highest-weighted insult, summing up to `_MAX_INSULTS` of equal weight."""
    force, count = state
    if token.kind == TokenKind.END:
        return (0.0, 0), token._replace(insult=force * count), 1.0
    if token.kind != TokenKind.INSULT or token.force < force:
        return state, token, 1.0
    return (
        (token.force, min(count + 1, _MAX_INSULTS) if token.force == force else 1),
        token,
        1.0,
    )


def _threat_transition(force: float, token: _Token) -> tuple[float, _Token, float]:
    """Track a clause's highest-weighted threat verb."""
    if token.kind == TokenKind.END:
        return 0.0, token._replace(threat=force * _THREAT_WEIGHT), 1.0
    return (
        max(force, token.force) if token.kind == TokenKind.THREAT else force,
        token,
        1.0,
    )


def _target(aimed: bool, token: _Token) -> tuple[bool, _Token, float]:
    """Emit the clause's total match weight at END, discounted if the clause has no target."""
    if token.kind != TokenKind.END:
        return aimed or token.kind == TokenKind.TARGET, token, 1.0
    match_weights = {TokenKind.INSULT: token.insult, TokenKind.THREAT: token.threat}
    return (
        False,
        token,
        sum(
            w if aimed else w * _UNTARGETED_WEIGHTS[kind]
            for kind, w in match_weights.items()
        ),
    )
