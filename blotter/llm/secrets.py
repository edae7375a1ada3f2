"""Detect and redact credentials using native Spark expressions.

Three regex patterns match well-known formats. Any other long token is flagged if it is much more
likely under a character-level Markov model of random strings than under one of normal identifiers.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.corpus import null_to_empty
from blotter.llm.expressions import indices, let, extract_matches, prefix_scan


class SecretPattern(NamedTuple):
    """A regex whose trailing `group` captures a secret of at least `min_chars` characters."""

    pattern: str
    group: int
    min_chars: int


BASE_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=8,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]+", group=0, min_chars=16),
    "hex": SecretPattern(r"[0-9a-f]{32,}", group=0, min_chars=32),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*BASE_PATTERNS, RANDOM_KIND)

_ALPHABET = sorted(string.ascii_letters + string.digits + "+/_-")
_TOKEN_CHAR_CLASS = "[A-Za-z0-9+/_-]"
_CANDIDATE_PATTERN = SecretPattern(
    f"(?<!{_TOKEN_CHAR_CLASS}){_TOKEN_CHAR_CLASS}{{16,}}", group=0, min_chars=16
)
_MIN_CODE_POINT = ord(_ALPHABET[0])
_NUM_CODE_POINTS = ord(_ALPHABET[-1]) - _MIN_CODE_POINT + 1
# Store log ratios as integer thousandths of a nat so that sums are platform-independent.
_UNITS_PER_NAT = 1000

# Common source code words, used to generate synthetic identifiers for training.
_CODE_WORDS = """
    account action adapter address application array async attribute backup batch binary block
    buffer builder cache callback channel check child class client column command common component
    config connection content context controller count create current cursor customer data default
    delete device document download element engine error event example exception execute export
    factory field file filter format function get global graph group handler header helper http
    image index initial input instance item java job json key label layout length library limit list
    load local logger manager map max message method model module name network next node number
    object offset option order output package page parser path payload policy process project
    provider proxy public query queue quick range reader record request resource response result
    row schema search server service session set size source start state status stream string
    system table task test text thread time type update user util value version view window with
    worker writer xml year zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. non-random) for each character bigram.

    A token is classified as random if its ratios sum to at least `min_nats` and average at least
    `min_nats_per_char` per character.
    """

    ratios: Sequence[int]
    min_nats: float = 16.0
    min_nats_per_char: float = 0.8

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in nats, of a token over the model's alphabet."""
        ratio_table = F.split(F.lit(",".join(map(str, self.ratios))), ",").cast(
            "array<int>"
        )

        def sum_ratios(codes: Column) -> Column:
            def add_bigram(acc: Column, i: Column) -> Column:
                return acc + ratio_table[codes[i] * _NUM_CODE_POINTS + codes[i + 1]]

            return F.aggregate(
                indices(F.size(codes) - 1), F.lit(0).cast("long"), add_bigram
            )

        codes = F.transform(
            F.split(token, ""), lambda char: F.ascii(char) - _MIN_CODE_POINT
        )
        return let(codes, sum_ratios) / _UNITS_PER_NAT

    def is_random(self, token: Column) -> Column:
        """Return whether the token's log-likelihood ratio meets both thresholds."""
        threshold = F.greatest(
            F.lit(self.min_nats), F.length(token) * self.min_nats_per_char
        )
        return self.log_ratio(token) >= threshold


def build_training_samples(
    docs: DataFrame, max_documents: int = 2000, samples_per_style: int = 4000
) -> DataFrame:
    """Build training rows (`sample`, `is_random`) for use when no labelled secrets are available.

    Positive samples are digests in common encodings. Negative samples are identifiers in common
    naming styles, plus words from up to `max_documents` documents to cover the corpus's languages.
    Each encoding and naming style gets `samples_per_style` synthetic samples.
    """
    seeds = docs.sparkSession.range(samples_per_style)
    sampled_ids = (
        docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    )
    words = extract_matches(
        "text", f"(?<!{_TOKEN_CHAR_CLASS})[A-Z]?[a-z]{{6,}}+(?!{_TOKEN_CHAR_CLASS})"
    )
    corpus_words = texts.select(F.explode(words).alias("word")).distinct()
    sources = (
        (seeds, _generate_random_strings(F.col("id")), True),
        (seeds, _generate_identifiers(F.col("id")), False),
        (corpus_words, [F.col("word"), F.upper("word")], False),
    )
    sample_dfs = (
        df.select(
            F.explode(F.array(*exprs)).alias("sample"), F.lit(label).alias("is_random")
        )
        for df, exprs, label in sources
    )
    return reduce(DataFrame.unionByName, sample_dfs)


def train(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on all (`sample`, `is_random`) rows, ignoring rows with nulls.

    Only bigram counts, one per bigram and class, are collected to the driver. With no samples, the
    two models are identical and no token is classified as random.
    """
    bigrams = F.explode(
        extract_matches("sample", f"(?=({_TOKEN_CHAR_CLASS}{{2}}))", group=1)
    ).alias("pair")
    count_rows = (
        samples.select("is_random", bigrams)
        .groupBy("is_random", "pair")
        .count()
        .collect()
    )
    counts = Counter({(label, bigram): count for label, bigram, count in count_rows})
    totals = Counter()
    for (label, bigram), count in counts.items():
        totals[label, bigram[0]] += count

    def likelihood(label: bool, bigram: str) -> float:
        return (counts[label, bigram] + 1) / (totals[label, bigram[0]] + len(_ALPHABET))

    characters = [chr(_MIN_CODE_POINT + code) for code in range(_NUM_CODE_POINTS)]
    all_bigrams = (first + second for first in characters for second in characters)
    ratios = (
        math.log(likelihood(True, pair) / likelihood(False, pair))
        for pair in all_bigrams
    )
    return RandomnessModel([round(ratio * _UNITS_PER_NAT) for ratio in ratios])


def find_secrets(
    docs: DataFrame, model: RandomnessModel, whole_matches: bool = False
) -> DataFrame:
    """Return `doc_id` and the secret `spans` (`kind`, `start`, `end`) of each document.

    Scans the full text without a shuffle. Offsets are zero-based, end-exclusive and measured in
    code points. Spans are sorted by start, then in `SECRET_KINDS` order. Spans of different kinds
    may overlap, but model detections that duplicate a pattern match are dropped.

    Null or empty text has no spans. Null ids and duplicate rows are preserved, and empty input
    produces empty output. An assignment's span covers only its value, unless `whole_matches` is
    set, in which case it starts at the key name.
    """

    def with_kind_name(span: Column) -> Column:
        kind = F.array(*map(F.lit, SECRET_KINDS))[span["kind"]].alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    spans = _find_spans(null_to_empty("text"), model, F.length, whole_matches)
    return docs.select("doc_id", F.transform(spans, with_kind_name).alias("spans"))


def redact(
    docs: DataFrame,
    model: RandomnessModel,
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace secrets in `text` with `placeholder`, merging overlapping spans.

    If `length_column` is present, it is recomputed for each redacted text. Rows without secrets
    (including null texts) and all other columns are returned unchanged.
    """
    text, doc = F.col("text"), F.col("doc")
    columns = {**{name: doc[name] for name in docs.columns}, "text": text}
    if length_column in columns:
        length = F.length(text).cast(docs.schema[length_column].dataType)
        columns[length_column] = F.when(text != doc["text"], length).otherwise(
            doc[length_column]
        )
    redacted = _redact_text(text, model, placeholder)
    redacted_df = docs.select(F.struct("*").alias("doc"), redacted.alias("text"))
    return redacted_df.select(*(column.alias(name) for name, column in columns.items()))


def _redact_text(text: Column, model: RandomnessModel, placeholder: str) -> Column:
    def replace_spans(spans: Column) -> Column:
        def join_segments(bound: Column) -> Column:
            def slice_bytes(start: Column, end: Column) -> Column:
                return bound["bytes"].substr(start + 1, end - start).cast("string")

            def segment_before(span: Column, i: Column) -> Column:
                prev_end = F.coalesce(F.get(bound["reach"], i - 1), F.lit(0))
                return F.when(
                    (i == 0) | (span["start"] > prev_end),
                    slice_bytes(prev_end, span["start"]),
                )

            tail = slice_bytes(
                F.element_at(bound["reach"], -1), F.length(bound["bytes"])
            )
            return F.concat_ws(placeholder, F.transform(spans, segment_before), tail)

        # Slicing by byte offset takes constant time, while slicing by code point scans the text.
        running_max_end = prefix_scan(spans["end"], F.greatest).alias("reach")
        redacted = let(
            F.struct(text.cast("binary").alias("bytes"), running_max_end), join_segments
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return let(_find_spans(null_to_empty(text), model, F.octet_length), replace_spans)


def _find_spans(
    text: Column,
    model: RandomnessModel,
    length_fn: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return sorted (`start`, `kind` index, `end`) spans, with offsets in `length_fn` units."""

    def unpack_spans(spans: Column, kind: Column) -> Column:
        def to_struct(span: Column) -> Column:
            start = F.shiftright(span, 32)
            end = start + span.bitwiseAND((1 << 32) - 1)
            return F.struct(start, kind, end).cast(
                "struct<start: int, kind: int, end: int>"
            )

        return F.transform(spans, to_struct)

    def maybe_expand(spans: Column, spec: SecretPattern) -> Column:
        if not (whole_matches and spec.group):
            return spans
        full_spans = _locate_matches(text, spec, length_fn, whole_matches=True)
        return F.when(F.size(spans) > 0, full_spans).otherwise(spans)

    def add_random_spans(base_spans: Column) -> Column:
        random_spans = _locate_matches(
            text, _CANDIDATE_PATTERN, length_fn, model.is_random
        )
        spans = (
            maybe_expand(base_spans[i], spec)
            for i, spec in enumerate(BASE_PATTERNS.values())
        )
        by_kind = F.array_append(
            F.array(*spans), F.array_except(random_spans, F.flatten(base_spans))
        )
        return F.sort_array(F.flatten(F.transform(by_kind, unpack_spans)))

    base_spans = [
        _locate_matches(text, spec, length_fn) for spec in BASE_PATTERNS.values()
    ]
    return let(F.array(*base_spans), add_random_spans)


def _locate_matches(
    text: Column,
    spec: SecretPattern,
    length_fn: Callable[[Column], Column],
    predicate: Callable[[Column], Column] | None = None,
    whole_matches: bool = False,
) -> Column:
    """Locate a pattern's accepted secrets, or their full matches, packed as start * 2**32 + length.

    Spark does not expose match offsets, so they are derived from a cumulative sum of match and gap
    lengths. This only runs for the few texts that contain a secret. Spans store the length because
    Spark's set functions hash a long by XORing its halves, where a start and end would cancel out.
    """

    def accepted_length(secret: Column) -> Column:
        is_long = F.length(secret) >= spec.min_chars
        return F.when(
            is_long & predicate(secret) if predicate else is_long, F.length(secret)
        )

    def match_length(secret_length: Column, match: Column) -> Column:
        return F.when(secret_length.isNotNull(), F.length(match))

    def pack_spans(lengths: Column) -> Column:
        gaps = F.slice(F.split(text, spec.pattern), 1, F.size(lengths))
        deltas = F.zip_with(
            gaps,
            extract_matches(text, spec.pattern),
            lambda g, m: length_fn(g) + length_fn(m),
        )
        span_lengths = lengths
        if whole_matches:
            span_lengths = F.zip_with(
                lengths, extract_matches(text, spec.pattern), match_length
            )
        spans = F.zip_with(
            prefix_scan(deltas),
            span_lengths,
            lambda end, n: F.shiftleft((end - n).cast("long"), 32) + n,
        )
        has_secret = F.exists(lengths, lambda length: length.isNotNull())
        return F.when(has_secret, F.array_compact(spans)).otherwise(
            F.array().cast("array<long>")
        )

    return let(
        F.transform(extract_matches(text, spec.pattern, spec.group), accepted_length),
        pack_spans,
    )


def _generate_random_strings(seed: Column) -> list[Column]:
    digest = F.sha2(seed.cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    base62 = F.translate(base64, "+/=", "")
    url_safe = F.translate(base64, "+/", "-_")
    return [
        digest,
        F.upper(digest),
        base64,
        url_safe,
        base62,
        F.lower(base62),
        F.upper(base62),
    ]


def _generate_identifiers(seed: Column) -> list[Column]:
    def random_int(salt: int, limit: int) -> Column:
        return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(limit)).cast("int")

    vocabulary = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    words = [vocabulary[random_int(salt, len(_CODE_WORDS))] for salt in range(4)]
    numbers = [random_int(salt, 10_000).cast("string") for salt in range(4, 8)]
    return [
        F.concat(words[0], *map(F.initcap, words[1:])),
        F.concat(*map(F.initcap, words[:3]), random_int(8, 100).cast("string")),
        *(F.concat_ws(separator, *words, numbers[0]) for separator in "_-/"),
        F.upper(F.concat_ws("_", *words)),
        F.concat_ws("-", *numbers, words[0]),
    ]
