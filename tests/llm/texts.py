"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = "row doc copy score label words spans fingerprint token_ids shard digest _salt".split()


def generate_prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no passages."""
    rng = Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    ]
    sentences = (
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, words, 10)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Üb3r 株式会社 😀\x00 a b\x1c c's"),
    (6, generate_prose(6)),
    (6, generate_prose(6)),
    (6, generate_prose(7)),
    (None, generate_prose(8)),
    (None, None),
    (-9, generate_prose(9, words=70_000)),
    (2**63 - 1, "x" * 20_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, plus null and conflicting columns."""
    return add_conflicting_columns(frame(spark, "doc_id bigint, text string", rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which every operator must tolerate."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return df.withColumns({"n_chars": F.lit(None).cast("bigint"), **extra_columns})
