"""Fixtures for the training-data operators."""

from __future__ import annotations

import pytest
import tiktoken

from blotter.llm import bpe
from tests.llm.texts import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks()


@pytest.fixture(scope="session")
def library_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
