"""Test building training examples from chats and parsing them back. All turns are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import cycle, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from blotter.llm.chat import (
    ChatTemplate,
    build_examples,
    summarize_examples,
    round_trip,
)
from tests.builders import frame
from tests.comparing import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.texts import generate_prose, add_conflicting_columns

CHAT_ML = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")
TEXT_FRAGMENTS = [
    *"<turn> </turn> <say> <|im_end|> < /turn> & #60; #38; \\".split(),
    "\n😀",
]


def make_turns_df(spark, rows):
    return add_conflicting_columns(
        frame(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def reference_round_trip(rows: list[tuple]) -> list[tuple]:
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    normalized = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    normalized.sort(
        key=lambda row: (str(row[0]), row[1] is None, row[1] or 0, *row[2:])
    )
    expected = []
    for conv_id, group in groupby(normalized, lambda row: row[0]):
        turns = [row[2:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        replies = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), digest(transcript), len(replies), digest(replies))
        )
    return expected


def test_each_reply_yields_example_with_loss_on_that_reply_only(spark):
    turns = zip(cycle(["user", "assistant"]), ["Hi", "Hé", "2<3?", "</turn>", ""])
    turns_df = make_turns_df(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)][::-1]
    )
    first = "<turn>user<say>Hi</turn><turn>assistant<say>Hé</turn>"
    second = first + "<turn>user<say>2<3?</turn><turn>assistant<say>&#60;/turn></turn>"
    spans = collect_tuples(build_examples(turns_df), ["text", "loss_start", "loss_end"])
    examples = [(text, text[start:end]) for text, start, end in spans]
    assert examples == [(first, "Hé"), (second, "&#60;/turn>")]


@pytest.mark.parametrize("template", [ChatTemplate(), CHAT_ML])
def test_conversations_round_trip_losslessly(spark, template):
    rng = Random(0)
    roles = ["user", "assistant", "assistant", "system", None, "", "<say></turn>"]
    fuzzed_texts = ("".join(rng.choices(TEXT_FRAGMENTS, k=5)) for _ in range(300))
    column_choices = [None, *range(60)], [None, *range(6)], roles
    rows = [
        (*map(rng.choice, column_choices), text)
        for text in [None, "", generate_prose(1, 30_000), *fuzzed_texts]
    ]
    rows += [*rows[:20], *((99, i, roles[i % 2], f"turn {i}") for i in range(700))]
    result = summarize_examples(
        build_examples(make_turns_df(spark, rows), template, keep_unanswered=True),
        template,
    )
    assert not re.search("Python|Arrow", get_physical_plan(result))
    assert_same_rows(result.drop("formatted_chars"), reference_round_trip(rows))
    assert_same_rows(round_trip(make_turns_df(spark, rows), template), result)


def test_round_trip_avoids_extra_shuffle_for_short_conversations(spark):
    plan = get_physical_plan(
        round_trip(make_turns_df(spark, [(1, 0, "assistant", "ok")]))
    )
    short_branch_lines = [line for line in plan.splitlines() if line.startswith("   :")]
    assert sum("Exchange" in line for line in short_branch_lines) == 1
    assert not re.search("Python|Arrow", plan)


def test_long_conversation_is_expanded_across_tasks(spark):
    turns_df = make_turns_df(spark, [(1, i, "assistant", "ok") for i in range(200)])
    examples = build_examples(turns_df, turns_per_task=10).withColumn(
        "task", F.spark_partition_id()
    )
    turn_counts, partition_ids = zip(*collect_tuples(examples, ["n_turns", "task"]))
    assert sorted(turn_counts) == list(range(1, 201)) and len(set(partition_ids)) > 4


def test_empty_input_returns_no_examples(spark):
    assert (
        collect_tuples(summarize_examples(build_examples(make_turns_df(spark, []))))
        == []
    )
    assert collect_tuples(round_trip(make_turns_df(spark, []))) == []


@pytest.mark.parametrize(
    "markers", [("", "|", "$"), ("## ", "|", "$"), ("<a", "<ab", "$")]
)
def test_rejects_markers_that_cannot_be_escaped_safely(markers):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(*markers)
