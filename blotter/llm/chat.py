"""Convert conversations into prefix/target training examples using native Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.corpus import null_to_empty
from blotter.llm.expressions import prefix_scan
from blotter.session import shuffle_partitions

_TURNS_PER_TASK = 128


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, `separator`, text and `closing`.

    To prevent content from injecting a turn, any marker in a role or text has its first character
    escaped as a numeric character reference. Other text stays readable.
    """

    opening: str = "<turn>"
    separator: str = "<say>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        if not all(self._markers):
            raise ValueError("markers must not be empty")
        reserved_chars = "&#;0123456789" + "".join(
            marker[1:] for marker in self._markers
        )
        if any(first_char in reserved_chars for first_char in self._firsts):
            raise ValueError(
                "a marker's first character must occur in no marker's rest or escape"
            )
        if sum(a.startswith(b) for a in self._markers for b in self._markers) > len(
            self._markers
        ):
            raise ValueError("no marker may begin with another")

    def escape(self, text: Column) -> Column:
        """Escape all template markers in the text. `unescape` restores the original exactly."""
        text = F.replace(text, F.lit("&#"), F.lit(_to_char_reference("&") + "#"))
        for marker in self._markers:
            text = F.replace(
                text, F.lit(marker), F.lit(_to_char_reference(marker[0]) + marker[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Restore text that was escaped by `escape`."""
        for character in [*self._firsts, "&"]:
            text = F.replace(
                text, F.lit(_to_char_reference(character)), F.lit(character)
            )
        return text

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn. The role and text must already be escaped."""
        return F.concat(
            F.lit(self.opening), role, F.lit(self.separator), text, F.lit(self.closing)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted example into one unescaped (`role`, `text`) struct per turn."""

        def parse_turn(rendered: Column) -> Column:
            header = F.substring_index(rendered, self.separator, 1)
            role = self.unescape(F.substring_index(header, self.opening, -1))
            text = self.unescape(F.substring_index(rendered, self.separator, -1))
            return F.struct(role.alias("role"), text.alias("text"))

        closing_pattern = "".join(
            f"\\x{{{ord(character):x}}}" for character in self.closing
        )
        return F.transform(
            F.array_remove(F.split(formatted, closing_pattern), ""), parse_turn
        )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    @property
    def _firsts(self) -> list[str]:
        return sorted({marker[0] for marker in self._markers})


def build_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_task: int = _TURNS_PER_TASK,
) -> DataFrame:
    """Build one example per reply, with all earlier turns as context and loss on that reply only.

    `turns` needs `conv_id`, `turn`, `role` and `text`; other columns are ignored. The output has
    `conv_id`, `n_turns`, `is_whole` (the example covers the full conversation), the formatted
    `text`, and the loss span [`loss_start`, `loss_end`) in zero-based code points. With
    `keep_unanswered`, a conversation that does not end with a reply also produces a full example
    with an empty loss span, so that every turn appears in the output.

    Each conversation must fit in one row, since its last example contains all of it. Examples are
    sliced from that row one at a time. Their total size is quadratic, so long conversations are
    split across tasks in chunks of `turns_per_task` turns.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows count as separate turns. Null ids are grouped into one
    conversation. Empty input produces empty output.
    """
    short_df, long_df = _build_examples_by_length(
        turns, template, target_role, keep_unanswered, turns_per_task
    )
    return short_df.unionByName(long_df)


def summarize_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Summarize the contents of each conversation's examples as counts and SHA-256 digests.

    `n_turns` and `turns_sha256` (over role, newline, text, newline per turn) come from parsing the
    `is_whole` example, and are null if there is none. `loss_chars` and `loss_sha256` cover the
    unescaped loss spans of all examples, in order. `formatted_chars` is the examples' total length.
    """
    start = F.col("loss_start")
    parsed = F.col("parsed")
    target_text = template.unescape(
        F.col("text").substr(start + 1, F.col("loss_end") - start)
    )
    lines = F.transform(
        parsed, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    projected = examples.select(
        "conv_id",
        F.when(F.col("is_whole"), template.parse(F.col("text"))).alias("parsed"),
        F.struct("n_turns", target_text.alias("text")).alias("trained"),
        F.length("text").alias("chars"),
    )
    aggregated = projected.groupBy("conv_id").agg(
        F.max(F.array_size(parsed)).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("trained"))["text"], "").alias(
            "trained"
        ),
        F.sum("chars").alias("formatted_chars"),
    )
    return aggregated.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def round_trip(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
) -> DataFrame:
    """Build and summarize examples for all conversations, including unanswered ones.

    Equivalent to `build_examples` followed by `summarize_examples`. Examples of short conversations
    are already partitioned by conversation, so they are summarized separately from the long ones to
    avoid a second shuffle.
    """
    short_df, long_df = _build_examples_by_length(
        turns, template, target_role, True, _TURNS_PER_TASK
    )
    return summarize_examples(short_df, template).unionByName(
        summarize_examples(long_df, template)
    )


def _build_examples_by_length(
    turns: DataFrame,
    template: ChatTemplate,
    target_role: str,
    keep_unanswered: bool,
    turns_per_task: int,
) -> tuple[DataFrame, DataFrame]:
    """Build examples separately for short and long conversations, chunking only the long ones."""
    conversations = _render_conversations(turns, template, target_role)
    is_long = F.col("length") > turns_per_task
    short_df = conversations.where(~is_long)
    long_df = conversations.where(is_long)
    chunks = _chunk_conversations(long_df, turns_per_task)
    return _slice_examples(short_df, template, keep_unanswered), _slice_examples(
        chunks, template, keep_unanswered
    )


def _render_conversations(
    turns: DataFrame, template: ChatTemplate, target_role: str
) -> DataFrame:
    """Return each conversation's turn count (`length`), text (`whole`) and turn ends (`stops`)."""
    sortable_turn = F.struct(
        F.isnull("turn"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(sortable_turn)).alias("all")
    )

    def render_turn(turn: Column) -> Column:
        text = template.escape(turn["text"])
        return F.struct(
            template.render(template.escape(turn["role"]), text).alias("rendered"),
            F.when(turn["role"] == target_role, F.length(text)).alias("reply_chars"),
        )

    def build_turn_boundary(end: Column, index: Column) -> Column:
        reply_chars = parts[index]["reply_chars"].alias("reply_chars")
        return F.struct((index + 1).alias("n_turns"), end.alias("end"), reply_chars)

    parts = F.col("parts")
    end_offsets = prefix_scan(
        F.transform(parts, lambda part: F.length(part["rendered"]))
    )
    return conversations.select(
        "conv_id",
        F.size("all").alias("length"),
        F.transform("all", render_turn).alias("parts"),
    ).select(
        "conv_id",
        "length",
        F.array_join(parts["rendered"], "").alias("whole"),
        F.transform(end_offsets, build_turn_boundary).alias("stops"),
    )


def _chunk_conversations(conversations: DataFrame, turns_per_task: int) -> DataFrame:
    """Split `stops` into chunks and repartition. Each chunk keeps the text through its last turn."""
    chunk_starts = F.explode(
        F.sequence(F.lit(1), F.col("length"), F.lit(turns_per_task))
    )
    return (
        conversations.withColumn("first", chunk_starts)
        .withColumn("stops", F.slice("stops", "first", turns_per_task))
        .withColumn("whole", F.left("whole", F.element_at("stops", -1)["end"]))
        .repartition(shuffle_partitions(conversations.sparkSession), "conv_id", "first")
    )


def _slice_examples(
    conversations: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Emit an example for each turn boundary in `stops` that ends a reply."""
    exploded = conversations.select(
        "conv_id", "whole", "length", F.inline_outer("stops")
    )
    is_whole = F.col("n_turns") == F.col("length")
    reply_chars = F.col("reply_chars")
    loss_end = F.col("end") - len(template.closing)
    return exploded.where(
        reply_chars.isNotNull() | is_whole & F.lit(keep_unanswered)
    ).select(
        "conv_id",
        "n_turns",
        is_whole.alias("is_whole"),
        F.left("whole", "end").alias("text"),
        (loss_end - F.coalesce(reply_chars, F.lit(0))).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"
