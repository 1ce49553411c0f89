"""Chat formatting with prefix-target expansion, using native Spark expressions.

Each assistant turn becomes a separate training example, with all earlier turns as context and a
loss mask covering only that reply. Control strings in roles and texts are escaped, so a message
cannot inject a turn and the formatted text can be parsed back losslessly.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.columns import let
from feedloom.plans import sizing


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``begin``, role, ``middle``, text and ``end``.

    ``reserved`` lists other strings that a tokenizer would treat as control tokens. Roles and texts are
    escaped by doubling backslashes and inserting one after the first character of each control string.
    """

    begin: str = "<|turn|>"
    middle: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        markers = self.begin, self.middle, self.end
        if any(len(token) < 2 or "\\" in token for token in (*markers, *self.reserved)):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        has_prefix_conflict = sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers)
        if has_prefix_conflict or any(
            other[0] in marker[1:] for marker in markers for other in markers
        ):
            raise ValueError(
                "no marker may start with another, or hold a marker's first character again"
            )

    def escape(self, text: Column) -> Column:
        control_tokens = self.begin, self.middle, self.end, *self.reserved
        start_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        return F.regexp_replace(text, rf"\\|{start_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with unescaped ``role`` and ``text`` fields."""

        def parse_turn(rendered: Column) -> Column:
            parts = F.split(
                F.substring_index(rendered, self.end, 1), re.escape(self.middle), 2
            )
            return let(
                parts,
                lambda p: F.struct(
                    self.unescape(p[0]).alias("role"), self.unescape(p[1]).alias("text")
                ),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.begin)), ""), parse_turn
        )


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return template.unescape(F.substring("formatted", start + 1, end - start))


def expand_targets(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    target_role: str = "assistant",
    examples_per_task: int = 256,
) -> DataFrame:
    """Build one example per ``target_role`` turn, with the conversation through that turn in ``formatted``.

    ``n_turns`` is the example's turn count. The loss mask spans code points ``loss_start`` to
    ``loss_end`` (exclusive), covering the reply without its markers. A conversation that does not end
    in a reply gets a final example with an empty mask and ``trainable`` false, so no turn is lost.
    ``is_last`` flags the example that contains the full conversation.

    Null roles and texts are treated as empty, and text is never truncated. Null turn numbers sort last,
    ties are broken by role and text, duplicate rows are kept as separate turns, and rows with a null
    conversation id form one conversation. Other columns are ignored regardless of their names, and
    empty input produces no examples.

    Each conversation must fit in a single column value. Total output size is quadratic in conversation
    length, so conversations with more than ``examples_per_task`` examples are repartitioned across tasks.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in (role_col, text_col)
    )
    turns = turns.select(conversation_col, turn_col, role, text).toDF(
        "conversation", "turn", "role", "text"
    )
    turns = turns.withColumn("body", template.escape(F.col("text")))
    header = F.concat(
        F.lit(template.begin), template.escape(F.col("role")), F.lit(template.middle)
    )
    turn_window = Window.partitionBy("conversation").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    rendered_turns = turns.withColumn(
        "rendered", F.concat(header, "body", F.lit(template.end))
    ).select(
        "conversation",
        "rendered",
        F.row_number().over(turn_window).alias("n_turns"),
        F.sum(F.length("rendered"))
        .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("stop"),
        F.lead("role").over(turn_window).isNull().alias("is_last"),
        (F.col("role") == target_role).alias("trainable"),
        F.when(F.col("role") == target_role, F.length("body"))
        .otherwise(0)
        .alias("reply_chars"),
    )
    target = F.struct("n_turns", "stop", "reply_chars", "trainable", "is_last")
    transcripts = rendered_turns.groupBy("conversation").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "rendered")))["rendered"],
            "",
        ).alias("whole"),
        F.collect_list(F.when(F.col("trainable") | F.col("is_last"), target)).alias(
            "targets"
        ),
    )
    examples = _split_long_conversations(transcripts, examples_per_task).select(
        "conversation", "whole", F.inline("targets")
    )
    loss_end = F.col("stop") - len(template.end)
    return examples.select(
        F.col("conversation").alias(conversation_col),
        "n_turns",
        F.left("whole", "stop").alias("formatted"),
        (loss_end - F.col("reply_chars")).alias("loss_start"),
        loss_end.alias("loss_end"),
        "trainable",
        "is_last",
    )


def _split_long_conversations(transcripts: DataFrame, max_targets: int) -> DataFrame:
    """Chunk and repartition the targets of long conversations to reduce skew. Short ones are not shuffled."""
    is_long = F.size("targets") > max_targets
    chunk_starts = F.sequence(F.lit(1), F.size("targets"), F.lit(max_targets))
    chunks = transcripts.where(is_long).withColumn("first", F.explode(chunk_starts))
    chunks = chunks.withColumn("targets", F.slice("targets", "first", max_targets))
    chunks = chunks.repartition(
        sizing.get_shuffle_partitions(chunks), "conversation", "first"
    )
    return transcripts.where(~is_long).unionByName(chunks.drop("first"))
