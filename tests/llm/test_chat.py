"""Test prefix-target expansion and its lossless round trip. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from feedloom.llm import chat
from tests.building import values

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parse_examples(turns_df, template=chat.ChatTemplate(), **options):
    """Expand turns into examples and return sorted (conversation ID, parsed turns, trainable text) tuples."""
    examples_df = chat.expand_targets(turns_df, template, **options)
    target_col = F.when(F.col("trainable"), chat.trainable_text(template))
    rows = examples_df.select(
        "conv_id", template.parse(F.col("formatted")), target_col
    ).collect()
    return sorted(
        ((conv_id, list(map(tuple, parsed)), text) for conv_id, parsed, text in rows),
        key=repr,
    )


def test_examples_include_context_and_loss_span_covers_only_target_reply(spark):
    rows = [
        (1, 3, "assistant", "B"),
        (1, 0, "user", "😀<|end|>"),
        (1, 1, "assistant", "A"),
        (1, 2, "user", "[INST]"),
    ]
    first_example = (
        "<|turn|>user<|text|>😀<\\|end|><|end|><|turn|>assistant<|text|>A<|end|>"
    )
    second_example = (
        first_example
        + "<|turn|>user<|text|>[\\INST]<|end|><|turn|>assistant<|text|>B<|end|>"
    )
    examples_df = chat.expand_targets(spark.createDataFrame(rows, TURNS_SCHEMA))
    actual = values(
        examples_df, "formatted", "loss_start", "loss_end", "is_last", order="n_turns"
    )
    assert [
        (text, text[start:end], is_last) for text, start, end, is_last in actual
    ] == [
        (first_example, "A", False),
        (second_example, "B", True),
    ]


@pytest.mark.parametrize(
    "template",
    [chat.ChatTemplate(), chat.ChatTemplate("[INST]", "[/INST]", "</s>", ("$$",))],
)
def test_adversarial_texts_round_trip_when_examples_are_split_across_tasks(
    spark, template
):
    rng = random.Random(5)
    parts = [
        template.begin,
        template.middle,
        template.end,
        "\\",
        "<",
        "[",
        "|end|>",
        "\n",
        "$",
        "$1",
        "é😀",
        "INST]",
    ]
    rows, expected = [], []
    for conv_id in range(40):
        roles = rng.choices(
            ["user", "assistant", "assistant", template.middle], k=1 + conv_id % 12
        )
        turns = [
            (role, "".join(rng.choices(parts, k=rng.randrange(6)))) for role in roles
        ]
        rows += [(conv_id, 10 * n, *turn) for n, turn in enumerate(turns)]
        expected += [
            (conv_id, turns[:n], text)
            for n, (role, text) in enumerate(turns, 1)
            if role == "assistant"
        ]
        expected += [(conv_id, turns, None)] * (roles[-1] != "assistant")
    rng.shuffle(rows)
    assert parse_examples(
        spark.createDataFrame(rows, TURNS_SCHEMA), template, examples_per_task=2
    ) == sorted(expected, key=repr)


def test_handles_nulls_ties_duplicates_long_text_and_column_name_collisions(spark):
    long_text = "é\\" * 1_000_000
    rows = [
        (None, None, "assistant", long_text),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 0, None, None)] * 2
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS formatted", "2 AS body", "3 AS conversation"
    )
    assert parse_examples(turns_df) == [
        (
            None,
            [
                ("", ""),
                ("", ""),
                ("user", "a"),
                ("user", "b"),
                ("assistant", long_text),
            ],
            long_text,
        )
    ]
    assert parse_examples(turns_df.limit(0)) == []


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>b", "<c>"), ("<a>", "<<b>", "<c>"), ("<a>", "<b>", "\n")]
)
def test_rejects_markers_that_allow_injection(markers):
    with pytest.raises(ValueError):
        chat.ChatTemplate(*markers)
