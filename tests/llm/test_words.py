"""Tests that the array helpers match plain Python and that tasks process every row."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.llm import tasks, words
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents


def assert_hashes_match_words(hashes, expected):
    """Assert that row lengths match and that hashes map one-to-one to the expected words."""
    assert hashes.lengths.tolist() == [len(tokens) for tokens in expected]
    flat_words = [word for tokens in expected for word in tokens]
    assert (
        len(set(zip(flat_words, hashes.values.tolist())))
        == len(set(flat_words))
        == len(set(hashes.values.tolist()))
    )


@given(
    st.lists(st.text("aAb\x00é \t\v\n\xa0", max_size=60), max_size=6), st.integers(1, 4)
)
def test_tokens_and_shingles_match_whitespace_split(texts, width):
    expected = [re.findall(r"[^ \t-\r]+", text.replace("A", "a")) for text in texts]
    hashes, _ = words.tokenize_whitespace(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    assert_hashes_match_words(hashes, expected)
    expected_shingles = [
        [
            tuple(tokens[n : n + width])
            for n in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        for tokens in expected
    ]
    assert_hashes_match_words(words.shingles(hashes, width), expected_shingles)


def test_normalised_words_ignore_case_and_punctuation_in_any_script():
    texts = pa.array(["Été—“ÉTÉ”, it's 😀x2", "中文。中a", "", "¿…?"])
    assert_hashes_match_words(
        words.tokenize_normalised(texts),
        [["été", "été", "it", "s", "x2"], ["中", "文", "中", "a"], [], []],
    )


def test_slices_cover_all_rows_without_splitting_oversized_values():
    slices = tasks.iter_slices(
        pa.array(["ab", "cd", "x" * 50, "", "", "", "e"]), most_bytes=4, most_rows=3
    )
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_with_fields_overwrites_same_named_columns_and_preserves_others(spark):
    docs_df = make_documents(
        spark, EDGE_CASE_TEXTS, SIZE="old", _fields="mine", **{"odd.name": "kept"}
    )
    docs_df = docs_df.withColumn(
        "text",
        F.when(docs_df.doc_id == 3, F.lit(b"\xff").cast("string")).otherwise(
            docs_df.text
        ),
    )
    result_df = tasks.with_fields(
        docs_df,
        tasks.text_or_empty("text"),
        lambda texts: [map(len, texts.to_pylist())],
        "size int",
    )
    assert result_df.columns == ["doc_id", "text", "size", "_fields", "odd.name"]
    assert [row[1:] for row in collect_sorted_by_id(result_df.drop("text"))] == [
        (len(text or ""), "mine", "kept") for text in EDGE_CASE_TEXTS
    ]


def test_partial_arrays_are_summed_over_all_tasks(spark):
    def update_counts(acc, texts):
        np.add.at(acc, np.array(texts.to_pylist(), int), 1)

    numbers_df = spark.range(100_000, numPartitions=5)
    totals = tasks.sum_over_texts(
        numbers_df, F.expr("string(id % 40000)"), update_counts, 70_000, np.int64
    )
    assert totals.tolist() == [3] * 20_000 + [2] * 20_000 + [0] * 30_000
