"""Test code lengths against a reference byte-level PPM coder, and predictions on held-out texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm import language, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)

# Derive a second synthetic language from the first by substituting vowels.
VOWEL_TRANSLATION = str.maketrans("aeiou", "äoyei")


def get_context_char_pairs(text, order):
    padded = b"\xff" * order + text.encode()
    return [(padded[n - order : n], padded[n]) for n in range(order, len(padded))]


def reference_code_length(train_texts, text, order):
    context_counts, bits = defaultdict(Counter), 0.0
    for context, byte in (
        pair
        for train_text in train_texts
        for pair in get_context_char_pairs(train_text, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    for context, byte in get_context_char_pairs(text, order):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_and_probabilities_sum_to_one(spark, order):
    train_texts = [generate_text(200, 1), "ab", generate_text(50, 2), "ab"]
    model = language.fit_language_model(
        make_documents(spark, train_texts, lang="xx"), order=order
    )
    texts = [generate_text(60, 3), "", "a", "never seen: é😀 ba"]
    expected = [reference_code_length(train_texts, text, order) for text in texts]
    assert model.code_lengths(pa.array(texts))[:, 0] == pytest.approx(expected)
    for context, _ in get_context_char_pairs("ba ce zz", order):
        ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert np.exp2(-model.trees["xx"].bits(ngrams)).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_leaves", [2_000_000, 300])
def test_identify_language_handles_held_out_texts_edge_cases_and_ties(
    spark, max_leaves
):
    train_texts = [generate_text(100, seed) for seed in range(20)]
    rows = [
        *((text, lang) for text in train_texts for lang in ("tie", "one")),
        ("zzz", None),
        (None, "mute"),
    ]
    rows += [(text.translate(VOWEL_TRANSLATION), "two") for text in train_texts]
    model = language.fit_language_model(
        spark.createDataFrame(rows, "text string, lang string"), max_leaves=max_leaves
    )
    mixed_language_text = generate_text(1000, 50) + generate_text(
        400_000, 51
    ).translate(VOWEL_TRANSLATION)
    docs_df = make_documents(
        spark,
        [*EDGE_CASE_TEXTS, generate_text(20, 99), mixed_language_text],
        score="old",
        lang="wrong",
    )
    predictions = [
        (row.lang_pred, row.score)
        for row in collect_sorted_by_id(
            language.identify_language(docs_df, model).drop("text")
        )
    ]
    assert [
        n for n, prediction in enumerate(predictions) if prediction == ("und", 0)
    ] == [0, 1, 2, 4]
    assert predictions[7] == predictions[8]
    assert predictions[-2:] == [("one", pytest.approx(0.5)), ("two", 1)]


def test_model_without_training_data_predicts_undetermined(spark):
    empty_df = make_documents(spark, [], lang="xx")
    model = language.fit_language_model(empty_df)
    assert (
        language.identify_language(make_documents(spark, ["text"]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert language.identify_language(empty_df, model).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    docs_df = queries.read_corpus_table(spark, data_dir, "documents").where(
        "text IS NOT NULL"
    )
    predictions_df = (
        queries.language_predictions(spark, data_dir)
        .where("held_out")
        .join(docs_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.98
