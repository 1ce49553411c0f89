"""Test the additive model on known functions and the quality classifier on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm import quality, queries
from feedloom.llm.additive import BoostingConfig, fit_additive
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)


def accuracy(model, features, labels):
    return np.mean(
        (model.intercept + model.contributions(features).sum(axis=1) > 0) == labels
    )


def test_main_effects_learn_interval_but_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    interval_labels = np.abs(features[:, 0]) < 0.4
    xor_labels = (features[:, 1] > 0) != (features[:, 3] > 0)
    assert (
        accuracy(
            fit_additive(
                features[:3000], interval_labels[:3000], BoostingConfig(pairs=0)
            ),
            features[3000:],
            interval_labels[3000:],
        )
        > 0.97
    )
    assert (
        accuracy(
            fit_additive(features[:3000], xor_labels[:3000], BoostingConfig(pairs=0)),
            features[3000:],
            xor_labels[3000:],
        )
        < 0.6
    )
    interaction_model = fit_additive(
        features[:3000], xor_labels[:3000], BoostingConfig(pairs=1)
    )
    assert interaction_model.tables[-1].features == (1, 3)
    assert accuracy(interaction_model, features[3000:], xor_labels[3000:]) > 0.95


def test_text_features_match_hand_computed_values():
    empty_features, features = quality.extract_text_features(
        pa.array(["", "Go go GO!\n\n$1000\nGo go GO!"])
    )
    expected = {
        "upper_case_share": 6 / 26,
        "symbol_share": 1 / 26,
        "word_count": 7,
        "mean_word_length": 19 / 7,
        "distinct_word_share": 3 / 7,
        "top_word_share": 4 / 7,
        "distinct_trigram_share": 4 / 5,
        "distinct_line_share": 2 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {
        name: features[quality.FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not empty_features.any()


def test_detects_held_out_low_quality_texts_and_scores_edge_cases(spark):
    # Corrupt synthetic texts to create low-quality examples.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:20] * 30,
    ]
    texts = [
        (
            corruptions[n % 3](generate_text(50 + n, n))
            if n % 2
            else generate_text(50 + n, n)
        )
        for n in range(400)
    ]
    docs_df = make_documents(
        spark,
        [*texts, *EDGE_CASE_TEXTS, generate_text(300_000, 1).upper()],
        score="old",
        label="mine",
    )
    label_rows = [(n, 1 - n % 2) for n in range(400) if n % 5]
    labels_df = spark.createDataFrame(
        [*label_rows, *label_rows, (0, None), (None, 1)], "doc_id bigint, quality int"
    )
    model = quality.fit_quality(docs_df, labels_df)
    scored_rows = collect_sorted_by_id(
        quality.score_quality(docs_df, model).drop("text")
    )
    assert (
        np.mean([(row.score < 0.5) == row.doc_id % 2 for row in scored_rows[:400:5]])
        >= 0.97
    )
    null_row, empty_row, *_, original_row, duplicate_row, long_row = scored_rows[400:]
    assert (null_row.score, original_row.score) == (
        empty_row.score,
        duplicate_row.score,
    )
    assert long_row.score < 0.5
    assert all(0 <= row.score <= 1 and row.label == "mine" for row in scored_rows)
    assert quality.describe_tables(spark, model).count() == sum(
        table.values.size for table in model.tables
    )


def test_model_without_training_data_returns_neutral_score(spark):
    empty_df = make_documents(spark, [], quality="")
    model = quality.fit_quality(empty_df, empty_df)
    assert (
        quality.score_quality(make_documents(spark, ["text"]), model).first().score
        == 0.5
    )
    assert quality.score_quality(empty_df, model).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    predictions_df = queries.quality_scores(spark, data_dir).join(labels_df, "doc_id")
    assert (
        predictions_df.where("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        >= 0.97
    )
