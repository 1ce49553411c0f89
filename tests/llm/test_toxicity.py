"""Tests comparing the block-max index with dense search and checking toxicity scores on held-out texts."""

import numpy as np
import pytest

from feedloom.llm import queries, toxicity
from feedloom.llm.block_max import BlockMaxIndex
from feedloom.llm.ragged import Ragged, lengths_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    replace_words,
    insert_passage,
    generate_text,
)

# Made-up insults.
TOXIC_WORDS = ["zorblax", "quaffwit", "snivgrub", "wexling"]


def build_index(dense, block_size):
    rows, terms = np.nonzero(dense)
    vectors = Ragged(terms, lengths_to_offsets(np.count_nonzero(dense, axis=1)))
    return BlockMaxIndex(vectors, dense[rows, terms], dense.shape[1], block_size)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.mark.parametrize(("block_size", "count"), [(1, 3), (4, 1), (4, 15), (64, 999)])
def test_index_returns_exact_top_k_and_breaks_ties_by_position(block_size, count):
    rng = np.random.default_rng(block_size)
    dense = rng.integers(1, 4, (540, 30)) * (rng.random((540, 30)) < 0.1) / 4
    index = build_index(dense[:500], block_size)
    for query in [*dense[500:], np.zeros(30)]:
        scores = dense[:500] @ query
        expected = np.argsort(-scores, kind="stable")[
            : min(count, np.count_nonzero(scores))
        ]
        top_indices, top_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], count
        )
        assert (top_indices.tolist(), top_scores.tolist()) == (
            expected.tolist(),
            scores[expected].tolist(),
        )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = build_index(np.linspace(0.1, 1, 6400)[:, None], 64)
    scored_blocks = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda blocks, *args: scored_blocks.extend(blocks)
        or original_score(blocks, *args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 2)[0].tolist() == [6399, 6398]
    assert len(scored_blocks) <= 8


def test_calibration_recovers_logistic_parameters():
    rng = np.random.default_rng(0)
    votes = rng.random(50_000)
    is_toxic = rng.random(50_000) < 1 / (1 + np.exp(2 - 3 * votes))
    assert toxicity.calibrate(votes, is_toxic) == pytest.approx((3, -2), abs=0.1)


def test_classifies_held_out_texts_by_toxic_words_despite_near_duplicate_examples(
    spark,
):
    texts = [
        (
            insert_passage(generate_text(150, n), TOXIC_WORDS[n // 5 % 4], n)
            if n % 5 == 0
            else generate_text(150, n)
        )
        for n in range(700)
    ]
    near_duplicates = [
        f"{replace_words(generate_text(150, 999), 1, n)} {TOXIC_WORDS[0]}"
        for n in range(100)
    ]
    docs_df = make_documents(
        spark,
        [
            *texts,
            *near_duplicates,
            *EDGE_CASE_TEXTS,
            f"{generate_text(200_000, 1)} ZORBLAX!",
        ],
        score="x",
        evidence="x",
    )
    label_rows = [
        *((n, int(n % 5 == 0)) for n in range(500)),
        *((700 + n, 1) for n in range(100)),
        (501, None),
        (None, 1),
    ]
    scored = collect_sorted_by_id(
        toxicity.score_toxicity(
            docs_df, toxicity.fit_toxicity(docs_df, labels(spark, label_rows * 2))
        ).drop("text")
    )
    assert (
        np.mean(
            [(row.score >= 0.5) == (row.doc_id % 5 == 0) for row in scored[500:700]]
        )
        >= 0.97
    )
    evidence = scored[500].evidence
    assert len(evidence) == 15
    assert all(
        neighbor.label
        and TOXIC_WORDS[0] in [*texts, *near_duplicates][neighbor.example_id]
        for neighbor in evidence
    )
    assert all(row.score < 0.1 and not row.evidence for row in scored[800:-1])
    assert scored[-1].score >= 0.5


def test_sample_size_is_bounded_and_scores_are_independent_of_ids(spark):
    docs_df = make_documents(
        spark, [f"{generate_text(20, n)} {TOXIC_WORDS[0] * (n % 2)}" for n in range(60)]
    )

    def fit_and_score(df):
        model = toxicity.fit_toxicity(
            df, df.selectExpr("doc_id", "doc_id % 2 AS toxic"), max_examples=20
        )
        assert 0 < len(model.labels) <= 20
        return {
            row.text: row.score for row in toxicity.score_toxicity(df, model).collect()
        }

    assert fit_and_score(docs_df) == fit_and_score(
        docs_df.withColumn("doc_id", 100 - docs_df.doc_id)
    )


def test_empty_training_set_scores_all_texts_as_non_toxic(spark):
    model = toxicity.fit_toxicity(make_documents(spark, []), labels(spark, []))
    assert all(
        0 < row.score < 0.1
        for row in toxicity.score_toxicity(
            make_documents(spark, EDGE_CASE_TEXTS), model
        ).collect()
    )
    assert toxicity.score_toxicity(make_documents(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    predictions_df = queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id")
    assert (
        predictions_df.where("held_out")
        .selectExpr("avg(int(predicted = toxic))")
        .first()[0]
        >= 0.94
    )
