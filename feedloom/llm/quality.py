"""An interpretable quality classifier that scores texts by summing lookup table entries (see ``additive``)."""

import string
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import tasks, words
from feedloom.llm.additive import (
    AdditiveModel,
    BoostingConfig,
    TermTable,
    fit_additive,
    logistic,
)
from feedloom.llm.examples import labelled_sample
from feedloom.llm.ragged import Ragged

_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "blank_share": b" \t\r\n",
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
_SENTENCE_END_BYTES = list(b".!?\"'")

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "word_count",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "mean_line_length",
    "distinct_line_share",
    "finished_line_share",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute ``FEATURES`` over each full text, one column per feature. Ratios with a zero denominator are 0."""

    def divide_by_length(totals: np.ndarray, lists: Ragged) -> np.ndarray:
        return totals / np.maximum(lists.lengths, 1)

    text_bytes = words.to_terminated_bytes(texts)
    histogram = np.array(
        [
            np.bincount(text_bytes.row(row)[:-1], minlength=256)
            for row in range(text_bytes.rows)
        ]
    )
    byte_shares = histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)
    tokens, word_lengths = words.tokenize_whitespace(texts)
    (distinct_tokens, token_counts), trigrams = tokens.tally(), words.shingles(
        tokens, 3
    )
    line_starts, line_lengths = words.find_runs(
        text_bytes, text_bytes.values != ord("\n")
    )
    lines = Ragged(
        words.hash_spans(text_bytes.values, line_starts.values, line_lengths),
        line_starts.offsets,
    )
    ends_sentence = np.isin(
        text_bytes.values[line_starts.values + line_lengths - 1], _SENTENCE_END_BYTES
    )
    features = {
        **{
            name: byte_shares[:, list(class_bytes)].sum(axis=1)
            for name, class_bytes in _BYTE_CLASSES.items()
        },
        "byte_entropy": -(
            byte_shares * np.log2(np.where(histogram, byte_shares, 1))
        ).sum(axis=1),
        "word_count": tokens.lengths,
        "mean_word_length": divide_by_length(tokens.reduce(word_lengths), tokens),
        "short_word_share": divide_by_length(
            tokens.where(word_lengths <= 3).lengths, tokens
        ),
        "long_word_share": divide_by_length(
            tokens.where(word_lengths > 20).lengths, tokens
        ),
        "distinct_word_share": divide_by_length(distinct_tokens.lengths, tokens),
        "top_word_share": divide_by_length(
            distinct_tokens.reduce(token_counts, np.maximum), tokens
        ),
        "distinct_trigram_share": divide_by_length(
            trigrams.tally()[0].lengths, trigrams
        ),
        "mean_line_length": divide_by_length(lines.reduce(line_lengths), lines),
        "distinct_line_share": divide_by_length(lines.tally()[0].lengths, lines),
        "finished_line_share": divide_by_length(
            lines.where(ends_sentence).lengths, lines
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _term_name(table: TermTable) -> str:
    return " x ".join(FEATURES[feature] for feature in table.features)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit the additive model on up to ``max_examples`` texts sampled by ``examples.labelled_sample``.

    Features are computed on the executors, so only a few numbers per example are collected to the
    driver. With no training examples, the model scores every text 0.5.
    """
    sample = labelled_sample(docs, labels, label_col, max_examples, id_col, text_col)
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    features_df = tasks.with_fields(
        sample,
        F.col("text"),
        lambda texts: extract_text_features(texts).T,
        feature_schema,
    )
    table = features_df.select("draw", "label", *FEATURES).toArrow().sort_by("draw")
    feature_matrix = np.array([table[name].to_numpy() for name in FEATURES]).T
    return fit_additive(feature_matrix, table["label"].to_numpy(), boosting)


def score_quality(
    docs: DataFrame, model: AdditiveModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality, and ``weakest_term``.

    ``weakest_term`` is the model term with the lowest contribution; ties go to the first. Null text
    is scored as an empty string, whose features are all 0. Values outside the training range, as in
    very long texts, fall in the outermost bins. Duplicate rows get the same score.
    Empty input produces empty output, and existing columns with the output names are overwritten.
    """

    def score_batch(texts: pa.Array) -> tasks.Columns:
        contributions = model.contributions(extract_text_features(texts))
        weakest_terms = pa.array(map(_term_name, model.tables)).take(
            contributions.argmin(axis=1)
        )
        return logistic(model.intercept + contributions.sum(axis=1)), weakest_terms

    return tasks.with_fields(
        docs,
        tasks.text_or_empty(text_col),
        score_batch,
        "score double, weakest_term string",
    )


def describe_tables(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Return one row per lookup table entry with its ``term``, bin ``upper_edges`` and ``log_odds`` contribution."""
    entries = [
        (_term_name(table), list(upper_edges), log_odds)
        for table in model.tables
        for upper_edges, log_odds in zip(
            product(*([*edges.tolist(), np.inf] for edges in table.edges)),
            table.values.ravel().tolist(),
        )
    ]
    return spark.createDataFrame(
        entries, "term string, upper_edges array<double>, log_odds double"
    )
