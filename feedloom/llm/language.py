"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, with an escape cost for each longer context (method C with exclusion; Moffat 1990). The trees
are frozen after training, so a text's code length is a simple sum over its bytes. The predicted
language is the one with the shortest code length.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm import tasks
from feedloom.llm.ragged import Ragged
from feedloom.plans.joins import broadcast_or_salted_join
from feedloom.sources.locations import materialize

UNDETERMINED_LANGUAGE = "und"
_PADDING_BYTE = 0xFF  # Never occurs in UTF-8, so it can safely pad the contexts at the start of a text.
_MAX_PENDING_NGRAMS = 1 << 20


def byte_ngrams(texts: pa.Array, order: int) -> Ragged:
    """Pack each byte of each text into an integer, with the preceding ``order`` bytes in the high bits."""
    text_bytes = Ragged.of_bytes(texts)
    ngrams = np.zeros(len(text_bytes.values), np.uint32 if order < 4 else np.uint64)
    for lag in range(order, -1, -1):
        lagged_bytes = np.roll(text_bytes.values, lag)
        for position in range(lag):
            lagged_bytes[
                text_bytes.offsets[:-1][text_bytes.lengths > position] + position
            ] = _PADDING_BYTE
        ngrams <<= 8
        ngrams |= lagged_bytes
    return Ragged(ngrams, text_bytes.offsets)


def _lookup_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & ((1 << 8 * count) - 1)


class _ContextLevel(NamedTuple):
    """Statistics for contexts of one length. ``excluded`` is the total count of a context's bytes in its parent."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """Frozen PPM statistics for one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_ContextLevel] = []
        for depth in range(order + 1):
            level_ngrams, ngram_indices = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            level_counts = np.bincount(ngram_indices, counts)
            contexts, context_indices, distinct = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            parent_counts = np.ones(len(level_ngrams))
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _last_bytes(level_ngrams, depth))
                ]
            totals = np.bincount(context_indices, level_counts)
            excluded = np.bincount(context_indices, parent_counts)
            self._levels.append(
                _ContextLevel(
                    level_ngrams, level_counts, contexts, totals, distinct, excluded
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        probs = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = _last_bytes(ngrams[pending], depth + 1)
            context_indices, context_found = _lookup_keys(level.contexts, suffixes >> 8)
            ngram_indices, ngram_found = _lookup_keys(level.grams, suffixes)
            weight = np.where(
                ngram_found,
                level.counts[ngram_indices],
                level.distinct[context_indices],
            )
            total_weight = (
                level.totals[context_indices]
                + level.distinct[context_indices]
                - excluded[pending]
            )
            probs[pending[context_found]] *= (
                weight[context_found] / total_weight[context_found]
            )
            excluded[pending[context_found]] = level.excluded[
                context_indices[context_found]
            ]
            pending = pending[~ngram_found]
        probs[pending] /= 256 - excluded[pending]
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model with one context tree per language, in alphabetical order."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) in each language (columns)."""
        ngrams = byte_ngrams(texts, self.order)
        codes, unique_ngrams = pd.factorize(ngrams.values, sort=True, size_hint=1 << 14)
        costs = (
            tree.bits(unique_ngrams.astype(np.int64)) for tree in self.trees.values()
        )
        return np.column_stack([ngrams.reduce(cost[codes]) for cost in costs])


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    order: int = 3,
    max_leaves: int = 2_000_000,
) -> LanguageModel:
    """Fit a PPM model by counting contexts of up to ``order`` bytes in language-labelled documents.

    Rows with no language or text are ignored, and duplicate rows are counted each time. The model is
    broadcast to every executor, so it is capped at ``max_leaves`` leaves in total. A language that exceeds
    its equal share has its rarest leaves pruned, and their bytes are then encoded through escapes.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")

    def merge_counts(tables: list[pa.Table]) -> tasks.Columns:
        totals = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        totals = totals.aggregate([("count", "sum")])
        return [totals[name].combine_chunks() for name in ("lang", "gram", "count_sum")]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        buffer = []
        for batch in tasks.slice_batches(batches):
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                ngrams, counts = np.unique(
                    byte_ngrams(texts, order).values, return_counts=True
                )
                columns = [
                    pa.repeat(language, len(ngrams)),
                    ngrams.astype(np.int64),
                    counts,
                ]
                buffer.append(pa.table(columns, ["lang", "gram", "count"]))
            if sum(map(len, buffer)) > _MAX_PENDING_NGRAMS:
                yield merge_counts(buffer)
                buffer = []
        if buffer:
            yield merge_counts(buffer)

    labelled = docs.where(F.col(language_col).isNotNull()).select(
        F.col(language_col).cast("string").alias("lang"),
        tasks.text_or_empty(text_col).alias("text"),
    )
    partial_counts = tasks.map_partitions(
        labelled, count_ngrams, "lang string, gram bigint, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    leaves = _top_ngrams(counts, max_leaves).toArrow()
    trees = {}
    for language in sorted(leaves["lang"].unique().to_pylist()):
        language_leaves = leaves.filter(pc.equal(leaves["lang"], language))
        trees[language] = ContextTree(
            language_leaves["gram"].to_numpy(),
            language_leaves["count"].to_numpy(),
            order,
        )
    return LanguageModel(order, trees)


def _top_ngrams(counts: DataFrame, max_leaves: int) -> DataFrame:
    """Return each language's most frequent n-grams, using a histogram to avoid sorting them."""
    num_leaves, num_languages = counts.agg(
        F.count("*"), F.count_distinct("lang")
    ).first()
    if num_leaves <= max_leaves:
        return counts
    binned = counts.withColumn(
        "grade", F.floor(F.log2("count") * 8) * 64 + F.pmod(F.hash("gram"), F.lit(64))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("grade"))
    )
    histogram = (
        binned.groupBy("lang", "grade").count().withColumn("leaves", cumulative_count)
    )
    top_bins = histogram.where(F.col("leaves") <= max_leaves // num_languages).select(
        "lang", "grade"
    )
    return broadcast_or_salted_join(
        binned, materialize(top_bins), ["lang", "grade"], ["gram"]
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its posterior probability ``score`` and ``bits_per_byte``.

    Texts are never truncated, and ties in code length are broken alphabetically by language. If a text
    is null or has no letters, or the model has no languages, the result is ``und`` with score 0 and
    null ``bits_per_byte``. Duplicate rows get the same result.
    Empty input yields empty output. Existing columns with the same names as the outputs are overwritten.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> tasks.Columns:
        if not model_bc.value.trees:
            return (
                [UNDETERMINED_LANGUAGE] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            )
        bits = model_bc.value.code_lengths(texts)
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        has_letters = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(list(model_bc.value.trees)).take(bits.argmin(axis=1))
        bits_per_byte = min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1)
        return (
            pc.if_else(has_letters, predictions, UNDETERMINED_LANGUAGE),
            pc.if_else(has_letters, posterior, 0.0),
            pc.if_else(has_letters, bits_per_byte, None),
        )

    fields = "lang_pred string, score double, bits_per_byte double"
    return tasks.with_fields(
        docs, tasks.text_or_empty(text_col), predict, fields, 2 * tasks.SLICE_BYTES
    )
