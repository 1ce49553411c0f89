"""Latent semantic analysis (LSA) using a randomised SVD of the corpus's passage-level TF-IDF matrix.

The matrix has one row per passage and is never materialised. Each task computes ``A.T @ A @ probe``
for its own rows ``A`` and a shared random probe matrix, and Spark sums these sketches. The singular
vectors are recovered from that sum (single-pass variant of Halko, Martinsson and Tropp 2011), so
fitting takes one scan for the passage frequencies and one for the sketch, and shuffles no text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from feedloom.llm import tasks, words
from feedloom.llm.ragged import Ragged, lengths_to_offsets, is_run_start, spans

_OVERSAMPLING = 8
_ROWS_PER_SUM = 32
_CACHE_BLOCK_ROWS = 512


class TermIndex:
    """Map terms to matrix columns. Terms share columns if the vocabulary exceeds ``max_columns``."""

    def __init__(self, vocabulary: np.ndarray, max_columns: int):
        self._index = pd.Index(np.unique(vocabulary))
        self.columns = min(len(self._index), max_columns)

    def matrix(self, passages: Ragged) -> Ragged:
        """Return the nonzero column indices of each passage. Repeated terms count once."""
        term_ids = self._index.get_indexer(passages.values)
        known_terms = Ragged(term_ids, passages.offsets).where(term_ids >= 0)
        packed_coords = np.sort(
            known_terms.owners << 32 | known_terms.values % self.columns
        )
        return Ragged(packed_coords & 0xFFFFFFFF, known_terms.offsets).where(
            is_run_start(packed_coords)
        )


def split_passages(texts: Ragged, max_length: int) -> tuple[Ragged, np.ndarray]:
    """Split texts evenly into passages of up to ``max_length`` words, returning them with their text indices."""
    passage_counts = -(-texts.lengths // max_length)
    text_indices = np.repeat(np.arange(texts.rows), passage_counts)
    starts = (
        texts.offsets[text_indices]
        + spans(0, passage_counts)
        * texts.lengths[text_indices]
        // passage_counts[text_indices]
    )
    return Ragged(texts.values, np.append(starts, len(texts.values))), text_indices


def sparse_dense_matmul(sparse: Ragged, dense: np.ndarray) -> np.ndarray:
    """Multiply a sparse binary matrix, stored as nonzero column indices per row, by a dense matrix."""
    lengths = sparse.lengths
    if lengths.max(initial=0) > _ROWS_PER_SUM:
        chunks, row_indices = split_passages(sparse, _ROWS_PER_SUM)
        chunks_by_row = Ragged(
            np.arange(chunks.rows),
            lengths_to_offsets(np.bincount(row_indices, minlength=sparse.rows)),
        )
        return sparse_dense_matmul(chunks_by_row, sparse_dense_matmul(chunks, dense))
    product = np.zeros((sparse.rows, dense.shape[1]), dense.dtype)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        block_size = _CACHE_BLOCK_ROWS // length
        column_indices = sparse.values[
            sparse.offsets[rows] + np.arange(length)[:, None]
        ]
        for start in range(0, len(rows), block_size):
            block = slice(start, start + block_size)
            product[rows[block]] = dense.take(column_indices[:, block], axis=0).sum(
                axis=0
            )
    return product


def add_sketch(
    sketch: np.ndarray, matrix: Ragged, idf: np.ndarray, weighted_probe: np.ndarray
) -> None:
    """Add ``A.T @ A @ probe`` to ``sketch`` in place, where ``A`` holds L2-normalised TF-IDF rows."""
    squared_norms = np.maximum(matrix.reduce(idf[matrix.values] ** 2), 1)
    projected = sparse_dense_matmul(matrix, weighted_probe)
    projected /= squared_norms[:, None]
    packed_coords = np.sort(matrix.values << 32 | matrix.owners)
    starts = np.flatnonzero(is_run_start(packed_coords >> 32))
    columns = packed_coords[starts] >> 32
    transposed = Ragged(
        packed_coords & 0xFFFFFFFF, np.append(starts, len(packed_coords))
    )
    sketch[columns] += sparse_dense_matmul(transposed, projected) * idf[columns, None]


def singular_vectors(sketch: np.ndarray, probe: np.ndarray, rank: int) -> np.ndarray:
    """Recover the leading right singular vectors of ``A``, as columns, from ``A.T @ A @ probe``."""
    core = probe.T.astype(np.float64) @ sketch
    eigenvalues, eigenvectors = np.linalg.eigh((core + core.T) / 2)
    is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    squared_singular_values, rotation = np.linalg.eigh(factor.T @ factor)
    return (
        factor @ (rotation / np.sqrt(squared_singular_values))[:, ::-1][:, :rank]
    ).astype(np.float32)


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model. ``term_vectors`` holds the singular vectors, with each row weighted by its term's IDF."""

    terms: TermIndex
    term_vectors: np.ndarray

    def project(self, matrix: Ragged) -> np.ndarray:
        """Project rows returned by ``terms.matrix`` into the latent space."""
        return sparse_dense_matmul(matrix, self.term_vectors)


def fit_latent_space(
    docs: DataFrame,
    text: Column,
    queries: Ragged,
    passage_words: int,
    rank: int,
    max_columns: int = 1 << 15,
) -> LatentSpace:
    """Fit a latent space on all passages of ``docs`` plus the query passages in ``queries``.

    The vocabulary is limited to query terms, since no other term can make a passage similar to a
    query. The queries get the same total weight as the corpus. Otherwise a growing corpus would push
    the rare terms that distinguish the queries out of the leading components.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    terms = TermIndex(queries.values, max_columns)
    broadcast_terms = broadcast(terms)
    query_matrix = terms.matrix(queries)

    def build_matrix(texts: pa.Array) -> Ragged:
        return broadcast_terms.value.matrix(
            split_passages(words.tokenize_normalised(texts), passage_words)[0]
        )

    def update_counts(counts: np.ndarray, texts: pa.Array) -> None:
        matrix = build_matrix(texts)
        counts += np.bincount(matrix.values, minlength=len(counts))
        counts[-1] += matrix.rows

    counts = tasks.sum_over_texts(
        docs, text, update_counts, terms.columns + 1, np.int64
    )
    frequencies = counts[:-1] + np.bincount(
        query_matrix.values, minlength=terms.columns
    )
    num_passages = int(counts[-1])
    idf = (
        1 + np.log((1 + num_passages + query_matrix.rows) / (1 + frequencies))
    ).astype(np.float32)

    probe = np.random.default_rng(0).standard_normal(
        (terms.columns, rank + _OVERSAMPLING), np.float32
    )
    broadcast_weights = broadcast((idf, probe * idf[:, None]))

    def update_sketch(sketch: np.ndarray, texts: pa.Array) -> None:
        add_sketch(sketch, build_matrix(texts), *broadcast_weights.value)

    sketch = tasks.sum_over_texts(docs, text, update_sketch, probe.shape, np.float32)
    sketch *= query_matrix.rows / max(num_passages, query_matrix.rows)
    add_sketch(sketch, query_matrix, *broadcast_weights.value)
    return LatentSpace(terms, singular_vectors(sketch, probe, rank) * idf[:, None])
