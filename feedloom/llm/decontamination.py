"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

Overlapping passages of each document are projected into a latent space (``latent``) and compared
blockwise with the benchmark passages by cosine similarity. Each candidate is verified against its
surrounding words, using their longest common subsequence with the item and the presence of its answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.columns import unique_column_name
from feedloom.llm import latent, tasks, words
from feedloom.llm.ragged import Ragged
from feedloom.sources.locations import materialize

# Process both sides of the search in blocks so that their matrix product fits in the CPU cache.
_PASSAGES_PER_BLOCK = 512


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Settings for candidate retrieval and verification.

    A passage is a candidate for a benchmark passage if their latent cosine similarity is at least
    ``min_cosine`` and its projection covers at least ``min_coverage`` of the benchmark vector, which
    rules out matches on a single rare word. It is a leak if its context contains ``min_overlap`` of the
    item's words in order, and at least ``min_words`` words (all of them for a shorter item). If the
    answer is also present, ``paraphrase_overlap`` is enough. An item without an answer is treated as a
    completion task whose answer is its last ``closing_words`` words. For long items, matching
    ``excerpt_words`` words in order around one passage also counts as a leak.

    A benchmark larger than ``shard_chars`` characters is searched in multiple shards, so per-process
    memory does not grow with benchmark size.
    """

    rank: int = 256
    passage_words: int = 32
    min_cosine: float = 0.35
    min_coverage: float = 0.35
    min_overlap: float = 0.6
    min_words: int = 12
    paraphrase_overlap: float = 0.4
    closing_words: int = 8
    excerpt_words: int = 32
    shard_chars: int = 8_000_000


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the length of the longest common subsequence, using bit-parallel dynamic programming."""
    position_masks: dict[int, int] = {}
    for position, token in enumerate(left):
        position_masks[token] = position_masks.get(token, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for token in right:
        if matches := unmatched & position_masks.get(token, 0):
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(left) - unmatched.bit_count()


class BenchmarkShard:
    """One shard of benchmark items, tokenized and split into passages to search for."""

    def __init__(self, items: pa.Table, rules: LeakDetectionConfig):
        self.rules = rules
        self.ids = items["item_id"].to_pylist()
        self.texts = words.tokenize_normalised(items["text"].combine_chunks())
        self.answers = words.tokenize_normalised(items["answer"].combine_chunks())
        self.passages, self.items = latent.split_passages(
            self.texts, rules.passage_words
        )

    def confirm(
        self, passage_idx: int, doc_tokens: np.ndarray, start: int
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, answer_found)`` if the candidate at word ``start`` is a leak, otherwise None."""
        rules = self.rules
        item_idx = self.items[passage_idx]
        item_tokens = self.texts.row(item_idx)
        answer = self.answers.row(item_idx)
        words_before = self.passages.offsets[passage_idx] - self.texts.offsets[item_idx]
        words_after = (
            self.texts.offsets[item_idx + 1] - self.passages.offsets[passage_idx + 1]
        )
        margin = len(item_tokens) // 2 + 1
        low = max(start - words_before - margin, 0)
        high = start + rules.passage_words + words_after + margin
        num_matched = lcs_length(item_tokens.tolist(), doc_tokens[low:high].tolist())
        answer = answer if len(answer) else item_tokens[-rules.closing_words :]
        answer_found = (
            answer.tobytes()
            in doc_tokens[low : high + rules.passage_words + len(answer)].tobytes()
        )
        overlap = num_matched / len(item_tokens)
        is_copy = overlap >= rules.min_overlap and num_matched >= min(
            rules.min_words, len(item_tokens)
        )
        is_paraphrase = answer_found and overlap >= rules.paraphrase_overlap
        return (
            (overlap, answer_found)
            if is_copy
            or is_paraphrase
            or self._is_excerpt(item_tokens, words_before, doc_tokens, start)
            else None
        )

    def _is_excerpt(
        self,
        item_tokens: np.ndarray,
        item_start: int,
        doc_tokens: np.ndarray,
        doc_start: int,
    ) -> bool:
        def get_context(tokens: np.ndarray, start: int) -> list[int]:
            margin = self.rules.passage_words // 2
            return tokens[max(start - margin, 0) : start + 3 * margin].tolist()

        return (
            lcs_length(
                get_context(item_tokens, item_start), get_context(doc_tokens, doc_start)
            )
            >= self.rules.excerpt_words
        )


class BenchmarkIndex:
    """A search index over one benchmark shard, projected into the latent space of the corpus."""

    def __init__(self, benchmark: BenchmarkShard, space: latent.LatentSpace):
        self._benchmark, self._space = benchmark, space
        vectors = space.project(space.terms.matrix(benchmark.passages))
        self._norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-6)
        self._rulers = vectors / self._norms[:, None] ** 2

    def candidates(self, texts: Ragged) -> Iterator[tuple[int, int, int, float]]:
        """Yield the text index, word offset, benchmark passage index and cosine similarity of each candidate."""
        rules = self._benchmark.rules
        half_passages, text_indices = latent.split_passages(
            texts, rules.passage_words // 2
        )
        word_offsets = half_passages.offsets[:-1] - texts.offsets[text_indices]
        matrix = self._space.terms.matrix(half_passages)
        has_next = np.append(np.diff(text_indices) == 0, False)
        for start in range(0, half_passages.rows, _PASSAGES_PER_BLOCK):
            stop = min(start + _PASSAGES_PER_BLOCK, half_passages.rows)
            # Projection is linear, so each overlapping passage's vector is the sum of two adjacent halves.
            half_vectors = self._space.project(
                matrix.take(np.arange(start, stop + 1) % half_passages.rows)
            )
            vectors = half_vectors[1:] * has_next[start:stop, None].astype(np.float32)
            vectors += half_vectors[:-1]
            for row, passage_idx, cosine in self._close_pairs(vectors):
                yield int(text_indices[start + row]), int(
                    word_offsets[start + row]
                ), passage_idx, cosine

    def _close_pairs(self, vectors: np.ndarray) -> Iterator[tuple[int, int, float]]:
        rules = self._benchmark.rules
        for start in range(0, len(self._rulers), _PASSAGES_PER_BLOCK):
            coverage = vectors @ self._rulers[start : start + _PASSAGES_PER_BLOCK].T
            rows, columns = np.divmod(
                np.flatnonzero(coverage >= rules.min_coverage), coverage.shape[1]
            )
            passage_indices = start + columns
            cosines = (
                coverage[rows, columns]
                * self._norms[passage_indices]
                / np.linalg.norm(vectors[rows], axis=1)
            )
            is_similar = cosines >= rules.min_cosine
            yield from zip(
                *(
                    column[is_similar].tolist()
                    for column in (rows, passage_indices, np.minimum(cosines, 1))
                )
            )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the best verified match for each benchmark item in each text."""
        benchmark = self._benchmark
        tokens = words.tokenize_normalised(texts)
        best_matches = {}
        for text_idx, start, passage_idx, cosine in self.candidates(tokens):
            if result := benchmark.confirm(passage_idx, tokens.row(text_idx), start):
                key = (text_idx, benchmark.items[passage_idx])
                candidate = (*result, cosine, -start)
                best_matches[key] = max(candidate, best_matches.get(key, candidate))
        leaks_by_text = [[] for _ in range(tokens.rows)]
        for (text_idx, item_idx), (
            overlap,
            answer_found,
            cosine,
            start,
        ) in best_matches.items():
            leaks_by_text[text_idx].append(
                (benchmark.ids[item_idx], overlap, answer_found, cosine, -start)
            )
        return leaks_by_text


def _iter_shards(
    items: DataFrame, rules: LeakDetectionConfig
) -> Iterator[BenchmarkShard]:
    total_chars = (
        items.agg(F.sum(F.length("text") + F.length("answer") + 1)).first()[0] or 0
    )
    num_shards = math.ceil(total_chars / rules.shard_chars)
    for shard_idx in range(num_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_shards)) == shard_idx
        ).toArrow()
        shard = BenchmarkShard(
            shard_items.sort_by([(name, "ascending") for name in items.columns]), rules
        )
        if shard.passages.rows:
            yield shard


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
    rules: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Add ``leaks``, the benchmark items found anywhere in each text, and a ``contaminated`` flag.

    Each leak contains ``item_id``, ``overlap`` (the fraction of the item's words found in order),
    ``answer_found``, the latent ``cosine`` similarity and ``first_word`` (the passage's word offset).
    Each item is listed once, sorted by id, with its best passage; ties go to the earliest passage.
    Matching ignores case and punctuation.

    Texts and items that are null or have no words never match, nor does an empty benchmark. Items are
    deduplicated, duplicate documents each get a result, and a null item id is reported as null.
    Empty input yields empty output. Existing columns with the same names as the outputs are overwritten.
    """
    items = benchmark.select(
        F.col(item_id_col).alias("item_id"),
        tasks.text_or_empty(item_text_col).alias("text"),
        (tasks.text_or_empty(answer_col) if answer_col else F.lit("")).alias("answer"),
    ).distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    leaks_type = f"array<struct<item_id:{id_type},overlap:double,answer_found:boolean,cosine:double,first_word:int>>"
    text = tasks.text_or_empty(text_col)
    leaks_col = unique_column_name("_leaks", docs)
    shard_leaks_col = unique_column_name("_latest", docs)

    def append_shard_leaks(df: DataFrame, shard: BenchmarkShard) -> DataFrame:
        space = latent.fit_latent_space(
            docs, text, shard.passages, rules.passage_words, rules.rank
        )
        index_bc = docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(shard, space)
        )
        df = tasks.with_fields(
            df,
            text,
            lambda texts: [index_bc.value.leaks(texts)],
            f"{shard_leaks_col} {leaks_type}",
        )
        return df.withColumn(leaks_col, F.concat(leaks_col, shard_leaks_col)).drop(
            shard_leaks_col
        )

    result = docs.withColumn(leaks_col, F.array().cast(leaks_type))
    for shard_idx, shard in enumerate(_iter_shards(items, rules)):
        result = append_shard_leaks(materialize(result) if shard_idx else result, shard)
    return result.withColumns(
        {"leaks": F.sort_array(leaks_col), "contaminated": F.size(leaks_col) > 0}
    ).drop(leaks_col)
