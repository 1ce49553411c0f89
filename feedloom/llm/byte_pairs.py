"""Byte-level byte-pair encoding (BPE) and decoding, run as DuckDB queries within each partition.

Each word is represented as one row per token position. A recursive CTE joins adjacent tokens to
the merge table and merges each word's leftmost lowest-rank pair until no mergeable pairs remain.
Decoding joins token ids to the vocabulary and concatenates the bytes in order. Each partition
encodes a distinct word once and caches the result. No shuffle is needed.
"""

import heapq
from collections.abc import Mapping
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from feedloom.llm import tasks
from feedloom.llm.ragged import Ragged, lengths_to_offsets, spans
from feedloom.llm.splitting import split_words

_MAX_CACHE_BYTES = 1 << 23
_MERGE_BATCH_BYTES = 1 << 16
_DECODE_BATCH_TOKENS = 1 << 17
# Each recursion step rewrites all of a word's rows, so the total cost is quadratic in word length.
_MAX_RECURSION_DEPTH = 256

# Each row also stores the next token. Merging a pair drops its left row, writes the merged token
# to its right row, and updates ``following`` on the preceding row.
MERGE_WORDS_SQL = """
WITH RECURSIVE state(word, place, token, following, finished) AS (
    SELECT word, place, token, following, false FROM letters
    UNION ALL
    SELECT word,
           CASE WHEN place > chosen THEN place - 1 ELSE place END,
           CASE WHEN place = chosen + 1 THEN merged ELSE token END,
           CASE WHEN place = chosen - 1 THEN merged ELSE following END,
           chosen IS NULL
    FROM state LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS merged, (best & 4294967295)::INTEGER AS chosen
        FROM (
            SELECT word, min(merged::BIGINT * 4294967296 + place) AS best
            FROM state JOIN merges USING (token, following)
            WHERE NOT finished
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT finished AND place IS DISTINCT FROM chosen
)
SELECT word, token FROM state WHERE finished ORDER BY word, place
"""

DECODE_TEXTS_SQL = """
SELECT text, count(*) AS tokens, unhex(string_agg(spelling, '' ORDER BY place)) AS bytes
FROM encoded JOIN vocabulary USING (token)
GROUP BY text
"""


class Vocabulary:
    """BPE token ranks and a merge table of all token pairs that concatenate to another token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.tokens = pa.array(list(ranks), pa.large_binary())
        self.ids = np.array(list(ranks.values()), np.int32)
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_index]], ranks[token[split_index:]], rank)
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        ]
        self.merges = np.array(merges, np.int32).reshape(-1, 3)


def merge_by_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word of any length using a heap, applying merges in the same order as ``MERGE_WORDS_SQL``."""
    ends = list(range(1, len(word) + 1))
    prev_starts = list(range(-1, len(word)))
    heap = []

    def push_pair(start: int) -> None:
        if start >= 0 and ends[start] < len(word):
            stop = ends[ends[start]]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, ends[start], stop))

    for start in range(len(word)):
        push_pair(start)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == stop:
            ends[start], ends[middle], prev_starts[stop] = stop, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[word[start:stop]] for start, stop in enumerate(ends) if stop]


class _Codec:
    """Per-task BPE codec with an in-memory DuckDB database and a cache of encoded words."""

    def __init__(self, vocabulary: Broadcast):
        self._vocabulary = vocabulary
        self._forget_words()

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._tokens = Ragged(np.zeros(0, np.int32), np.zeros(1, np.int64))

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        vocabulary = self._vocabulary.value
        connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        merges = pa.table(list(vocabulary.merges.T), ["token", "following", "merged"])
        connection.from_arrow(merges).create("merges")
        hex_tokens = pa.array(map(bytes.hex, vocabulary.ranks))
        connection.from_arrow(
            pa.table([vocabulary.ids, hex_tokens], ["token", "spelling"])
        ).create("vocabulary")
        return connection

    def _query(
        self, statement: str, name: str, **columns: np.ndarray
    ) -> dict[str, np.ndarray]:
        self._database.register(name, pa.table(columns))
        return self._database.execute(statement).fetchnumpy()

    def _merge_by_query(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_bytes = Ragged.of_bytes(words)
        tokens = self._vocabulary.value.byte_tokens[word_bytes.values]
        next_tokens = np.roll(tokens, -1)
        next_tokens[word_bytes.offsets[1:] - 1] = -1
        word_ids = word_bytes.owners.astype(np.int32)
        positions = spans(0, word_bytes.lengths).astype(np.int32)
        rows = self._query(
            MERGE_WORDS_SQL,
            "letters",
            word=word_ids,
            place=positions,
            token=tokens,
            following=next_tokens,
        )
        return rows["word"], rows["token"]

    def _merge(self, words: pa.Array) -> Ragged:
        """Return the token ids of each word. A word already in the vocabulary is a single token, as in tiktoken."""
        vocabulary = self._vocabulary.value
        lengths = pc.binary_length(words).to_numpy()
        vocab_indices = pc.index_in(words, vocabulary.tokens).fill_null(-1).to_numpy()
        parts = [
            (
                np.flatnonzero(vocab_indices >= 0),
                vocabulary.ids[vocab_indices[vocab_indices >= 0]],
            )
        ]
        pending_ids = np.flatnonzero(
            (vocab_indices < 0) & (lengths <= _MAX_RECURSION_DEPTH)
        )
        pending_words = words.take(pending_ids)
        for batch in tasks.iter_slices(
            pending_words, _MERGE_BATCH_BYTES, len(pending_words)
        ):
            local_ids, tokens = self._merge_by_query(pending_words[batch])
            parts.append((pending_ids[batch][local_ids], tokens))
        for word_id in np.flatnonzero(
            (vocab_indices < 0) & (lengths > _MAX_RECURSION_DEPTH)
        ):
            tokens = np.array(
                merge_by_heap(words[word_id].as_py(), vocabulary.ranks), np.int32
            )
            parts.append((np.full(len(tokens), word_id), tokens))
        word_ids, tokens = map(np.concatenate, zip(*parts))
        counts = np.bincount(word_ids, minlength=len(words))
        return Ragged(
            tokens[np.argsort(word_ids, kind="stable")], lengths_to_offsets(counts)
        )

    def encode(self, texts: pa.Array) -> Ragged:
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget_words()
        (words, offsets), cached = split_words(texts), self._tokens
        dict_encoded = words.dictionary_encode()
        # Build the hash table on this batch's distinct words rather than on the cache, to keep it small.
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        uncached_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = cached.rows + np.arange(len(uncached_words))
        new = self._merge(uncached_words)
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._tokens = Ragged(
            np.append(cached.values, new.values),
            lengths_to_offsets(np.append(cached.lengths, new.lengths)),
        )
        return Ragged(cache_indices[dict_encoded.indices.to_numpy()], offsets).expand(
            self._tokens
        )

    def decode(self, ids: Ragged) -> list[bytes | None]:
        text_ids = ids.owners.astype(np.int32)
        parts = [[] for _ in range(ids.rows)]
        valid_counts = np.zeros(ids.rows, int)
        for start in range(0, len(text_ids), _DECODE_BATCH_TOKENS):
            batch = slice(start, start + _DECODE_BATCH_TOKENS)
            positions = np.arange(len(text_ids[batch]), dtype=np.int32)
            rows = self._query(
                DECODE_TEXTS_SQL,
                "encoded",
                text=text_ids[batch],
                place=positions,
                token=ids.values[batch],
            )
            valid_counts[rows["text"]] += rows["tokens"]
            for text_id, part in zip(rows["text"].tolist(), rows["bytes"]):
                parts[text_id].append(part)
        return [
            b"".join(chunks) if is_valid else None
            for chunks, is_valid in zip(parts, valid_counts == ids.lengths)
        ]


def _create_codec(docs: DataFrame, vocabulary: Vocabulary) -> _Codec:
    return _Codec(docs.sparkSession.sparkContext.broadcast(vocabulary))


def _pack_id_rows(ids: Ragged) -> list[bytes]:
    return [ids.row(i).astype("<u4").tobytes() for i in range(ids.rows)]


def pack_ids(ids: Column) -> Column:
    """Pack an array of token ids as little-endian unsigned 32-bit integers, the training shard format."""

    def to_hex(token: Column) -> Column:
        token = F.coalesce(token, F.lit(-1))
        token_bytes = (
            F.shiftright(token, shift).bitwiseAND(255) for shift in (0, 8, 16, 24)
        )
        return F.concat(*(F.lpad(F.hex(byte), 2, "0") for byte in token_bytes))

    return F.unhex(F.array_join(F.transform(ids, to_hex), ""))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text without truncation, adding ``token_ids`` and ``n_tokens`` columns.

    Special-token strings are encoded as ordinary text. Null text is treated as empty and produces no
    ids. Pairs of equal rank merge left to right, and duplicate rows get identical ids. Empty input
    produces empty output, and input columns with the same names as the added ones are overwritten.
    """
    codec = _create_codec(docs, vocabulary)

    def encode_batch(texts: pa.Array) -> tasks.Columns:
        ids = codec.encode(texts)
        return ids.to_arrow(), ids.lengths

    fields = "token_ids array<int>, n_tokens bigint"
    return tasks.with_fields(docs, tasks.text_or_empty(text_col), encode_batch, fields)


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, given as an array or in ``pack_ids`` format, into a binary ``decoded`` column.

    Empty or null input decodes to empty bytes. Any null or out-of-vocabulary id makes the result null.
    """
    codec = _create_codec(df, vocabulary)

    def decode_batch(packed: pa.Array) -> tasks.Columns:
        ids = [
            np.frombuffer(buffer, "<i4", len(buffer) // 4)
            for buffer in packed.to_pylist()
        ]
        return [
            codec.decode(
                Ragged(
                    np.concatenate(ids), lengths_to_offsets([len(row) for row in ids])
                )
            )
        ]

    ids = F.col(ids_col)
    packed = ids if df.select(ids).schema[0].dataType == BinaryType() else pack_ids(ids)
    return tasks.with_fields(
        df, F.coalesce(packed, F.lit(b"")), decode_batch, "decoded binary"
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and then decode in the same worker, adding ``packed_ids``, ``n_tokens`` and ``decoded``."""
    codec = _create_codec(docs, vocabulary)

    def round_trip_batch(texts: pa.Array) -> tasks.Columns:
        ids = codec.encode(texts)
        return _pack_id_rows(ids), ids.lengths, codec.decode(ids)

    fields = "packed_ids binary, n_tokens bigint, decoded binary"
    return tasks.with_fields(
        docs, tasks.text_or_empty(text_col), round_trip_batch, fields
    )
