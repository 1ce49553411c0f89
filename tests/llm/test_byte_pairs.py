"""Test that byte-pair encoding matches tiktoken and round-trips losslessly."""

import hashlib
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import byte_pairs, queries
from feedloom.llm.splitting import SPLIT_PATTERN, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)

TRICKY_CHARACTERS = (
    "'stremvldA1²é中😀.\N{COMBINING ACUTE ACCENT} \n\t\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}"
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_byte_pair_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(TRICKY_CHARACTERS, max_size=25), max_size=5))
def test_split_words_matches_split_pattern(texts):
    words, offsets = split_words(pa.array(texts, pa.string()))
    actual = [
        words[start:stop].to_pylist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [
        [word.encode() for word in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    merge_ties = ["a" * length for length in (3, 7, 255, 256, 257, 20_001)]
    special_cases = [
        "<|endoftext|>",
        "I'll  say 's \x1c\r\n\n x",
        generate_text(3000, 2).replace(" ", ""),
        " " * 999 + ".",
    ]
    texts = [*EDGE_CASE_TEXTS, *merge_ties, *special_cases, generate_text(500_000, 1)]
    encoded_df = byte_pairs.encode(
        make_documents(spark, texts, token_ids="old", decoded="old"), vocabulary
    )
    rows = collect_sorted_by_id(byte_pairs.decode(encoded_df, vocabulary).drop("text"))
    assert [row.token_ids for row in rows] == list(map(expected_ids, texts))
    assert [(row.decoded, row.n_tokens) for row in rows] == [
        ((text or "").encode(), len(row.token_ids)) for text, row in zip(texts, rows)
    ]


def test_vocabulary_word_is_single_token_even_if_unreachable_by_merges(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"bb": 257}
    rows = collect_sorted_by_id(
        byte_pairs.encode(
            make_documents(spark, ["abc", "abcbbb"]), byte_pairs.Vocabulary(ranks)
        )
    )
    assert [row.token_ids for row in rows] == [[256], [97, 98, 99, 257, 98]]


def test_unknown_ids_decode_to_null_and_empty_input_returns_no_rows(spark, vocabulary):
    ids_df = spark.createDataFrame(
        enumerate([None, [], [1, 10**6], [None]]), "doc_id int, token_ids array<int>"
    )
    assert [
        row.decoded
        for row in collect_sorted_by_id(
            byte_pairs.decode(ids_df.coalesce(1), vocabulary)
        )
    ] == [b"", b"", None, None]
    assert byte_pairs.round_trip(make_documents(spark, []), vocabulary).isEmpty()


def test_query_digests_match_tiktoken(spark, data_dir, expected_ids):
    def compute_digests(doc):
        ids = expected_ids(doc.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), (doc.text or "").encode()
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    docs = collect_sorted_by_id(queries.read_corpus_table(spark, data_dir, "documents"))
    assert list(
        map(tuple, collect_sorted_by_id(queries.byte_pair_digests(spark, data_dir)))
    ) == list(map(compute_digests, docs))
