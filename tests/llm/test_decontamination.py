"""Test latent semantic retrieval against dense linear algebra and exhaustive search."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedloom.llm import latent, queries, words
from feedloom.llm.decontamination import LeakDetectionConfig, lcs_length, find_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    replace_words,
    insert_passage,
    generate_text,
)


def make_benchmark(spark, texts):
    return make_documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def collect_leaked_item_ids(leaks_df):
    return [
        [leak.item_id for leak in row.leaks] for row in collect_sorted_by_id(leaks_df)
    ]


@given(
    st.lists(st.integers(0, 3), max_size=70), st.lists(st.integers(0, 4), max_size=70)
)
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    dp = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, j in np.ndindex(len(first), len(second)):
        dp[i + 1, j + 1] = max(
            dp[i, j] + (first[i] == second[j]), dp[i, j + 1], dp[i + 1, j]
        )
    assert lcs_length(first, second) == dp[-1, -1]


def test_sketch_singular_vectors_match_dense_svd():
    passages = words.tokenize_normalised(
        pa.array([generate_text(90, seed) for seed in range(50)] + [""])
    )
    term_index = latent.TermIndex(passages.values, max_columns=300)
    matrix = term_index.matrix(passages)
    rng = np.random.default_rng(1)
    idf = rng.uniform(1, 5, 300)
    projection = rng.standard_normal((300, 60))
    dense = np.zeros((matrix.rows, 300))
    dense[matrix.owners, matrix.values] = idf[matrix.values]
    dense = dense[:-1] / np.linalg.norm(dense[:-1], axis=1, keepdims=True)
    sketch = np.zeros_like(projection)
    latent.add_sketch(sketch, matrix, idf, projection * idf[:, None])
    assert sketch == pytest.approx(dense.T @ dense @ projection)
    cosine_similarities = np.linalg.svd(dense)[2][:10] @ latent.singular_vectors(
        sketch, projection, 10
    )
    assert np.abs(cosine_similarities) == pytest.approx(np.eye(10), abs=1e-4)


def test_detects_copies_and_paraphrases_with_more_passages_than_dimensions(spark):
    items = [generate_text(20 + seed % 60, seed) for seed in range(300)]
    copies = [
        insert_passage(generate_text(300, 1000 + n), item.upper().replace(" ", ", "), n)
        for n, item in enumerate(items)
    ]
    paraphrases = [
        replace_words(item, item.count(" ") // 4, n) for n, item in enumerate(items)
    ]
    paraphrases = [
        insert_passage(generate_text(300, 2000 + n), item, n)
        for n, item in enumerate(paraphrases)
    ]
    short_quotes = [
        insert_passage(generate_text(300, 3000 + n), " ".join(item.split()[3:9]), n)
        for n, item in enumerate(items)
    ]
    leaked_ids = collect_leaked_item_ids(
        find_leaks(
            make_documents(spark, copies + paraphrases + short_quotes),
            make_benchmark(spark, items),
        )
    )
    assert leaked_ids[:300] == [[n] for n in range(300)]
    assert (
        np.mean([item_ids == [n] for n, item_ids in enumerate(leaked_ids[300:600])])
        >= 0.9
    )
    assert sum(map(bool, leaked_ids[600:])) <= 3


def test_low_overlap_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = "which river flows through the old capital of the northern kingdom before it reaches the grey sea"
    paraphrase = "the river that flows past the former capital of that northern kingdom and ends in a grey bay"
    benchmark_df = spark.createDataFrame(
        [("q", question, "the Varn")], "name string, question string, answer string"
    )
    texts = [
        f"{generate_text(40, 1)} {paraphrase} is {answer}. {generate_text(40, 2)}"
        for answer in ("the Varn", "unknown")
    ]
    answered, unanswered = collect_sorted_by_id(
        find_leaks(
            make_documents(spark, texts),
            benchmark_df,
            "text",
            "name",
            "question",
            "answer",
        )
    )
    assert [
        (leak.item_id, leak.answer_found, leak.overlap < 0.6) for leak in answered.leaks
    ] == [("q", True, True)]
    assert not unanswered.contaminated


def test_handles_edge_cases_long_text_and_sharded_benchmark(spark):
    items = [
        generate_text(40, 1),
        None,
        "",
        "?!",
        generate_text(40, 2),
        generate_text(40, 2),
        generate_text(400, 3),
    ]
    excerpt = insert_passage(
        generate_text(200, 8), " ".join(items[6].split()[100:150]), 8
    )
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(250_000, 9)} {items[0]}",
        f"{items[6]} {items[4]} {items[4]}",
        excerpt,
    ]
    docs_df = make_documents(spark, texts, leaks="old", _leaks="mine")
    benchmark_df = make_benchmark(spark, items)
    leaks_df = find_leaks(
        docs_df.union(docs_df.where("doc_id = 10")),
        benchmark_df.union(benchmark_df),
        rules=LeakDetectionConfig(shard_chars=1500),
    )
    assert [
        (row._leaks, [leak.item_id for leak in row.leaks])
        for row in collect_sorted_by_id(leaks_df.drop("text"))
    ] == [
        ("mine", item_ids)
        for item_ids in [*[[]] * len(EDGE_CASE_TEXTS), [0], [4, 5, 6], [4, 5, 6], [6]]
    ]


def test_empty_tables_have_no_leaks(spark):
    assert collect_leaked_item_ids(
        find_leaks(make_documents(spark, ["some text"]), make_benchmark(spark, []))
    ) == [[]]
    assert find_leaks(
        make_documents(spark, []), make_benchmark(spark, ["some text"])
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    docs, items = (
        queries.read_corpus_table(spark, data_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    verbatim_ids = {
        doc.doc_id
        for doc in docs
        if any(item.text in (doc.text or "") for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, data_dir).collect()
        if row.contaminated
    }
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids - verbatim_ids) <= len(verbatim_ids) // 10
