"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import cores, fragments, jaccard, queries
from feedloom.llm.components import connected_components
from feedloom.llm.ragged import Ragged, lengths_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    replace_words,
    generate_text,
)


def brute_force_similarity_join(
    texts: dict, width: int, threshold: Fraction
) -> list[tuple]:
    def get_shingles(text):
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        return {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    components, degrees = {doc_id: {doc_id} for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([3, 5, 8, 9]),
    st.integers(0, 99),
)
def test_sets_at_similarity_threshold_share_a_segment_key(
    overlap, left_fraction, threshold_tenths, seed
):
    rng = np.random.default_rng(seed)
    threshold = Fraction(threshold_tenths, 10)
    num_differences = int(overlap / threshold) - overlap
    shingles = rng.integers(0, 2**64, overlap + num_differences, np.uint64)
    num_left_only = round(left_fraction * num_differences)
    pair = np.sort(shingles[: num_left_only + overlap]), np.sort(
        shingles[num_left_only:]
    )
    common_mask = np.resize(rng.random(64) < 0.5, fragments.NUM_COUNTERS)
    shingle_sets = Ragged(
        np.concatenate(pair),
        lengths_to_offsets([len(shingle_set) for shingle_set in pair]),
    )
    keys, _ = fragments.segment_keys(shingle_sets, common_mask, threshold)
    assert not num_differences or set(keys.row(0)) & set(keys.row(1))


@pytest.mark.parametrize(
    ("width", "threshold", "broadcast_rows"), [(3, "0.9", 100_000), (5, "0.8", 0)]
)
def test_components_and_degrees_match_brute_force(
    spark, configure, width, threshold, broadcast_rows
):
    configure({"spark.feedloom.broadcastRows": broadcast_rows})
    edit_chain = [generate_text(120, 1)]
    for seed in range(30):
        edit_chain.append(replace_words(edit_chain[-1], 2, seed))
    near_duplicates = [
        replace_words(generate_text(150, 2), seed % 5, seed) for seed in range(120)
    ]
    shared_prefix_texts = [
        f"{generate_text(100, 3)} {generate_text(seed % 30, seed)}"
        for seed in range(60)
    ]
    nested_prefixes = [" ".join(map(str, range(length))) for length in range(1, 50)]
    texts = [
        *edit_chain,
        *near_duplicates,
        *shared_prefix_texts,
        *nested_prefixes,
        *EDGE_CASE_TEXTS,
        "SAME\ttext",
        "é",
        "É",
    ]
    random.Random(0).shuffle(texts)
    docs_df = make_documents(spark, texts, size="clash", digest="clash")
    components_df = jaccard.jaccard_components(
        docs_df, "doc_id", "text", width, float(threshold), block_sets=16
    )
    assert list(
        map(tuple, collect_sorted_by_id(components_df))
    ) == brute_force_similarity_join(dict(enumerate(texts)), width, Fraction(threshold))


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_set_is_central_iff_worst_case_similarity_meets_threshold(threshold):
    for centre_size, num_missing, num_added in product(
        range(30, 90), range(15), range(15)
    ):
        is_central = cores.is_central(
            centre_size - num_missing,
            centre_size - num_missing + num_added,
            centre_size,
            threshold,
        )
        assert is_central == (
            Fraction(centre_size - 2 * num_missing, centre_size + 2 * num_added)
            >= threshold
        )


def test_near_duplicates_are_compared_only_with_texts_outside_their_core(
    spark, monkeypatch
):
    captured_dfs = []
    original_link_tiles = jaccard._link_tiles
    monkeypatch.setattr(
        jaccard,
        "_link_tiles",
        lambda df, limit: captured_dfs.append(df) or original_link_tiles(df, limit),
    )
    near_duplicates = [
        replace_words(generate_text(200, 1), 1, seed) for seed in range(400)
    ]
    texts = [
        *(replace_words(generate_text(200, 1), 4, seed) for seed in range(400, 406)),
        *near_duplicates,
        *near_duplicates[:9],
    ]
    components_df = jaccard.jaccard_components(
        make_documents(spark, texts), block_sets=8
    )
    assert list(
        map(tuple, collect_sorted_by_id(components_df))
    ) == brute_force_similarity_join(dict(enumerate(texts)), 5, Fraction(4, 5))
    assert {
        row.left for row in captured_dfs[0].select("left").distinct().collect()
    } == {0}


def test_deduplication_handles_duplicate_rows_null_ids_and_long_texts(spark):
    long_text = generate_text(150_000, 1)
    rows = [
        (7, long_text),
        (3, replace_words(long_text, 500, 1)),
        (5, "twice"),
        (5, "twice"),
        (6, "twice"),
        (None, "twice"),
    ]
    docs_df = spark.createDataFrame(
        [*rows, (8, None), (9, None)], "doc_id bigint, text string"
    )
    docs_df = docs_df.selectExpr("'mine' AS _rank", "*", "map(1, 2) AS component_id")
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(
        (row.doc_id for row in deduplicated_df.drop("text").collect()), key=str
    ) == [3, 5, 8, 9, None]


def test_empty_table_has_no_components(spark):
    assert jaccard.jaccard_components(make_documents(spark, [])).isEmpty()


def test_chain_and_star_components_use_smallest_node_as_root(spark):
    chain = random.Random(1).sample(range(-5, 55), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
        ).collect()
    )
    assert roots == {
        **dict.fromkeys(range(-4, 55), -5),
        **dict.fromkeys([*range(101, 200), 999], 100),
    }


def test_query_matches_brute_force(spark, data_dir):
    texts = dict(
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = collect_sorted_by_id(queries.near_duplicate_classes(spark, data_dir))
    assert list(map(tuple, actual)) == brute_force_similarity_join(
        texts, 3, Fraction(9, 10)
    )
