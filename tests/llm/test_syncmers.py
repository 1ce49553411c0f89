"""Tests for closed syncmer selection, fingerprinting and similarity matching."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from feedloom.llm import syncmers
from feedloom.llm.syncmers import Syncmers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)


def collect_anchors(spark, texts, scheme=Syncmers()):
    rows = collect_sorted_by_id(
        syncmers.fingerprint_documents(make_documents(spark, texts), syncmers=scheme)
    )
    return [
        [(anchor & 0xFFFFFFFF, anchor >> 32) for anchor in row.anchors] for row in rows
    ]


def collect_matches(spark, pairs):
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "doc_id int, a string, b string"
    )
    match_col = syncmers.match(*(Syncmers().anchors(F.col(name)) for name in "ab"))
    return [
        row.match
        for row in collect_sorted_by_id(
            pairs_df.select("doc_id", match_col.alias("match"))
        )
    ]


@pytest.mark.parametrize(
    "scheme", [Syncmers(), Syncmers(12, 4, syncmers.CHARACTER_PATTERN), Syncmers(2, 1)]
)
def test_selects_exactly_kmers_with_min_smer_at_either_end(spark, scheme):
    text = generate_text(300, 1) + " ba" * 30
    tokens = list(text) if scheme.unit == syncmers.CHARACTER_PATTERN else text.split()
    smers_df = spark.createDataFrame(
        [tokens[n : n + scheme.s] for n in range(len(tokens) - scheme.s + 1)]
    )
    smer_hashes = [
        row[0]
        for row in smers_df.select(F.hash(*map(F.hash, smers_df.columns))).collect()
    ]
    windows = [
        smer_hashes[n : n + scheme.k - scheme.s + 1]
        for n in range(len(tokens) - scheme.k + 1)
    ]
    positions = [position for position, _ in collect_anchors(spark, [text], scheme)[0]]
    assert positions == [
        n for n, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]
    assert max(curr - prev for prev, curr in pairwise(positions)) <= scheme.k - scheme.s


def test_passage_anchors_are_context_independent(spark):
    passage = generate_text(80, 1)
    standalone, embedded = collect_anchors(
        spark,
        [
            passage,
            f"{generate_text(33, 2)}\n\n{passage.upper()} {generate_text(20, 3)}",
        ],
    )
    assert [
        (position - 33, kmer)
        for position, kmer in embedded
        if 33 <= position <= 33 + 80 - 8
    ] == standalone


def test_similarity_reflects_shared_passages_and_positions(spark):
    first, second, other = (generate_text(1000, seed) for seed in (1, 2, 3))
    text = f"{first} {second}"
    words = text.split()
    phrases = " ".join(
        " ".join(words[start : start + 8]) for start in range(1900, 500, -100)
    )
    candidates = [
        text,
        f"{generate_text(100, 4)} {text}",
        f"{second} {first}",
        f"{first} {other}",
        other,
        phrases,
    ]
    same, shifted, swapped, half, unrelated, scattered = collect_matches(
        spark, [(text, candidate) for candidate in candidates]
    )
    assert (same.likeness, same.shift, shifted.shift) == (1, 0, 100)
    assert min(shifted.likeness, swapped.likeness) > 0.9
    assert half.likeness == pytest.approx(1 / 3, abs=0.05)
    assert (unrelated.likeness, unrelated.shift, scattered.likeness) == (0, None, 0)


def test_fingerprints_round_trip_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 500_000, generate_text(200_000, 1)]
    fingerprints_df = syncmers.fingerprint_documents(
        make_documents(spark, texts, anchors="old", fingerprint="old")
    )
    parsed = syncmers.parse_fingerprint(F.col("fingerprint"))
    checks = (
        parsed == F.col("anchors"),
        syncmers.match(parsed, F.col("anchors"))["likeness"],
    )
    rows = collect_sorted_by_id(
        fingerprints_df.select("doc_id", "fingerprint", *checks)
    )
    assert [row[2:] for row in rows] == [(True, 1)] * len(texts)
    fingerprints = [row.fingerprint for row in rows]
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[7] == fingerprints[8]
    )
    assert len(set(fingerprints)) == len(texts) - 3
    assert syncmers.fingerprint_documents(make_documents(spark, [])).isEmpty()


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    fingerprints_df = syncmers.fingerprint_documents(
        spark.range(3).selectExpr("string(id) AS text")
    )
    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
