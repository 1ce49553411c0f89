"""Test PII detection against reference regexes, and identifier discovery through bootstrapping.

All addresses, numbers and identifiers are synthetic.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from feedloom.llm import personal_data, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (*match.span(), pii_type)
        for pii_type, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def collect_pattern_spans(spark, texts):
    spans_df = make_documents(spark, texts).select(
        "doc_id", personal_data.find_rule_based_spans(F.col("text")).alias("spans")
    )
    return [list(map(tuple, row.spans)) for row in collect_sorted_by_id(spans_df)]


def collect_identifiers(df):
    return [
        [
            row.text[start:end]
            for start, end, pii_type in row.spans
            if pii_type == "identifier"
        ]
        for row in collect_sorted_by_id(df)
    ]


def test_rule_based_spans_match_reference_patterns(spark):
    parts = [
        "a@b.c",
        "1.2.3.4",
        "256",
        "0000255",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
        "+30569309025904",
    ]
    parts += [*"_.@ -+9é😀\n٣", "9" * 25]
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=n % 14)) for n in range(1500)),
        " é ".join(parts * 150),
    ]
    assert collect_pattern_spans(spark, texts) == list(map(plain_spans, texts))


def test_long_runs_do_not_cause_stack_overflow_or_quadratic_runtime(spark):
    runs = ["7" * 400_000, "a" * 400_000, "1 " * 200_000, "a." * 200_000]
    spans = collect_pattern_spans(
        spark, [*(f"{run}, x@y.z" for run in runs), "x@y" + ".z" * 200_000]
    )
    assert spans == [*[[(400_002, 400_007, "email")]] * 4, [(0, 400_003, "email")]]


@pytest.mark.parametrize("broadcast_rows", [100_000, 0])
def test_bootstrapping_learns_patterns_from_seeds_and_discovered_identifiers(
    spark, configure, broadcast_rows
):
    configure({"spark.feedloom.broadcastRows": broadcast_rows})
    seed_texts = [f"Please contact user{n}@mail.example today" for n in range(200)]
    first_round_texts = [
        f"please CONTACT hx-{n}-tk soon. Login: hx-{n}-tk" for n in range(20)
    ]
    negative_texts = [f"see part AB-10{n} here" for n in range(20)] + [
        "see part a@b.example here",
        "contact someone",
    ]
    duplicate_texts = ["ordered from 10.0.0.1 twice"] * 50 + [
        "ordered from SHOP-99 twice"
    ]
    texts = [
        "é login: zz77qq",
        *first_round_texts,
        *seed_texts,
        *negative_texts,
        *duplicate_texts,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents(spark, texts, spans="old", _digest="mine")
    result_df = personal_data.find_personal_data(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_identifiers(result_df) == [
        ["zz77qq"],
        *([f"hx-{n}-tk"] * 2 for n in range(20)),
        *[[]] * (len(texts) - 21),
    ]


def test_custom_seeds_bootstrap_unknown_identifier_format(spark):
    docs_df = make_documents(
        spark,
        [f"patient no. P{n:06d} was seen" for n in range(10)] + ["in room R12345"],
    )
    seeds_df = spark.createDataFrame(
        [*([f"P{n:06d}"] for n in range(9)), [None]], "value string"
    )
    assert collect_identifiers(
        personal_data.find_personal_data(docs_df, seeds=seeds_df)
    )[-2:] == [["P000009"], []]


def test_redaction_masks_overlaps_once_and_handles_thousands_of_spans(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 1.2.3.4@b.example, +30569309025904!",
        "a@b.c",
        "é x@y.z;" * 5000,
    ]
    redacted_df = personal_data.redact(
        personal_data.find_personal_data(make_documents(spark, texts))
    )
    assert [row.text for row in collect_sorted_by_id(redacted_df)] == [
        *EDGE_CASE_TEXTS,
        "😀 [EMAIL], [PHONE]!",
        "[EMAIL]",
        "é [EMAIL];" * 5000,
    ]
    assert personal_data.find_personal_data(make_documents(spark, [])).isEmpty()


def test_query_reports_reference_spans_without_python_udfs(spark, data_dir):
    result_df = queries.personal_data_spans(spark, data_dir)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    for row, doc in zip(
        collect_sorted_by_id(result_df),
        collect_sorted_by_id(queries.read_corpus_table(spark, data_dir, "documents")),
        strict=True,
    ):
        expected = [
            f"{pii_type}:{start}:{end}"
            for start, end, pii_type in plain_spans(doc.text)
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(pii_type) for span in expected)
            for pii_type in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(row.spans.split(","))
