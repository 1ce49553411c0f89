"""Tests for number, timestamp and JSON parsing. Malformed inputs are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.functions import json_text, numbers, times
from tests.building import values


def apply_to_inputs(spark, function, inputs, data_type="string") -> dict:
    df = spark.createDataFrame([(item,) for item in inputs], f"given {data_type}")
    return dict(df.select("given", function(F.col("given"))).collect())


def test_read_number_accepts_only_finite_decimal_strings(spark):
    valid = {
        "1": 1.0,
        " +2.50 ": 2.5,
        "-.5": -0.5,
        "3.": 3.0,
        "1.5E+3": 1500.0,
        "0": 0.0,
    }
    invalid = [
        "",
        "N/A",
        "1,204.50",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1_0",
        "٣",
        None,
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert apply_to_inputs(spark, numbers.read_number, expected) == expected


def test_parse_timestamp_requires_valid_datetime_and_truncates_to_microseconds(spark):
    valid = {
        "2025-02-18T04:20:19.909066957Z": 1739852419909066,
        "2025-02-18T04:20:19": 1739852419000000,
        "2025-02-18T09:50:19.9+05:30": 1739852419900000,
        "2025-02-18T03:50:19-00:30": 1739852419000000,
        "1969-12-31T23:59:59.9995Z": -500,
    }
    invalid = [
        "2025",
        "2025-02-18",
        "2025-02-30T00:00:00Z",
        "2025-02-18T24:00:00Z",
        "2025-02-18 04:20:19",
        "2025-02-18T04:20:19.1234567890Z",
        "2025-02-18T04:20:19Z\n",
        "0000-01-01T00:00:00Z",
        "",
        None,
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert (
        apply_to_inputs(
            spark, lambda text: F.unix_micros(times.parse_timestamp(text)), expected
        )
        == expected
    )


def test_timestamps_format_as_utc_during_session_timezone_dst_gap(spark):
    def format_iso_and_slash(text):
        timestamp = times.parse_timestamp(text)
        return F.array(
            times.format_iso_timestamp(timestamp),
            times.format_slash_timestamp(timestamp),
        )

    assert apply_to_inputs(
        spark,
        format_iso_and_slash,
        ["2025-03-09T02:30:00.12Z", "2025-03-09T22:30:00+01:00"],
    ) == {
        "2025-03-09T02:30:00.12Z": [
            "2025-03-09T02:30:00.120000",
            "2025/03/09 02:30:00",
        ],
        "2025-03-09T22:30:00+01:00": ["2025-03-09T21:30:00", "2025/03/09 21:30:00"],
    }


@pytest.mark.parametrize(
    ("unit", "text"),
    [("seconds", "2023-11-14T22:13:20"), ("millis", "1970-01-20T16:13:20")],
)
def test_from_epoch_respects_unit_and_returns_null_when_out_of_range(spark, unit, text):
    def format_epoch(epoch):
        return times.format_iso_timestamp(times.from_epoch(epoch, unit))

    expected = {1700000000: text, 2**62: None}
    assert apply_to_inputs(spark, format_epoch, expected, "bigint") == expected


def test_epochs_round_down_before_1970(spark):
    def round_epoch(micros):
        timestamp = F.timestamp_micros(micros)
        return F.array(
            times.to_epoch(timestamp, "millis"), times.whole_second_ms(timestamp)
        )

    assert apply_to_inputs(spark, round_epoch, [-500], "bigint") == {-500: [-1, -1000]}


def test_parse_json_object_requires_single_complete_object(spark):
    valid = [
        "{}",
        ' {"a": "x"}\n',
        '{"a": "x", "list": 5}',
        '{"_end_of_payload": true}',
    ]
    malformed = [
        '{"a": "x"} tail',
        '{"a": "x"}{"a": "y"}',
        '{"a": "x"},{"a": "y"}',
        '{"a": "x"}]}',
        '{"a": "x"},{"_end_of_payload":true}]} forged',
        '{"a": "x"},{"_end_of_payload":1}]} forged',
        '{"a": "x", "list": [1',
        '{"a": "x",}',
        '{"a": NaN}',
        "{'a': 'x'}",
        '[{"a": "x"}]',
        '"{}"',
        "null",
        "7",
        "",
        None,
    ]
    results = apply_to_inputs(
        spark,
        lambda text: json_text.parse_json_object(text, "a string, list array<int>"),
        valid + malformed,
    )
    assert [text for text, parsed in results.items() if parsed is not None] == valid
    assert (results[valid[2]].a, results[valid[2]].list) == ("x", None)


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("abc"), children),
    max_leaves=8,
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    documents=st.lists(
        st.dictionaries(st.sampled_from("abc"), JSON_VALUES), min_size=10
    )
)
def test_parse_json_object_rejects_truncated_input(spark, documents):
    complete_texts = {json.dumps(document) for document in documents}
    prefixes = {text[:end] for text in complete_texts for end in range(len(text) + 1)}
    schema = "a string, b array<struct<c string>>"
    results = apply_to_inputs(
        spark, lambda text: json_text.parse_json_object(text, schema), prefixes
    )
    assert {
        text for text, parsed in results.items() if parsed is not None
    } == complete_texts


def test_to_json_message_includes_null_fields(spark):
    df = spark.sql("SELECT string(NULL) AS a, map('k', string(NULL)) AS b")
    message_df = df.select(json_text.to_json_message("a", "b").alias("text"))
    assert values(message_df, "text") == ['{"a":null,"b":{"k":null}}']
