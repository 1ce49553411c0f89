"""Tests for message parsing, validation, routing and enrichment. Malformed payloads are synthetic."""

import json

import pytest

from feedloom.operators import board, frames
from feedloom.operators import messages as routing
from tests.building import (
    ABSENT,
    START_MS,
    timestamp_at,
    make_frame,
    messages,
    make_ticker,
    values,
)

TRUNCATED_FRAME = json.dumps(make_frame(make_ticker()))[:-4]


@pytest.mark.parametrize(
    ("options", "kept"),
    [
        ({}, [0, 1, 2, 3, 4]),
        ({"require_channel": True}, [0, 1, 3, 4]),
        ({"require_update": True}, [0, 2, 3, 4]),
        ({"time_from": "frame"}, [0, 1, 2, 4]),
        ({"time_from": "ticker"}, [4]),
        ({"time_from": "frame_or_arrival"}, [0, 1, 2, 3, 4]),
    ],
)
def test_parse_first_ticker_filters_by_options(spark, options, kept):
    payloads = [
        make_frame(make_ticker(price="0"), make_ticker("second")),
        make_frame(make_ticker(), kind="snapshot"),
        make_frame(make_ticker(), channel=ABSENT),
        make_frame(make_ticker(), timestamp="2025"),
        make_frame(make_ticker(time="2025-01-01T00:00:00Z")),
        make_frame(make_ticker(price="N/A"), make_ticker()),
        make_frame(make_ticker("")),
        make_frame(
            events=[
                {"type": "update", "tickers": []},
                *make_frame(make_ticker())["events"],
            ]
        ),
        make_ticker(),
        TRUNCATED_FRAME,
        None,
    ]
    ticks_df = frames.parse_first_ticker(messages(spark, payloads), **options)
    assert values(ticks_df, "seq", "product_id", order="seq") == [
        (seq, "A") for seq in kept
    ]


def test_top_level_fields_determine_shape_even_when_null(spark):
    payloads = [
        {"product_id": "F", "price": 1e-7},
        make_frame(make_ticker(), product_id="F", price="2"),
        make_frame(make_ticker(), product_id="F", price=None),
        make_frame(make_ticker(), product_id="F", note=None),
        make_frame(make_ticker(), kind="snapshot"),
    ]
    ticks_df = frames.parse_any_ticker(messages(spark, payloads))
    assert values(ticks_df, "seq", "shape", "product_id", "price", order="seq") == [
        (0, "flat", "F", 1e-7),
        (1, "flat", "F", 2.0),
        (3, "frame", "A", 10.5),
    ]


def test_any_validation_error_rejects_entire_frame(spark):
    bad_snapshot = make_frame(make_ticker(best_bid=""), kind="snapshot")["events"]
    cases = [
        (make_frame(make_ticker(last_size="", low_52_w=""), timestamp="soon"), None),
        (make_frame(events=[]), None),
        (
            make_frame(events=make_frame(make_ticker())["events"] + bad_snapshot),
            "ticker lacks a readable best_bid",
        ),
        (make_frame(make_ticker(high_52_w=None)), "ticker lacks high_52_w"),
        (make_frame(None), "ticker lacks type"),
        (make_frame(events=[{"type": "update"}]), "event lacks tickers"),
        (make_frame(make_ticker(), timestamp=ABSENT), "frame lacks timestamp"),
        (TRUNCATED_FRAME, "not a JSON object"),
    ]
    payloads, reasons = zip(*cases, strict=True)
    checked_df = frames.check_frames(messages(spark, payloads))
    assert values(checked_df, "reason", order="msg_id") == list(reasons)


def test_flatten_updates_emits_every_update_ticker_with_position(spark):
    snapshot = make_frame(make_ticker("S"), kind="snapshot")
    update = make_frame(make_ticker("A"), make_ticker("B", last_size="2"))
    payloads = [
        make_frame(events=snapshot["events"] + update["events"], sequence_num=ABSENT),
        make_frame(make_ticker(), channel="status"),
    ]
    flattened_df = frames.flatten_updates(messages(spark, payloads))
    columns = (
        "event_pos",
        "ticker_pos",
        "product_id",
        "last_size",
        "parent_sequence_num",
    )
    assert values(flattened_df, *columns) == [
        (1, 0, "A", None, None),
        (1, 1, "B", 2.0, None),
    ]


def test_routes_messages_without_product_to_fallback_topics(spark):
    payloads = [
        make_frame(make_ticker("Ö/x ", price=None), channel="other"),
        make_frame(make_ticker("")),
        TRUNCATED_FRAME,
        None,
    ]
    routed_df = routing.route_by_product(messages(spark, payloads))
    assert values(routed_df, "topic", order="msg_id") == [
        "Ö/x ",
        *["unknown-ticker"] * 3,
    ]
    results_df = spark.createDataFrame([("A",), (None,)], "product_id string")
    assert values(routing.route_results(results_df, "-ma5s"), "topic") == [
        "A-ma5s",
        "unknown-ma5s",
    ]


def test_key_by_id_uses_only_top_level_string_or_integer_ids(spark):
    ids = ["007", "", "a b", -5, 10**45, 1.5, 2.0, True, [1], None]
    payloads = [*({"id": value} for value in ids), {"actor": {"id": 1}}, '{"id": "1"']
    keys = values(routing.key_by_id(messages(spark, payloads)), "key", order="msg_id")
    assert keys == ["007", "", "a b", "-5", str(10**45), *[None] * 7]


def test_epoch_conversion_preserves_unknown_fields_and_wraps_errors(spark):
    extra_fields = {
        "nested": {"time_epoch_ms": 1, "list": [1.25, None, "é\n"]},
        "flag": True,
    }
    timestamped_payload = {"at": timestamp_at(0.0019).isoformat(), **extra_fields}
    error_like_payload = {"parse_error": "bad_json", "raw": "x", "more": 1}
    payloads = [
        timestamped_payload,
        {**timestamped_payload, "time_epoch_ms": None},
        error_like_payload,
        {"at": None},
        "{} x",
        None,
    ]
    converted_df = routing.add_epoch_ms(messages(spark, payloads), member="at")
    texts = values(converted_df, "payload", order="msg_id")
    assert [json.loads(text) for text in texts] == [
        {**timestamped_payload, "time_epoch_ms": START_MS + 1},
        {**timestamped_payload, "time_epoch_ms": START_MS + 1},
        error_like_payload,
        {"parse_error": "bad_time", "raw": '{"at": null}'},
        {"parse_error": "bad_json", "raw": "{} x"},
        {"parse_error": "bad_json", "raw": None},
    ]
    assert texts[1].count("time_epoch_ms") == 2
    outcomes = values(
        routing.classify_epoch_outcomes(converted_df, "at"), "outcome", order="msg_id"
    )
    assert outcomes == [
        "converted",
        "converted",
        "unchanged",
        "bad_time",
        "bad_json",
        "bad_json",
    ]


def test_quote_card_shows_latest_quote_and_signal_for_latest_price(spark):
    dip_prices = [*[100] * 15, 70, 100, 100, 100, 75]
    payloads = [
        *(make_frame(make_ticker("full", str(price))) for price in dip_prices),
        *[make_frame(make_ticker("full", ABSENT, best_bid=""))] * 25,
        *(make_frame(make_ticker("short", str(price))) for price in dip_prices[1:]),
    ]
    cards_df = board.build_quote_cards(messages(spark, payloads))
    assert values(
        cards_df, "price", "best_bid", "active_signal", order="product_id"
    ) == [
        ("N/A", "", "CALL_BUY"),
        ("75", "1.5", None),
    ]


def test_cutoff_is_inclusive_for_charts_and_exclusive_for_watchlist(spark):
    points = [(29, "1"), (30, "2"), (150, "3")]
    messages_df = messages(
        spark,
        [
            make_frame(make_ticker(price=price), second=second)
            for second, price in points
        ],
    )
    chart_df = board.build_candle_charts(
        messages_df, as_of=timestamp_at(90), lookback_minutes=[1, 1]
    )
    assert values(chart_df, "open", order="bar_start_ms") == [2.0, None, 3.0]
    watchlist_df = board.watchlist_prices(
        messages_df,
        ["A", "A", "a"],
        timestamp_at(1) - timestamp_at(0),
        as_of=timestamp_at(2),
    )
    assert values(watchlist_df, "seq") == [2]
