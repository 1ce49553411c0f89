"""Tests for candles, averages, indicators and windows on series small enough to verify by hand."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta
from itertools import pairwise
from statistics import fmean, pstdev

import pytest

from feedloom.operators import averages, candles, indicators, ticks
from feedloom.queries import history, history_sql
from feedloom.schemas import TICK_SCHEMA
from tests.building import (
    START_MS,
    timestamp_at,
    messages,
    random_walk,
    make_series,
    make_timed_series,
    values,
)
from tests.comparing import run_sql

SECOND = timedelta(seconds=1)


def reference_rsi(prices):
    deltas = [curr - prev for prev, curr in pairwise(prices)]
    gains = sum(delta for delta in deltas if delta > 0)
    losses = -sum(delta for delta in deltas if delta < 0)
    return 100 * gains / (gains + losses) if losses else 100.0


def test_drops_ticks_without_product_or_finite_price(spark):
    rows = [
        (0, "A", None, 0.0),
        (1, None, timestamp_at(1), 1.0),
        (2, "", timestamp_at(2), -1.0),
    ]
    rows += [
        (3 + n, "A", timestamp_at(3), invalid_price)
        for n, invalid_price in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    raw_df = spark.createDataFrame(rows, TICK_SCHEMA)
    assert values(ticks.filter_priced_ticks(raw_df), "seq") == [0, 2]
    assert values(ticks.filter_timestamped_ticks(raw_df), "seq") == [2]


def test_candles_use_event_time_and_fill_gaps_with_nulls(spark):
    candles_df = candles.fill_gaps(
        candles.build_candles(
            make_timed_series(spark, [(30, 5), (10, 1), (30, 7), (120, 9)])
        )
    )
    assert values(candles_df, *candles.OHLC_COLUMNS, order="bar_start_ms") == [
        (1, 7, 1, 7),
        (None, None, None, None),
        (9, 9, 9, 9),
    ]


def test_candles_break_timestamp_ties_by_seq_across_int64_range(spark):
    sequence_numbers = [-(2**63), -1, 2**37 - 1, 2**37, 2**63 - 1]
    rows = [
        (seq, "A", timestamp_at(59.999999), float(price))
        for price, seq in enumerate(sequence_numbers)
    ]
    ticks_df = spark.createDataFrame(rows, TICK_SCHEMA)
    assert values(candles.build_candles(ticks_df), "open", "close") == [(0, 4)]
    assert values(
        candles.build_candles(ticks_df.where("price IN (2, 3)")), "open", "close"
    ) == [(2, 3)]


@pytest.mark.parametrize("period", [2, 6, 14, 26])
def test_rsi_matches_reference_for_custom_periods(spark, period):
    prices = random_walk(60, seed=period)
    expected = [
        reference_rsi(prices[end - period : end + 1])
        for end in range(period, len(prices))
    ]
    actual = values(
        indicators.add_rsi(make_series(spark, prices), period),
        "rsi_with_last",
        order="seq",
    )
    assert actual == pytest.approx(expected, abs=6e-5)


def test_long_gap_is_filled_completely(spark):
    candles_df = candles.build_candles(
        make_timed_series(spark, [(0, 1), (10_000, 2)]), SECOND
    )
    starts = values(
        candles.fill_gaps(candles_df, SECOND), "bar_start_ms", order="bar_start_ms"
    )
    assert starts == list(range(START_MS, START_MS + 10_000_001, 1000))


def test_each_tick_contributes_to_five_sliding_windows(spark):
    averages_df = averages.moving_average(make_timed_series(spark, [(10, 1), (12, 3)]))
    end_offset_expr = f"(window_end - {START_MS}) div 1000"
    assert dict(values(averages_df, end_offset_expr, "ma5s")) == {
        11: 1,
        12: 1,
        13: 2,
        14: 2,
        15: 2,
        16: 3,
        17: 3,
    }


def test_window_size_must_be_multiple_of_slide():
    with pytest.raises(ValueError, match="multiple"):
        averages.SlidingWindows(5 * SECOND, 2 * SECOND)


def test_only_rsi_with_last_includes_latest_price_change(spark):
    rsi_df = indicators.add_rsi(make_series(spark, [10, 12, 11, 14, 9, 10]), period=4)
    assert values(rsi_df, "rsi14", "rsi_with_last", order="seq") == [
        (83.3333, 45.4545),
        (33.3333, 40.0),
    ]


def test_rsi_recovers_precision_after_spike_leaves_window(spark):
    prices = [1.0, 1e30, *random_walk(130, seed=2), *[5.0] * 101]
    expected = [
        reference_rsi(prices[end - 100 : end]) for end in range(100, len(prices))
    ]
    actual = values(
        indicators.add_rsi(make_series(spark, prices)), "rsi14", order="seq"
    )
    assert actual == pytest.approx(expected, abs=6e-5)
    assert actual[-1] == 100


def test_rsi_thresholds_are_inclusive_and_invalid_values_are_skipped(spark):
    rsi_values = [70, 69.9999, 30, None, "high", [50]]
    rsi_df = indicators.read_rsi_messages(
        messages(
            spark, [*({"product_id": "A", "rsi14": value} for value in rsi_values), "{"]
        )
    )
    zones_df = rsi_df.withColumn("zone", indicators.rsi_zone(rsi_df["rsi14"]))
    assert values(zones_df, "zone", order="seq") == [
        "overbought",
        "neutral",
        "oversold",
    ]


@pytest.mark.parametrize("length", [20, 50])
def test_bollinger_bands_equal_price_exactly_for_constant_series(spark, length):
    bands_df = indicators.add_bollinger_bands(
        make_series(spark, [0.1] * length), length
    )
    assert values(bands_df, "lower_band", "sma", "upper_band") == [(0.1, 0.1, 0.1)]


@pytest.mark.parametrize("length", [1, 200])
def test_bollinger_bands_match_reference_for_custom_lengths(spark, length):
    prices = random_walk(length + 3, seed=length)
    windows = [prices[start : start + length] for start in range(4)]
    bands_df = indicators.add_bollinger_bands(
        make_series(spark, prices), length, deviations=1.5
    )
    expected = [fmean(window) + 1.5 * pstdev(window) for window in windows]
    assert values(bands_df, "upper_band", order="seq") == pytest.approx(
        expected, rel=1e-12
    )


def test_momentum_is_zero_until_there_are_five_prices(spark):
    momentum_df = indicators.add_momentum(make_series(spark, [1, 2, 4, 8, 16, 32]))
    assert values(momentum_df, "momentum", order="seq") == [0, 0, 0, 0, 15, 30]


@pytest.mark.parametrize(
    ("ending", "expected"),
    [
        ([70, 100, 100, 100, 75], [("CALL_BUY", 97.25, 5)]),
        ([130, 100, 100, 100, 125], [("PUT_BUY", 102.75, -5)]),
        ([100] * 5, []),
    ],
)
def test_signal_requires_band_breach_and_reversal_momentum(spark, ending, expected):
    signals_df = indicators.trading_signals(make_series(spark, [*[100] * 15, *ending]))
    assert values(signals_df, "signal_type", "sma", "momentum") == expected


@pytest.mark.parametrize(
    ("after", "expected"), [([], []), ([100], [(1, 1)]), ([75], [(1, 0)])]
)
def test_signal_is_evaluated_against_next_price_when_available(spark, after, expected):
    prices = [*[100] * 15, 70, 100, 100, 100, 75, *after]
    assert (
        values(
            indicators.signal_outcomes(make_series(spark, prices)), "signals", "hits"
        )
        == expected
    )


def test_tick_exactly_one_second_behind_is_not_late(spark):
    late_df = ticks.find_late_ticks(
        make_timed_series(spark, [(10, 1), (9, 1), (8.999999, 1), (20, 1), (10, 1)])
    )
    assert values(late_df, "seq", "behind_us", order="seq") == [
        (2, 1_000_001),
        (4, 10_000_000),
    ]


def test_price_line_includes_cutoff_and_numbers_points_by_timestamp(spark):
    ticks_df = make_timed_series(spark, [(9, 1), (5, 2), (4.999, 3), (5, 4)])
    line_df = ticks.build_price_line(ticks_df, 5 * SECOND, as_of=timestamp_at(10))
    assert values(line_df, "price", order="point_no") == [2, 4, 1]


def test_incomplete_batch_is_dropped(spark):
    batches_df = ticks.assign_count_batches(make_series(spark, range(5)), size=2)
    assert values(batches_df, "batch_no", "batch_pos", order="seq") == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]


@pytest.mark.parametrize(("size", "slide"), [(3, 1), (5, 2), (4, 4), (2, 5)])
def test_count_windows_match_series_slices(spark, size, slide):
    prices = list(range(13))
    windows_df = ticks.build_hopping_windows(
        ticks.number_ticks(make_series(spark, prices)), size, slide
    )
    expected = [prices[start : start + size] for start in range(0, 14 - size, slide)]
    assert values(windows_df, "prices", order="window_no") == expected


def test_approx_quantiles_are_observed_returns_within_rank_tolerance(spark, data_dir):
    exact = run_sql(data_dir, history_sql.SORTED_RETURNS).to_pydict()
    returns = dict(zip(exact["product_id"], exact["returns"], strict=True))
    estimates = history.approx_return_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(returns)
    for product, percentile, count, estimate in estimates:
        min_rank = bisect_left(returns[product], estimate) + 1
        max_rank = bisect_right(returns[product], estimate)
        tolerance = count / 1000 + 1
        assert count == len(returns[product])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_detects_outliers_from_median_and_any_change_after_constant_prices(spark):
    anomalies_df = indicators.detect_anomalies(
        make_series(spark, [10, 12, 11, 13, 30, 13, 13, 13, 13, 14]), window=4
    )
    assert values(
        anomalies_df, "price", "median_price", "deviation", "score", order="seq"
    ) == [
        (30, 11.5, 1, pytest.approx(0.6745 * 18.5)),
        (14, 13, 0, None),
    ]


def test_returns_span_gaps_and_are_bucketed_by_hour_of_later_close(spark):
    points = [(50, 2), (1, 9), (61, 0), (130, 4), (7300, 1), (7400, 1)]
    hourly_df = candles.realized_volatility(make_timed_series(spark, points))
    assert values(
        hourly_df,
        f"period_start_ms - {START_MS}",
        "return_count",
        "volatility",
        order="period_start_ms",
    ) == [
        (0, 1, pytest.approx(math.log(2))),
        (7_200_000, 2, pytest.approx(math.log(4))),
    ]


@pytest.mark.parametrize("length", [8000, 24_000])
def test_moving_average_partition_size_stays_bounded_as_history_grows(
    spark, configure, length
):
    configure({"spark.feedloom.taskRows": 1000, "spark.sql.shuffle.partitions": 2})
    first, last = -500, length - 501
    seconds_df = spark.createDataFrame(
        [("A", n) for n in range(first, last + 1)], "product_id string, n bigint"
    )
    history_df = seconds_df.selectExpr(
        "product_id", "timestamp_seconds(n) AS ts", "double(n) AS price"
    )
    actual = values(
        averages.moving_average(history_df),
        "window_end",
        "ma5s",
        "spark_partition_id()",
    )
    expected = [
        (end * 1000, (max(end - 5, first) + min(end - 1, last)) / 2)
        for end in range(first + 1, last + 6)
    ]
    assert sorted(row[:2] for row in actual) == expected
    partition_ids = [row[2] for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) <= 2500
