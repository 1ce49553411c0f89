"""Streaming jobs that compute indicators, signals and market board tables from the ticker topic."""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.times import format_iso_timestamp
from feedloom.operators import board, candles, indicators, stores, ticks
from feedloom.operators.frames import parse_any_ticker, parse_first_ticker
from feedloom.operators.messages import to_messages
from feedloom.schemas import TICK_SCHEMA
from feedloom.sources.topics import open_topic
from feedloom.streaming.pieces import LANDED_SEGMENT
from feedloom.streaming.run import Batch, Run, append_files
from feedloom.streaming.series import SeriesHistory

RSI_FIELDS = {"product_id": "string", "price": "double", "rsi14": "double"}
SIGNALS_TOPIC = "trading-signals"
SIGNAL_FIELDS = {
    "product_id": "string",
    "signal_type": "string",
    "price": "double",
    "timestamp": "string",
    "confidence": "double",
    "metadata": "struct<upper_band double, sma double, lower_band double, momentum double>",
}
ANOMALY_FIELDS = {
    "product_id": "string",
    "price": "double",
    "median_price": "double",
    "deviation": "double",
    "score": "double",
}
COUNT_WINDOW_SCHEMA = "product_id string, seq bigint, prices array<double>"


def build_rsi_messages(
    series: DataFrame, period: int = indicators.RSI_PERIOD
) -> DataFrame:
    """Compute the relative strength index (RSI) of a price series and serialize it as messages."""
    return to_messages(indicators.add_rsi(series, period), RSI_FIELDS)


def publish_rsi(
    spark: SparkSession,
    source: str,
    topic: str,
    run: Run,
    product: str | None = None,
    period: int = indicators.RSI_PERIOD,
) -> StreamingQuery:
    """Publish the relative strength index for each tick, optionally filtered to one product."""
    history = SeriesHistory(spark, run, period)
    sink = open_topic(spark, topic)

    def process_batch(frames: DataFrame, batch: Batch) -> None:
        new_ticks = ticks.filter_by_product(parse_first_ticker(frames), product).select(
            "seq", "product_id", "price"
        )
        with history.before(new_ticks, batch) as series:
            sink.append(build_rsi_messages(series, period), batch.name)

    return run.in_order(spark, source, process_batch)


def publish_anomalies(
    spark: SparkSession,
    source: str,
    topic: str,
    run: Run,
    window: int = indicators.ANOMALY_WINDOW,
    threshold: float = indicators.ANOMALY_THRESHOLD,
) -> StreamingQuery:
    """Publish an alert for each tick that is an outlier relative to its product's recent prices."""
    history = SeriesHistory(spark, run, window)
    sink = open_topic(spark, topic)

    def process_batch(frames: DataFrame, batch: Batch) -> None:
        with history.before(
            parse_first_ticker(frames).select("seq", "product_id", "price"), batch
        ) as series:
            sink.append(
                to_messages(
                    indicators.detect_anomalies(series, window, threshold),
                    ANOMALY_FIELDS,
                ),
                batch.name,
            )

    return run.in_order(spark, source, process_batch)


def publish_signals(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    length: int = indicators.DEFAULT_SIGNAL_RULE.length,
    deviations: float = indicators.DEFAULT_SIGNAL_RULE.deviations,
) -> StreamingQuery:
    """Publish call and put signals to the trading-signals topic of an output directory or broker."""
    rule = indicators.SignalRule(length, deviations)
    sink = open_topic(spark, open_topic(spark, output).address_of(SIGNALS_TOPIC))
    history = SeriesHistory(spark, run, rule.depth)

    def process_batch(frames: DataFrame, batch: Batch) -> None:
        with history.before(_parse_chart_ticks(frames), batch) as series:
            signals = indicators.trading_signals(series, rule).withColumns(
                {
                    "timestamp": format_iso_timestamp(F.col("ts")),
                    "metadata": F.struct("upper_band", "sma", "lower_band", "momentum"),
                }
            )
            sink.append(to_messages(signals, SIGNAL_FIELDS), batch.name)

    return run.in_order(spark, source, process_batch)


def _parse_chart_ticks(frames: DataFrame) -> DataFrame:
    parsed = parse_first_ticker(
        frames, require_channel=True, time_from="frame_or_arrival"
    )
    return parsed.select("seq", "product_id", "ts", "price")


class CountWindows(NamedTuple):
    """An output directory for windows of ``size`` ticks, emitted every ``slide`` ticks."""

    output: str
    size: int
    slide: int

    def of(self, series: DataFrame) -> DataFrame:
        if self.slide == 1:
            return ticks.build_sliding_windows(series, self.size)
        return ticks.build_hopping_windows(series, self.size, self.slide)


def emit_count_windows(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    size: int,
    slide: int,
    *,
    also: Sequence[CountWindows] = ()
) -> StreamingQuery:
    """Read a tick table and write a full window of ``size`` prices per product every ``slide`` ticks."""
    sinks = [CountWindows(output, size, slide), *also]
    if any(sink.size < 2 for sink in sinks):
        raise ValueError("a window must hold at least two ticks")
    if len({sink.output for sink in sinks}) < len(sinks):
        raise ValueError("each kind of window needs an output of its own")
    # All sinks share a single read of the ticks, so retain enough history for the largest window.
    max_size = max(sink.size for sink in sinks)
    history = SeriesHistory(
        spark, run, max_size - 1, numbered=any(sink.slide != 1 for sink in sinks)
    )

    def process_batch(df: DataFrame, batch: Batch) -> None:
        with history.before(ticks.filter_priced_ticks(df).drop("ts"), batch) as series:
            for sink in sinks:
                windows = sink.of(history.shortened(series, sink.size - 1))
                append_files(
                    windows.select("product_id", "seq", "prices"), sink.output, batch
                )

    return run.table_in_order(spark, source, TICK_SCHEMA, "seq", process_batch)


def keep_latest_quotes(
    spark: SparkSession, source: str, table: str, run: Run
) -> StreamingQuery:
    """Maintain a table of the latest quote for each product."""
    quote_table = stores.quote_table(spark, table)
    return run.in_any_order(
        spark, source, lambda frames, _: quote_table.merge(board.parse_quotes(frames))
    )


def keep_candles(
    spark: SparkSession,
    source: str,
    table: str,
    run: Run,
    bar: timedelta = candles.ONE_MINUTE,
) -> StreamingQuery:
    """Maintain a candle table, including the open bar. Late ticks update the bar they belong to."""
    candle_table = stores.candle_table(spark, table)

    def process_batch(frames: DataFrame, _: Batch) -> None:
        candle_table.merge(
            candles.build_partial_candles(_parse_chart_ticks(frames), bar)
        )

    return run.in_any_order(spark, source, process_batch)


def keep_price_history(
    spark: SparkSession,
    source: str,
    table: str,
    run: Run,
    length: int = stores.HISTORY_LENGTH,
) -> StreamingQuery:
    """Maintain each product's most recent prices from both live frames and replayed flat tickers.

    Recency follows the topic's append order, regardless of position or timestamp.
    """
    history_table = stores.price_history_table(spark, table, length)

    def process_batch(messages: DataFrame, _: Batch) -> None:
        parsed = parse_any_ticker(messages).fillna({"segment": LANDED_SEGMENT})
        history_table.merge(
            parsed.select(
                "product_id", "segment", "seq", "origin", "received_at", "price"
            )
        )

    return run.in_order(spark, source, process_batch)


def build_candle_history(
    spark: SparkSession, topic: str, table: str, bar: timedelta = candles.ONE_MINUTE
) -> DataFrame:
    """Backfill a new candle table from all replayed and live tickers in a topic, and return it."""
    parsed = ticks.filter_timestamped_ticks(
        parse_any_ticker(open_topic(spark, topic).scan())
    )
    candles_df = candles.build_candles(parsed, bar, logs=["segment"])
    candles_df.write.parquet(table)
    return spark.read.schema(candles_df.schema).parquet(table)
