"""Candles, indicators and signals over the stored tick history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import averages, candles, indicators, ticks
from feedloom.queries.inputs import read_priced_ticks, read_timestamped_ticks
from feedloom.queries.workspace import Workspace
from feedloom.sources.tables import read_table
from feedloom.sources.topics import open_topic
from feedloom.streaming.market import build_rsi_messages


def ohlc_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLC candles for each product."""
    return candles.build_candles(read_timestamped_ticks(spark, data_dir)).drop(
        "tick_count"
    )


def fill_candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute candles with an empty bar for every minute in which a product did not trade."""
    return candles.fill_gaps(ohlc_candles(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's hourly realized volatility from one-minute close-to-close returns."""
    hourly = candles.realized_volatility(read_timestamped_ticks(spark, data_dir))
    return hourly.withColumnRenamed("period_start_ms", "hour_start_ms")


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's five-second moving average, including late ticks."""
    return averages.moving_average(read_timestamped_ticks(spark, data_dir))


def price_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw price points for the last five minutes of the tick history."""
    series = read_timestamped_ticks(spark, data_dir)
    points = ticks.build_price_line(
        series, timedelta(minutes=5), ticks.get_max_timestamp(series, "ts")
    )
    return points.selectExpr(
        "product_id", "point_no", "seq", "unix_millis(ts) AS ts_ms", "price"
    )


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks that arrived more than one second out of order."""
    late_df = ticks.find_late_ticks(read_timestamped_ticks(spark, data_dir))
    return late_df.selectExpr(
        "seq", "product_id", "unix_millis(ts) AS ts_ms", "behind_us"
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index over 100 ticks, with and without the current price change."""
    return indicators.add_rsi(read_priced_ticks(spark, data_dir))


def rsi_zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish RSI values to a topic and read back the latest 1,000 per product, adding their zone."""
    workspace = Workspace(spark)
    open_topic(spark, workspace / "rsi").append(
        build_rsi_messages(read_priced_ticks(spark, data_dir))
    )
    latest_rsi = ticks.get_latest_ticks(
        indicators.read_rsi_messages(workspace.messages("rsi")), 1000
    )
    return latest_rsi.drop("age").withColumn(
        "zone", indicators.rsi_zone(F.col("rsi14"))
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger bands over 20 ticks."""
    bands = indicators.add_bollinger_bands(read_priced_ticks(spark, data_dir))
    return bands.select("seq", "product_id", "price", "upper_band", "sma", "lower_band")


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price change over a five-tick sliding window."""
    return indicators.add_momentum(read_priced_ticks(spark, data_dir))


def trading_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all call and put signals in the tick history."""
    return indicators.trading_signals(
        ticks.filter_priced_ticks(read_table(spark, data_dir, "ticks"))
    ).selectExpr(
        "seq",
        "product_id",
        "signal_type",
        "price",
        "unix_millis(ts) AS ts_ms",
        "confidence",
        "upper_band",
        "sma",
        "lower_band",
        "momentum",
    )


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate of each product's signals against the next tick's price."""
    return indicators.signal_outcomes(read_priced_ticks(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each product's tick-to-tick returns, for choosing a label threshold."""
    quantiles = indicators.return_quantiles(read_priced_ticks(spark, data_dir))
    return quantiles.select("product_id", "percentile", "return_count", "estimate")
