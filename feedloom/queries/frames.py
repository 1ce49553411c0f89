"""Parsing, validation and market dashboard queries over the raw ticker topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import board, frames, ticks
from feedloom.sources.tables import read_table

WATCH_LIST = ("BTC-USD", "ETH-USD")


def parse_first_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each frame's first ticker, including the fields that stricter consumers filter on."""
    return frames.parse_first_ticker(
        read_table(spark, data_dir, "ticker_frames")
    ).selectExpr(
        "seq AS msg_id",
        "product_id",
        "price",
        "on_ticker_channel",
        "is_update",
        "unix_millis(frame_ts) AS frame_ts_ms",
        "unix_millis(ticker_ts) AS ticker_ts_ms",
    )


def parse_any_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ticks from both live frames and flat ticker messages."""
    return frames.parse_any_ticker(
        read_table(spark, data_dir, "ticker_frames")
    ).selectExpr(
        "seq AS msg_id",
        "shape",
        "product_id",
        "price",
        "unix_millis(received_at) AS received_ms",
    )


def validate_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each frame against the capture jobs' rules and report any rejection reason."""
    checked = frames.check_frames(read_table(spark, data_dir, "ticker_frames"))
    return checked.selectExpr("msg_id", "reason IS NULL AS is_valid", "reason")


def frame_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's timestamp in epoch and ISO 8601 formats."""
    return frames.extract_frame_times(read_table(spark, data_dir, "ticker_frames"))


def list_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products seen on the ticker channel, numbered in sorted order."""
    tickers = frames.extract_first_tickers(
        read_table(spark, data_dir, "ticker_frames"), []
    )
    products = ticks.list_products(tickers.where("on_ticker_channel"))
    return products.selectExpr("product_id", "CAST(sort_no AS int) AS sort_no").orderBy(
        "sort_no"
    )


def board_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest quote and active signal."""
    return board.build_quote_cards(read_table(spark, data_dir, "ticker_frames"))


def board_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candle charts for the last 1, 5, 15 and 30 minutes of the recording."""
    messages = read_table(spark, data_dir, "ticker_frames")
    return board.build_candle_charts(
        messages, ticks.get_max_timestamp(messages, "received_at")
    )


def watchlist_recent_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist prices received in the last two minutes of the recording."""
    messages = read_table(spark, data_dir, "ticker_frames")
    as_of = ticks.get_max_timestamp(messages, "received_at")
    prices = board.watchlist_prices(messages, WATCH_LIST, timedelta(minutes=2), as_of)
    return prices.selectExpr(
        "seq AS msg_id", "product_id", "unix_millis(ts) AS received_ms", "price"
    )
