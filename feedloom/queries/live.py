"""Queries that run the market streaming jobs against the recorded ticker topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.times import parse_timestamp
from feedloom.ml.features import LAGS
from feedloom.ml.logistic import BATCH_TICKS
from feedloom.operators import candles, stores
from feedloom.operators.messages import parse_json_messages
from feedloom.operators.ticks import get_max_timestamp
from feedloom.queries.workspace import Workspace
from feedloom.sources.tables import read_table, table_path
from feedloom.streaming import archive, averages, market, serving, transport


def stream_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-second moving averages from all product topics at the end of the input."""
    workspace = Workspace(spark)
    frames_path = table_path(data_dir, "ticker_frames")
    averages.publish_moving_average(
        spark, frames_path, workspace / "averages", workspace.run(), input_ends=True
    )
    return parse_json_messages(
        workspace.messages("averages"), averages.get_average_fields(), keep=["topic"]
    )


def watermarked_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-second moving averages for windows closed by Spark's watermark.

    The recording is processed as a single backlog, so no tick is late. Windows covering its last
    second remain open.
    """
    workspace = Workspace(spark)
    frames_path = table_path(data_dir, "ticker_frames")
    cores = spark.sparkContext.defaultParallelism
    query = averages.publish_watermarked_average(
        spark,
        frames_path,
        workspace / "averages",
        workspace.run(),
        state_partitions=cores,
    )
    query.awaitTermination()
    return parse_json_messages(
        workspace.messages("averages"), averages.get_average_fields(), keep=["topic"]
    )


def stream_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relative strength index (RSI) published for each tick."""
    workspace = Workspace(spark)
    frames_path = table_path(data_dir, "ticker_frames")
    market.publish_rsi(
        spark, frames_path, workspace / "rsi", workspace.run()
    ).awaitTermination()
    return parse_json_messages(workspace.messages("rsi"), market.RSI_FIELDS)


def stream_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for ticks that are outliers relative to their product's previous 100 prices."""
    workspace = Workspace(spark)
    frames_path = table_path(data_dir, "ticker_frames")
    market.publish_anomalies(
        spark, frames_path, workspace / "price-alerts", workspace.run()
    ).awaitTermination()
    return parse_json_messages(
        workspace.messages("price-alerts"), market.ANOMALY_FIELDS
    )


def stream_trading_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published call and put signals."""
    workspace = Workspace(spark)
    frames_path = table_path(data_dir, "ticker_frames")
    market.publish_signals(
        spark, frames_path, workspace / "signals", workspace.run()
    ).awaitTermination()
    signals = parse_json_messages(workspace.messages("signals"), market.SIGNAL_FIELDS)
    ts_ms = F.unix_millis(parse_timestamp(F.col("timestamp"))).alias("ts_ms")
    return signals.select(
        "msg_id",
        "product_id",
        "signal_type",
        "price",
        ts_ms,
        "confidence",
        "metadata.*",
    )


def stream_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count-based windows used for scoring (sliding) and retraining (tumbling)."""
    workspace = Workspace(spark)
    source_path = table_path(data_dir, "ticks")
    slide_by_size = {LAGS + 1: 1, BATCH_TICKS: BATCH_TICKS}
    sink, *extra_sinks = (
        market.CountWindows(workspace / f"of-{size}", size, slide)
        for size, slide in slide_by_size.items()
    )
    query = market.emit_count_windows(
        spark,
        source_path,
        sink.output,
        workspace.run(),
        sink.size,
        sink.slide,
        also=extra_sinks,
    )
    query.awaitTermination()
    sliding, tumbling = (
        workspace.rows(f"of-{size}", market.COUNT_WINDOW_SCHEMA).selectExpr(
            f"{size} AS window_size", "*"
        )
        for size in slide_by_size
    )
    return sliding.union(tumbling)


def stream_latest_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each product after the stream finishes."""
    workspace = Workspace(spark)
    frames_path = table_path(data_dir, "ticker_frames")
    market.keep_latest_quotes(
        spark, frames_path, workspace / "quotes", workspace.run()
    ).awaitTermination()
    return (
        stores.quote_table(spark, workspace / "quotes")
        .read()
        .withColumnRenamed("seq", "msg_id")
    )


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute candles after the stream finishes."""
    workspace = Workspace(spark)
    frames_path = table_path(data_dir, "ticker_frames")
    market.keep_candles(
        spark, frames_path, workspace / "candles", workspace.run()
    ).awaitTermination()
    return candles.finalize_candles(
        stores.candle_table(spark, workspace / "candles").read()
    )


def serve_market_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market board from the streamed quote and candle tables as of the end of the recording."""
    workspace = Workspace(spark)
    frames_path = table_path(data_dir, "ticker_frames")
    queries = [
        market.keep_latest_quotes(
            spark, frames_path, workspace / "quotes", workspace.run("quotes")
        ),
        market.keep_candles(
            spark, frames_path, workspace / "candles", workspace.run("candles")
        ),
    ]
    as_of = get_max_timestamp(
        read_table(spark, data_dir, "ticker_frames"), "received_at"
    )
    for query in queries:
        query.awaitTermination()
    return serving.market_board(
        spark, workspace / "quotes", workspace / "candles", as_of=as_of
    )


def live_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's last 1,000 prices after the stream finishes, numbered oldest first."""
    workspace = Workspace(spark)
    frames_path = table_path(data_dir, "ticker_frames")
    market.keep_price_history(
        spark, frames_path, workspace / "history", workspace.run()
    ).awaitTermination()
    history = stores.price_history_table(spark, workspace / "history").read()
    return history.selectExpr(
        "product_id",
        "point_no",
        "seq AS msg_id",
        "unix_millis(received_at) AS received_ms",
        "price",
    )


def archive_and_live_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a candle history from a topic containing the replayed archive followed by live frames."""
    workspace = Workspace(spark)
    frames_path = table_path(data_dir, "ticker_frames")
    archive.replay_parquet(
        spark, table_path(data_dir, "ticker_archive"), workspace / "ticker"
    )
    transport.relay_frames(
        spark, frames_path, workspace / "ticker", workspace.run()
    ).awaitTermination()
    return market.build_candle_history(
        spark, workspace / "ticker", workspace / "candles"
    )
