"""Streaming jobs that publish moving averages to one topic per product."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators import averages
from feedloom.operators.averages import DEFAULT_WINDOWS, SlidingWindows
from feedloom.operators.frames import parse_first_ticker
from feedloom.operators.messages import route_results, to_messages
from feedloom.operators.ticks import with_max_event_time
from feedloom.session import clone_session
from feedloom.sources.topics import open_topic
from feedloom.streaming.run import Batch, Run, cached
from feedloom.streaming.series import Handover

WATERMARK_DELAY = timedelta(seconds=1)


def publish_moving_average(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    disorder: timedelta = WATERMARK_DELAY,
    input_ends: bool = False,
) -> StreamingQuery:
    """Publish each window's average price once, when the window closes in event time.

    A window closes as soon as a tick for any product reaches the window end plus ``disorder`` (the
    allowed lateness), and excludes ticks that arrive afterwards. This watermark advances per tick,
    whereas Spark's advances per micro-batch, so the result does not depend on batch boundaries.

    If ``input_ends`` is set, blocks until the query terminates and then flushes the open windows.
    """
    state = _get_open_window_state(spark, run)
    delay_ms = disorder // timedelta(milliseconds=1)

    def process_batch(frames: DataFrame, batch: Batch) -> None:
        previous_state = state.take(batch, averages.WINDOW_SUMS_SCHEMA)
        previous_watermark = F.lit(_get_watermark(previous_state)).cast("bigint")
        with cached(_parse_ticks(frames)) as ticks:
            watermark = F.greatest(
                previous_watermark, F.unix_millis("clock") - delay_ms
            )
            num_tasks = averages.estimate_task_count(ticks)
            partial_sums = averages.partial_window_sums(
                with_max_event_time(ticks), windows, watermark, num_tasks
            )
            if previous_state is not None:
                partial_sums = partial_sums.unionByName(
                    averages.to_partial_sums(previous_state.where("ticks > 0"))
                )
            new_watermark = (
                ticks.agg(F.max("ts").alias("clock")).select(watermark).first()[0]
            )
            with cached(
                averages.merge_partial_sums(partial_sums, windows, num_tasks)
            ) as sums:
                is_closed = F.col("window_end") <= F.lit(new_watermark)
                _publish(
                    averages.means(sums.where(is_closed), windows),
                    windows,
                    output,
                    batch.name,
                )
                state.leave(
                    batch.name,
                    sums.where(~is_closed).union(
                        _build_watermark_row(spark, new_watermark)
                    ),
                )

    query = run.in_order(spark, source, process_batch)
    if input_ends:
        query.awaitTermination()
        flush_moving_average(spark, output, run, windows)
    return query


def flush_moving_average(
    spark: SparkSession,
    output: str,
    run: Run,
    windows: SlidingWindows = DEFAULT_WINDOWS,
) -> None:
    """Close and publish all open windows. Call this after the input has ended and the query has stopped."""
    state = _get_open_window_state(spark, run)
    version = state.newest()
    if version is None:
        return
    open_windows = state.read(version, averages.WINDOW_SUMS_SCHEMA).where("ticks > 0")
    max_window_end = open_windows.agg(F.max("window_end")).first()[0]
    if max_window_end is not None:
        _publish(
            averages.means(open_windows, windows), windows, output, f"{version}-flushed"
        )
        state.leave(f"{version}-flushed", _build_watermark_row(spark, max_window_end))


def publish_watermarked_average(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    disorder: timedelta = WATERMARK_DELAY,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Publish moving averages using Spark's built-in watermark: cheaper per batch, but not deterministic.

    The watermark advances between batches, so only ticks in a later batch can be dropped as late.
    Pending files are read in a single batch so that a backlog loses no ticks. The last windows stay
    open until newer ticks arrive. ``state_partitions`` defaults to the shuffle partition count and
    is fixed when the checkpoint is created.
    """
    if state_partitions:
        spark = clone_session(
            spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
        )
    means = averages.watermarked_moving_average(
        _parse_ticks(run.topic(spark, source, bounded=False)), windows, disorder
    )
    return run.each_batch(
        means, lambda batch_df, batch: _publish(batch_df, windows, output, batch.name)
    )


def get_average_fields(windows: SlidingWindows = DEFAULT_WINDOWS) -> dict[str, str]:
    """Return the field names and types of a published average."""
    return {"product_id": "string", "window_end": "bigint", windows.label: "double"}


def _parse_ticks(frames: DataFrame) -> DataFrame:
    return parse_first_ticker(frames, time_from="frame").select(
        "seq", "product_id", "ts", "price"
    )


def _publish(means: DataFrame, windows: SlidingWindows, output: str, name: str) -> None:
    messages = to_messages(means, get_average_fields(windows), position="window_end")
    open_topic(means.sparkSession, output).fan_out(
        route_results(messages, f"-{windows.label}"), name
    )


def _get_open_window_state(spark: SparkSession, run: Run) -> Handover:
    """Return the state table of open window sums. A sentinel row with ``ticks = 0`` stores the watermark."""
    return Handover(spark, run, "open_windows")


def _build_watermark_row(spark: SparkSession, watermark_ms: int | None) -> DataFrame:
    window_end = F.lit(watermark_ms).cast("bigint").alias("window_end")
    df = spark.range(0, 1, numPartitions=1).select(window_end)
    return df.selectExpr(
        "string(NULL) AS product_id", "window_end", "0D AS total", "0L AS ticks"
    )


def _get_watermark(state: DataFrame | None) -> int | None:
    return (
        None
        if state is None
        else state.where("ticks = 0").agg(F.max("window_end")).first()[0]
    )
