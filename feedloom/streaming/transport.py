"""Streaming jobs that forward messages between topics. Jobs upstream of series jobs preserve log order."""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators import messages
from feedloom.schemas import MESSAGE_FIELDS, RAW_MESSAGE_SCHEMA, to_ddl
from feedloom.sources.topics import KafkaTopic, open_topic
from feedloom.streaming.run import Batch, Run, append_files, cached, print_lines
from feedloom.streaming.series import Handover

DELIVERED_MESSAGE = to_ddl(
    {**MESSAGE_FIELDS, "topic_offset": "bigint", "piece_no": "bigint"}
)


def relay_frames(
    spark: SparkSession, landing: str, topic: str, run: Run, origin: str | None = None
) -> StreamingQuery:
    """Forward raw frames from a landing directory to a topic, unparsed and without a key."""
    output_topic = open_topic(spark, topic)

    def on_batch(frames_df: DataFrame, batch: Batch) -> None:
        output_topic.append(
            frames_df.where("payload IS NOT NULL").withColumn("origin", F.lit(origin)),
            batch.name,
        )

    return run.table_in_order(spark, landing, RAW_MESSAGE_SCHEMA, "msg_id", on_batch)


def tail_topic(
    spark: SparkSession,
    topic: str,
    run: Run,
    copy_to: str | None = None,
    show: bool = False,
) -> StreamingQuery:
    """Tail a topic from the run's start position, copying messages to ``copy_to`` and/or printing them."""
    if not (copy_to or show):
        raise ValueError("name a topic to copy to, or ask to show the messages")

    def on_batch(batch_df: DataFrame, batch: Batch) -> None:
        if copy_to:
            open_topic(spark, copy_to).append(batch_df, batch.name)
        if show:
            print_lines(batch_df.orderBy("msg_id").select("payload"))

    return run.in_order(spark, topic, on_batch)


def split_by_product(
    spark: SparkSession, source: str, output: str, run: Run
) -> StreamingQuery:
    """Fan a ticker topic out into one topic per product, and unknown-ticker for the rest."""
    topics = open_topic(spark, output)
    return run.in_order(
        spark,
        source,
        lambda df, batch: topics.fan_out(messages.route_by_product(df), batch.name),
    )


def consume_topics(
    spark: SparkSession, source: str, output: str, run: Run, names: Sequence[str] = ()
) -> StreamingQuery:
    """Write the named fan-out topics (all by default) to a directory in batches, preserving log order.

    ``topic_offset`` is the number of messages previously delivered from the same topic. ``piece_no`` is
    the batch number; batch size is limited by the run's ``batch_rows``.
    """
    topics = open_topic(spark, source)
    addresses = [topics.address_of(name) for name in dict.fromkeys(names)] or [source]
    offset_state = Handover(spark, run, "delivered")
    # Cache only for Kafka: file sources can be counted without reading payloads, but a broker would resend them.
    maybe_cached = cached if isinstance(topics, KafkaTopic) else nullcontext

    def on_batch(batch_df: DataFrame, batch: Batch) -> None:
        with maybe_cached(batch_df.fillna({"topic": ""})) as messages_df:
            counts_df = messages_df.groupBy("topic").agg(F.count("*").alias("messages"))
            previous_counts_df = offset_state.take(batch, counts_df.schema)
            with_offsets_df = messages.with_topic_offsets(
                messages_df, previous_counts_df
            )
            append_files(
                with_offsets_df.withColumn(
                    "piece_no", F.lit(batch.number).cast("bigint")
                ),
                output,
                batch,
            )
            all_counts_df = (
                counts_df
                if previous_counts_df is None
                else counts_df.union(previous_counts_df)
            )
            offset_state.leave(
                batch.name,
                all_counts_df.groupBy("topic").agg(F.sum("messages").alias("messages")),
            )

    return run.in_order(spark, addresses, on_batch)


def convert_epochs(
    spark: SparkSession, source: str, topic: str, run: Run, member: str = "time"
) -> StreamingQuery:
    """Add time_epoch_ms to messages with a time field; invalid messages become error records."""
    output_topic = open_topic(spark, topic)

    def on_batch(batch_df: DataFrame, batch: Batch) -> None:
        output_topic.append(messages.add_epoch_ms(batch_df, member), batch.name)

    return run.in_order(spark, source, on_batch)


def key_code_events(
    spark: SparkSession, source: str, topic: str, rejects: str, run: Run
) -> StreamingQuery:
    """Publish gzip-compressed JSON events keyed by ID, routing events without an ID to ``rejects``."""
    events_topic = open_topic(spark, topic)
    rejects_topic = open_topic(spark, rejects)

    def on_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(messages.key_by_id(batch_df)) as keyed_df:
            events_topic.append(
                keyed_df.where("key IS NOT NULL"), batch.name, codec="gzip"
            )
            rejects_topic.append(keyed_df.where("key IS NULL"), batch.name)

    return run.in_any_order(spark, source, on_batch)
