"""Topics: append-only message logs backed by a directory or a Kafka broker.

Both backends read and write the columns in ``schemas.MESSAGE_FIELDS``. Writers must supply
``payload``; the other columns are optional.
"""

import hashlib
import re
import time
import uuid
from collections.abc import Mapping
from typing import Literal, get_args
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans import sizing
from feedloom.schemas import MESSAGE_FIELDS, to_ddl
from feedloom.sources.locations import EntryStore, Location

StartingOffsets = Literal["earliest", "latest"]

_UNSAFE_CHAR_PATTERN = "[^A-Za-z0-9-]"
_READABLE_LENGTH, _DIGEST_LENGTH = 64, 16
# Names valid on both brokers and file systems, excluding those that appear to have a digest suffix.
_VALID_NAME_PATTERN = (
    f"[A-Za-z0-9][A-Za-z0-9._-]{{0,199}}(?<!-[0-9a-f]{{{_DIGEST_LENGTH}}})"
)
_DEDUP_WATERMARK_DELAY = "1 hour"
# Files written by external tools have no segment, so fall back to the file modification time.
_SEGMENT_OR_FILE_TIME = (
    "coalesce(segment, unix_micros(_metadata.file_modification_time))"
)


def open_topic(spark: SparkSession, address: str) -> "FolderTopic | KafkaTopic":
    """Open the topic at a directory path or at ``kafka[+tls]://host:port[,...]/name[?option=value]``."""
    is_kafka = urlsplit(str(address)).scheme in ("kafka", "kafka+tls")
    return KafkaTopic(spark, address) if is_kafka else FolderTopic(spark, address)


class FolderTopic:
    """A topic stored as Parquet files. Each append is one subdirectory, published exactly once.

    Unlike Spark's built-in file sink, it allows multiple jobs to append to the same topic.
    """

    transport = "folder"

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Location(spark, path)

    def scan(self) -> DataFrame:
        """Batch-read all available messages. Scanning a fan-out's parent directory reads all of its topics."""
        return sizing.repartition_if_needed(
            self.folder.require("topic").read(to_ddl(MESSAGE_FIELDS)), "msg_id"
        )

    def follow(
        self, start: StartingOffsets, checkpoint: str, options: Mapping[str, str]
    ) -> DataFrame:
        """Read the topic as a stream. ``start`` only applies to a new checkpoint."""
        messages = self.folder.require("topic").follow(to_ddl(MESSAGE_FIELDS), options)
        return self.from_start(messages, start, checkpoint)

    def from_start(
        self, stream: DataFrame, start: StartingOffsets, checkpoint: str
    ) -> DataFrame:
        """Filter a stream of this topic's files to exclude those before the starting offset."""
        if _validate_start(start) == "earliest":
            return stream
        marker_name = f"skipped-{_sanitize_name(self.folder.path.rpartition('/')[2])}"
        last_skipped_segment = EntryStore(self.folder.spark, checkpoint).remember(
            marker_name, self._last_segment
        )
        return stream.where(f"{_SEGMENT_OR_FILE_TIME} > {int(last_skipped_segment)}")

    def append(
        self, messages: DataFrame, name: str | None = None, codec: str = "snappy"
    ) -> None:
        """Append messages. Reusing the ``name`` of an earlier append is a no-op."""
        writer = (
            _with_segment_metadata(messages)
            .sortWithinPartitions("msg_id")
            .write.option("compression", codec)
        )
        self.folder.publish(name or uuid.uuid4().hex, writer.parquet)

    def fan_out(self, messages: DataFrame, name: str) -> None:
        """Route each message to a topic under this directory based on its ``topic`` column."""
        routed_df = _with_segment_metadata(messages).withColumn(
            "folder", _sanitize_name_column(F.col("topic"))
        )
        sorted_df = _repartition_by_folder(routed_df).sortWithinPartitions(
            "folder", "msg_id"
        )
        self.folder.publish_by(sorted_df.write, "folder", name)

    def address_of(self, topic: str) -> str:
        """Return the path :meth:`fan_out` writes ``topic`` to. Valid names are used unchanged."""
        return f"{self.folder.path}/{_sanitize_name(topic)}"

    def _last_segment(self) -> str:
        messages = self.folder.read(to_ddl(MESSAGE_FIELDS))
        return str(
            messages.selectExpr(f"coalesce(max({_SEGMENT_OR_FILE_TIME}), 0)").first()[0]
        )


class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector package.

    Query parameters in the address become client options, such as ``ssl.truststore.location``.
    An address without a topic name subscribes to all topics. Kafka only guarantees ordering within
    a partition, so a series job sees a product's ticks in order if they share a partition. Readers
    deduplicate messages that this library resends within an hour.
    """

    def __init__(self, spark: SparkSession, address: str):
        self._spark = spark
        self._address = urlsplit(address)
        self.transport = self._address.scheme
        self.name = self._address.path.lstrip("/")
        settings = {"bootstrap.servers": self._address.netloc}
        if self.transport == "kafka+tls":
            settings["security.protocol"] = "SSL"
        settings.update(parse_qsl(self._address.query))
        self._client_options = {
            f"kafka.{key}": value for key, value in settings.items()
        }

    def read_options(self, start: StartingOffsets) -> dict[str, str]:
        topics = (
            {"subscribe": self.name} if self.name else {"subscribePattern": "[^_].*"}
        )
        return {
            **self._client_options,
            **topics,
            "startingOffsets": _validate_start(start),
            "includeHeaders": "true",
        }

    def write_options(self, codec: str) -> dict[str, str]:
        producer_options = {
            "kafka.acks": "all",
            "kafka.linger.ms": "200",
            "kafka.compression.type": codec,
        }
        return {**producer_options, **self._client_options}

    def scan(self) -> DataFrame:
        """Batch-read all messages up to the latest offsets."""
        reader = self._spark.read.format("kafka").options(
            **self.read_options("earliest")
        )
        return from_kafka_records(reader.load())

    def follow(
        self, start: StartingOffsets, checkpoint: str, options: Mapping[str, str]
    ) -> DataFrame:
        """Read the topic as a stream. Spark tracks the offsets in the query's checkpoint."""
        reader = self._spark.readStream.format("kafka").options(
            **self.read_options(start)
        )
        return from_kafka_records(reader.options(**options).load())

    def append(
        self, messages: DataFrame, name: str | None = None, codec: str = "snappy"
    ) -> None:
        """Append messages. The broker stores a repeated append again, but readers deduplicate it by ``name``."""
        self._send(
            messages.withColumn("topic", F.lit(self.name)),
            name or uuid.uuid4().hex,
            codec,
        )

    def fan_out(self, messages: DataFrame, name: str) -> None:
        """Route each message to a topic on this broker based on its ``topic`` column."""
        self._send(sanitize_topics(messages), name, "snappy")

    def address_of(self, topic: str) -> str:
        """Return the address :meth:`fan_out` writes ``topic`` to."""
        return self._address._replace(path=f"/{_sanitize_name(topic)}").geturl()

    def _send(self, messages: DataFrame, name: str, codec: str) -> None:
        to_kafka_records(messages, name).write.format("kafka").options(
            **self.write_options(codec)
        ).save()


def sanitize_topics(messages: DataFrame) -> DataFrame:
    """Sanitize topic names that a broker would reject, so a malformed product ID cannot fail the job."""
    return messages.withColumn("topic", _sanitize_name_column(F.col("topic")))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, keeping ``partition`` and ``offset``.

    A missing ``msg_id`` defaults to the Kafka offset. Duplicates from retried appends are dropped.
    Streaming deduplication uses a processing-time watermark, so no message is dropped as late.
    """

    def header_expr(name: str) -> str:
        return f"string(get(filter(headers, header -> header.key = '{name}'), 0).value)"

    dedup_key = f"concat({header_expr('append')}, '/', {header_expr('msg_id')}, '/', xxhash64(key, value))"
    messages = records.selectExpr(
        "topic",
        "0L AS segment",
        f"coalesce(try_cast({header_expr('msg_id')} AS bigint), `offset`) AS msg_id",
        f"coalesce(timestamp_micros(try_cast({header_expr('received_at')} AS bigint)), `timestamp`) AS received_at",
        f"{header_expr('origin')} AS origin",
        "string(key) AS key",
        "string(value) AS payload",
        "`partition`",
        "`offset`",
        f"coalesce({dedup_key}, concat(`partition`, '/', `offset`)) AS identity",
    )
    if not messages.isStreaming:
        return messages.dropDuplicates(["topic", "identity"]).drop("identity")
    watermarked = messages.withColumn("read_at", F.current_timestamp()).withWatermark(
        "read_at", _DEDUP_WATERMARK_DELAY
    )
    return watermarked.dropDuplicatesWithinWatermark(["topic", "identity"]).drop(
        "identity", "read_at"
    )


def to_kafka_records(messages: DataFrame, append_name: str) -> DataFrame:
    """Convert messages to Kafka sink records. Metadata with no matching record field is stored in headers."""
    header_values = {
        "append": F.lit(append_name),
        "msg_id": F.col("msg_id"),
        "origin": F.col("origin"),
        "received_at": F.unix_micros("received_at"),
    }
    headers = (
        F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    )
    return (
        _with_all_fields(messages)
        .sortWithinPartitions("msg_id")
        .select(
            "topic",
            F.col("key").cast("binary"),
            F.col("payload").cast("binary").alias("value"),
            F.filter(
                F.array(*headers), lambda header: header["value"].isNotNull()
            ).alias("headers"),
        )
    )


def _with_segment_metadata(messages: DataFrame) -> DataFrame:
    now_micros = F.lit(time.time_ns() // 1000)
    received_at = F.coalesce("received_at", F.timestamp_micros(now_micros))
    return _with_all_fields(messages).withColumns(
        {"segment": now_micros, "received_at": received_at}
    )


def _repartition_by_folder(df: DataFrame) -> DataFrame:
    """Repartition so that low-volume topics produce few files and high-volume topics span many tasks."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", "folder")
    # Stateful streams run with AQE disabled, so the rebalance hint would be ignored.
    return df.repartition(
        "folder", F.expr(f"msg_id div {sizing.size(df, 'blockRows')}")
    )


def _with_all_fields(messages: DataFrame) -> DataFrame:
    input_cols = {"payload", *messages.columns}
    return messages.selectExpr(
        *(
            f"CAST({name if name in input_cols else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in MESSAGE_FIELDS.items()
        )
    )


def _sanitize_name(topic: str) -> str:
    """Return a name valid on file systems and brokers. A digest suffix keeps sanitized names from colliding."""
    if re.fullmatch(_VALID_NAME_PATTERN, topic):
        return topic
    prefix = re.sub(_UNSAFE_CHAR_PATTERN, "-", topic[:_READABLE_LENGTH])
    return f"{prefix}-{hashlib.sha256(topic.encode()).hexdigest()[:_DIGEST_LENGTH]}"


def _sanitize_name_column(topic: Column) -> Column:
    """Sanitize a column of topic names using the same rules as :func:`_sanitize_name`."""
    prefix = F.regexp_replace(
        topic.substr(1, _READABLE_LENGTH), _UNSAFE_CHAR_PATTERN, "-"
    )
    sanitized = F.concat_ws("-", prefix, F.sha2(topic, 256).substr(1, _DIGEST_LENGTH))
    return F.when(topic.rlike(rf"^{_VALID_NAME_PATTERN}\z"), topic).otherwise(sanitized)


def _validate_start(start: StartingOffsets) -> StartingOffsets:
    if start not in get_args(StartingOffsets):
        raise ValueError(
            f"start must be one of {get_args(StartingOffsets)}, got {start!r}"
        )
    return start
