"""Configuration and helpers for starting streaming jobs and splitting their input into micro-batches."""

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedloom.plans.sizing import repartition_if_needed
from feedloom.schemas import MESSAGE_FIELDS, to_ddl
from feedloom.sources.locations import EntryStore, Location
from feedloom.sources.topics import KafkaTopic, StartingOffsets, open_topic
from feedloom.streaming import pieces

_BATCH_BYTES_PER_CORE = 512 << 20
_BATCH_ROWS_PER_CORE = 2_000_000
_FILE_TRIGGER_LIMIT_OPTIONS = ("maxfilespertrigger", "maxbytespertrigger")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Its ``name`` is unique across jobs and stable across replays,
    so it serves as an idempotency key for exactly-once output."""

    number: int
    name: str


BatchHandler = Callable[[DataFrame, Batch], object]


@dataclass(frozen=True)
class Run:
    """Settings shared by all streaming jobs."""

    # Directory on shared storage for the job's progress and state.
    checkpoint: str
    # Trigger interval, such as "5 seconds". If unset, the job processes the available data and stops.
    every: str | None = None
    # Starting offsets in a topic when the checkpoint is new.
    start: StartingOffsets = "earliest"
    # Spark source options. Limits such as maxOffsetsPerTrigger override the default batch size.
    source_options: Mapping[str, str] = field(default_factory=dict)
    # Maximum rows per batch for ordered or Kafka reads. Defaults to two million per core.
    batch_rows: int | None = None

    def topic(
        self, spark: SparkSession, address: str, bounded: bool = True
    ) -> DataFrame:
        """Read a topic as a stream. If ``bounded`` is false, all pending files are read in one batch."""
        topic = open_topic(spark, address)
        options = self.source_options
        if isinstance(topic, KafkaTopic):
            options = {"maxOffsetsPerTrigger": str(self._most_rows(spark)), **options}
        elif bounded:
            options = self._bounded_file_options(spark)
        return topic.follow(self.start, self.checkpoint, options)

    def table(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read the Parquet files arriving at ``path`` as a stream, in batches of bounded size."""
        return self._landing(spark, path).follow(
            schema, self._bounded_file_options(spark)
        )

    def in_any_order(
        self, spark: SparkSession, address: str, handler: BatchHandler
    ) -> StreamingQuery:
        """Start a query that passes a topic's messages to ``handler`` in bounded batches of whole files."""
        return self.each_batch(
            self.topic(spark, address),
            lambda rows, batch: handler(repartition_if_needed(rows, "msg_id"), batch),
        )

    def in_order(
        self, spark: SparkSession, addresses: str | Sequence[str], handler: BatchHandler
    ) -> StreamingQuery:
        """Start a query that passes messages from one or more topics to ``handler`` in log order.

        Batches are bounded and processed in log order. Within a batch, ``msg_id`` defines the order,
        so an append that resets positions starts a new batch. If an external tool writes files at or
        before an already processed position, the job fails with an ``OutOfOrderError``.
        """
        addresses = [addresses] if isinstance(addresses, str) else addresses
        topics = [open_topic(spark, address) for address in addresses]
        if isinstance(topics[0], KafkaTopic):
            return self.each_batch(
                reduce(
                    DataFrame.union,
                    (self.topic(spark, address) for address in addresses),
                ),
                handler,
            )
        streams = (
            topic.from_start(
                self._positions(topic.folder.require("topic"), "msg_id"),
                self.start,
                self.checkpoint,
            )
            for topic in topics
        )
        positions_df = reduce(
            DataFrame.union,
            (pieces.select_file_positions(stream, "msg_id") for stream in streams),
        )
        return self._each_piece(
            positions_df,
            topics[0].folder.path,
            to_ddl(MESSAGE_FIELDS),
            "msg_id",
            handler,
        )

    def table_in_order(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        position_col: str,
        handler: BatchHandler,
    ) -> StreamingQuery:
        """Like :meth:`in_order`, but for Parquet files arriving at ``path``, ordered by ``position_col``."""
        positions_df = pieces.select_file_positions(
            self._positions(self._landing(spark, path), position_col), position_col
        )
        return self._each_piece(positions_df, path, schema, position_col, handler)

    def _each_piece(
        self,
        positions_df: DataFrame,
        path: str,
        schema: str,
        position_col: str,
        handler: BatchHandler,
    ) -> StreamingQuery:
        progress = pieces.ChunkProgress(positions_df.sparkSession, self.checkpoint)
        job_id = self._job(positions_df.sparkSession)

        def process_backlog(rows: DataFrame, backlog: Batch) -> None:
            source = Location(rows.sparkSession, path)
            plan = progress.plan(
                backlog.number, rows, self._most_rows(rows.sparkSession)
            )
            for number, chunk in progress.unfinished(plan):
                handler(
                    plan.read(chunk, source, schema, position_col),
                    Batch(number, f"{job_id}-{number:010d}"),
                )
                _log.info("%s: read up to position %d", self.checkpoint, chunk.high)

        return self.each_batch(positions_df, process_backlog)

    def _landing(self, spark: SparkSession, path: str) -> Location:
        if self.start != "earliest":
            raise ValueError("only a topic can be followed from its latest position")
        return Location(spark, path).require("source")

    def _positions(self, source: Location, position_col: str) -> DataFrame:
        options = {
            key: value
            for key, value in self.source_options.items()
            if key.lower() not in _FILE_TRIGGER_LIMIT_OPTIONS
        }
        if len(options) < len(self.source_options):
            _log.warning(
                "%s: cutting between files would break the order; batch_rows applies",
                self.checkpoint,
            )
        return source.follow(f"segment bigint, `{position_col}` bigint", options)

    def _bounded_file_options(self, spark: SparkSession) -> Mapping[str, str]:
        if any(
            key.lower() in _FILE_TRIGGER_LIMIT_OPTIONS for key in self.source_options
        ):
            return self.source_options
        max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        return {"maxBytesPerTrigger": str(max_bytes), **self.source_options}

    def _most_rows(self, spark: SparkSession) -> int:
        return self.batch_rows or default_batch_rows(spark)

    def _job(self, spark: SparkSession) -> str:
        return EntryStore(spark, self.checkpoint).remember(
            "job", lambda: uuid.uuid4().hex
        )

    def each_batch(self, stream: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start a query that calls ``handler`` on each micro-batch. A batch may be replayed after a failure."""
        job_id = self._job(stream.sparkSession)

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            # Each stream has its own session, so set this here to let AQE coalesce small cached results.
            rows.sparkSession.conf.set(
                "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True
            )
            handler(rows, Batch(batch_id, f"{job_id}-{batch_id:010d}"))
            _log.info(
                "%s: batch %d took %.1f s",
                self.checkpoint,
                batch_id,
                time.monotonic() - start_time,
            )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.checkpoint}/progress"
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()

    def to_topic(self, messages: DataFrame, address: str) -> StreamingQuery:
        """Start appending a stream of messages to a topic."""
        topic = open_topic(messages.sparkSession, address)
        return self.each_batch(
            messages, lambda rows, batch: topic.append(rows, batch.name)
        )

    def to_folder(
        self, stream: DataFrame, path: str, file_format: str = "parquet", **options: str
    ) -> StreamingQuery:
        """Start appending a stream to a directory, which other jobs may also append to."""
        return self.each_batch(
            stream,
            lambda rows, batch: append_files(rows, path, batch, file_format, **options),
        )


def default_batch_rows(spark: SparkSession) -> int:
    return _BATCH_ROWS_PER_CORE * spark.sparkContext.defaultParallelism


def append_files(
    rows: DataFrame,
    path: str,
    batch: Batch,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Append a micro-batch to a directory idempotently, skipping it if already written."""
    writer = rows.write.format(file_format).options(**options)
    Location(rows.sparkSession, path).publish(batch.name, writer.save)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the context. Partitions on a lost executor are recomputed."""
    try:
        # Materialize the cache eagerly, or concurrent stages would each compute the rows.
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def print_lines(lines: DataFrame) -> None:
    """Print a text column, fetching one partition at a time."""
    for (line,) in lines.toLocalIterator():
        print(line)
