"""Streaming jobs that consume a social network's change feed."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators import firehose, stores
from feedloom.schemas import FIREHOSE_MESSAGE_SCHEMA
from feedloom.sources.locations import Location
from feedloom.streaming.run import Batch, Run, cached

NEW_POST_SCHEMA = "seq bigint, op_pos int, uri string, cid string, author string, text string, langs array<string>"


def collect_new_posts(
    spark: SparkSession,
    feed: str,
    output: str,
    run: Run,
    start_cursor: int | None = None,
) -> StreamingQuery:
    """Write each post created after ``start_cursor`` exactly once, and save the cursor to resume from.

    Posts are deduplicated against the existing output to avoid unbounded streaming state. Each batch
    directory is named after its ``seq`` range, so only overlapping directories need to be scanned.
    """
    messages = run.table(spark, feed, FIREHOSE_MESSAGE_SCHEMA)
    if start_cursor is not None:
        messages = messages.where(F.col("seq") > start_cursor)
    output_dir = Location(spark, output)
    cursor_table = stores.cursor_table(spark, _cursor_path(run))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            min_seq, max_seq = (
                batch_df.agg(F.min("seq"), F.max("seq")).fillna(0).first()
            )
            new_posts = firehose.deduplicate_operations(
                firehose.extract_created_posts(batch_df)
            )
            if paths := find_overlapping_folders(output_dir, min_seq, max_seq):
                existing = (
                    spark.read.schema(NEW_POST_SCHEMA)
                    .parquet(*paths)
                    .where(F.col("seq").between(min_seq, max_seq))
                )
                new_posts = new_posts.join(existing, ["seq", "op_pos"], "left_anti")
            output_dir.publish(
                f"seq_{min_seq}_{max_seq}_{batch.name}", new_posts.write.parquet
            )
            cursor_table.merge(firehose.get_cursor(batch_df))

    return run.each_batch(messages, process_batch)


def find_overlapping_folders(output: Location, min_seq: int, max_seq: int) -> list[str]:
    """List the :func:`collect_new_posts` output directories that may overlap ``[min_seq, max_seq]``."""

    def may_overlap(name: str) -> bool:
        seq_range = re.match(r"seq_(-?\d+)_(-?\d+)_", name)
        return (
            seq_range is None
            or int(seq_range[1]) <= max_seq
            and int(seq_range[2]) >= min_seq
        )

    return [f"{output.path}/{name}" for name in output.names() if may_overlap(name)]


def saved_cursor(spark: SparkSession, run: Run) -> int:
    """Return the sequence number after which to resume the feed, or 0 if none has been saved."""
    cursor_row = stores.cursor_table(spark, _cursor_path(run)).read().first()
    return cursor_row.cursor_seq if cursor_row else 0


def keep_live_records(
    spark: SparkSession, feed: str, table: str, run: Run
) -> StreamingQuery:
    """Apply the feed's creates and deletes to a table of posts, reposts, likes and follows."""
    record_table = stores.record_table(spark, table)
    changes = firehose.classify_ops(run.table(spark, feed, FIREHOSE_MESSAGE_SCHEMA))
    changes = changes.where("uri IS NOT NULL").drop("record", "repo")
    return run.each_batch(changes, lambda batch_df, _: record_table.merge(batch_df))


def read_live_records(spark: SparkSession, table: str) -> DataFrame:
    """Read the table maintained by :func:`keep_live_records`, excluding deleted records."""
    records = stores.record_table(spark, table).read()
    return records.where("action = 'created'").drop("action", "op_pos")


def _cursor_path(run: Run) -> str:
    return f"{run.checkpoint}/cursor"
