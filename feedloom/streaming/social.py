"""Streaming jobs that load posts from polled timelines into topics, stores, a search index and a warehouse."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.json_text import WRITE_OPTIONS
from feedloom.functions.times import EpochUnit
from feedloom.operators import posts, rankings, stores
from feedloom.operators.messages import parse_json_messages, to_messages
from feedloom.plans.sizing import repartition_if_needed
from feedloom.schemas import (
    ACCOUNT_FIELDS,
    FLAT_POST_FIELDS,
    POST_LOG_SCHEMA,
    STATUS_SCHEMA,
)
from feedloom.sources.keyed_table import KeyedTable
from feedloom.sources.topics import open_topic
from feedloom.streaming.run import Batch, Run, append_files, cached

# Validated posts are read from a typed table or from the JSON topic written by ingest_timelines.
PostFormat = Literal["table", "json"]


def ingest_timelines(
    spark: SparkSession, sources: Mapping[str, str], topic: str, rejects: str, run: Run
) -> StreamingQuery:
    """Merge timelines polled from several servers into one topic of valid posts with epoch-second timestamps.

    ``sources`` maps each server name to its landing directory. A directory shared by several servers
    is read once. Each row is either published or quarantined in ``rejects`` with a reason. An existing
    ``server_name`` is preserved; a null one is filled in if the directory belongs to a single server.
    """

    def read_timeline(path: str) -> DataFrame:
        servers = [
            name
            for name, source_path in sources.items()
            if source_path.rstrip("/") == path
        ]
        statuses = run.table(spark, path, STATUS_SCHEMA)
        return (
            statuses.fillna({"server_name": servers[0]})
            if len(servers) == 1
            else statuses
        )

    sink = open_topic(spark, topic)

    def process_batch(statuses: DataFrame, batch: Batch) -> None:
        with cached(
            posts.check_posts(repartition_if_needed(statuses, "fetch_id"))
        ) as checked_df:
            sink.append(
                posts.to_post_messages(_quarantine_invalid(checked_df, rejects, batch)),
                batch.name,
            )

    paths = sorted({path.rstrip("/") for path in sources.values()})
    return run.each_batch(
        reduce(DataFrame.unionByName, map(read_timeline, paths)), process_batch
    )


def store_timelines(
    spark: SparkSession,
    source: str,
    post_store: str,
    account_store: str,
    rejects: str,
    run: Run,
) -> StreamingQuery:
    """Validate polled statuses and upsert them into the post and account stores.

    A batch is committed only after both upserts succeed. The upserts are idempotent, so replays are safe.
    """
    post_table = stores.post_store(spark, post_store)
    account_table = stores.account_store(spark, account_store)

    def process_batch(statuses: DataFrame, batch: Batch) -> None:
        with cached(
            posts.check_posts(repartition_if_needed(statuses, "fetch_id"))
        ) as checked_df:
            valid_posts = posts.cast_valid_posts(
                _quarantine_invalid(checked_df, rejects, batch)
            )
            account_table.merge(posts.select_accounts(valid_posts))
            post_table.merge(posts.flatten_posts(valid_posts))

    return run.each_batch(run.table(spark, source, STATUS_SCHEMA), process_batch)


def _quarantine_invalid(checked_df: DataFrame, rejects: str, batch: Batch) -> DataFrame:
    """Write invalid statuses to ``rejects`` and return the valid ones."""
    append_files(checked_df.where("reason IS NOT NULL").drop("post"), rejects, batch)
    return checked_df.where("reason IS NULL")


def upsert(
    store: KeyedTable, key: Sequence[str], df: DataFrame, rejects: str, batch: Batch
) -> None:
    """Upsert a batch into a store, quarantining rows with a null in any key column."""
    append_files(
        df.where(f"NOT ({stores.build_key_not_null_filter(key)})"), rejects, batch
    )
    store.merge(df)


def upsert_posts(
    spark: SparkSession,
    source: str,
    store: str,
    rejects: str,
    run: Run,
    form: PostFormat = "table",
) -> StreamingQuery:
    """Upsert incoming posts into the post store with last-write-wins semantics."""
    table = stores.post_store(spark, store)
    flat_posts = posts.flatten_posts(_read_post_stream(spark, source, run, form))
    return run.each_batch(
        flat_posts, lambda df, batch: upsert(table, stores.POST_KEY, df, rejects, batch)
    )


def upsert_accounts(
    spark: SparkSession,
    source: str,
    store: str,
    rejects: str,
    run: Run,
    form: PostFormat = "table",
) -> StreamingQuery:
    """Upsert the accounts of incoming posts into the account store with last-write-wins semantics."""
    table = stores.account_store(spark, store)
    accounts = posts.select_accounts(_read_post_stream(spark, source, run, form))
    return run.each_batch(
        accounts,
        lambda df, batch: upsert(table, stores.ACCOUNT_KEY, df, rejects, batch),
    )


def extract_accounts(
    spark: SparkSession, source: str, topic: str, run: Run, form: PostFormat = "table"
) -> StreamingQuery:
    """Publish the account of each incoming post as a separate message."""
    accounts = posts.select_accounts(_read_post_stream(spark, source, run, form))
    return run.to_topic(
        to_messages(accounts, ACCOUNT_FIELDS).select("msg_id", "payload"), topic
    )


def extract_posts(
    spark: SparkSession, source: str, topic: str, run: Run, form: PostFormat = "table"
) -> StreamingQuery:
    """Flatten and publish each incoming post, reducing its account to the ID and username."""
    flat_posts = posts.flatten_posts(_read_post_stream(spark, source, run, form))
    return run.to_topic(
        to_messages(flat_posts, FLAT_POST_FIELDS).select("msg_id", "payload"), topic
    )


def feed_search_index(
    spark: SparkSession, source: str, folder: str, run: Run, form: PostFormat = "table"
) -> StreamingQuery:
    """Write one JSON document per incoming post for loading into a search index."""
    documents = posts.to_search_documents(
        posts.flatten_posts(_read_post_stream(spark, source, run, form))
    )
    return run.to_folder(documents, folder, "json", **WRITE_OPTIONS)


def warehouse_posts(
    spark: SparkSession, source: str, table: str, run: Run, form: PostFormat = "table"
) -> StreamingQuery:
    """Append incoming posts to a warehouse table, sorted by creation time within each file."""

    def process_batch(df: DataFrame, batch: Batch) -> None:
        append_files(df.sortWithinPartitions("created_at"), table, batch)

    flat_posts = posts.flatten_posts(_read_post_stream(spark, source, run, form))
    return run.each_batch(posts.to_warehouse_posts(flat_posts), process_batch)


def warehouse_accounts(
    spark: SparkSession, source: str, table: str, run: Run, form: PostFormat = "table"
) -> StreamingQuery:
    """Append the account of each incoming post to a warehouse table."""
    accounts = posts.select_accounts(_read_post_stream(spark, source, run, form))
    return run.to_folder(posts.to_warehouse_rows(accounts), table)


def keep_recent_posts(
    spark: SparkSession,
    source: str,
    table: str,
    run: Run,
    form: PostFormat = "table",
    length: int = stores.FEED_LENGTH,
) -> StreamingQuery:
    """Maintain the live feed's cache of the most recently received posts."""
    cache_table = stores.feed_cache_table(spark, table, length)
    feed = _read_post_stream(spark, source, run, form).select(
        "seq", "account.username", "content"
    )
    return run.each_batch(
        feed, lambda df, _: cache_table.merge(rankings.get_most_recent(df, length))
    )


def keep_top_posts(
    spark: SparkSession,
    source: str,
    table: str,
    run: Run,
    form: PostFormat = "table",
    count: int = 10,
    window: timedelta = rankings.WINDOW_DURATION,
) -> StreamingQuery:
    """Maintain the most favourited posts per window. Late posts update the window they belong to."""
    rankings_table = stores.window_rankings_table(spark, table, count)
    windowed_posts = rankings.assign_windows(
        _read_post_stream(spark, source, run, form), window
    )
    return run.each_batch(windowed_posts, lambda df, _: rankings_table.merge(df))


def _read_post_stream(
    spark: SparkSession, source: str, run: Run, form: PostFormat
) -> DataFrame:
    if form == "json":
        return posts.parse_typed_posts(run.topic(spark, source), "seconds")
    return posts.convert_epochs_to_timestamps(run.table(spark, source, POST_LOG_SCHEMA))


def create_posts_view(
    messages: DataFrame, name: str, time_format: Literal["iso"] | EpochUnit = "iso"
) -> DataFrame:
    """Parse nested JSON post messages and register them as the typed temporary view ``name``."""
    return _register_view(posts.parse_typed_posts(messages, time_format), name)


def create_accounts_view(messages: DataFrame, name: str) -> DataFrame:
    """Parse messages from :func:`extract_accounts` and register them as the typed temporary view ``name``."""
    return _register_view(
        parse_json_messages(messages, ACCOUNT_FIELDS, keep=["msg_id AS seq"]), name
    )


def create_flat_posts_view(messages: DataFrame, name: str) -> DataFrame:
    """Parse messages from :func:`extract_posts` and register them as the typed temporary view ``name``."""
    return _register_view(
        parse_json_messages(messages, FLAT_POST_FIELDS, keep=["msg_id AS seq"]), name
    )


def _register_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
