"""Validation, ingestion, storage, ranking and lookup queries over polled timelines and the post log."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import lookups, posts, rankings, stores, threads, timelines
from feedloom.operators.ticks import get_max_timestamp
from feedloom.plans.joins import salted_join
from feedloom.plans.ranges import compute_range_starts
from feedloom.plans.selection import get_latest_rows
from feedloom.queries.inputs import read_post_log
from feedloom.queries.workspace import Workspace
from feedloom.schemas import ACCOUNT_FIELDS, FLAT_POST_FIELDS, to_ddl
from feedloom.sources.keyed_table import KeyedTable
from feedloom.sources.tables import read_table, table_path
from feedloom.streaming import serving, social
from feedloom.streaming.run import Batch


def validate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each polled status and return a validity flag and any rejection reason."""
    validation_results = posts.check_posts(
        read_table(spark, data_dir, "timeline_statuses")
    )
    return validation_results.selectExpr(
        "fetch_id", "server_name", "reason IS NULL AS is_valid", "reason"
    )


def typed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the polled statuses in SQL through the typed view ``polled_posts``."""
    statuses = read_table(spark, data_dir, "timeline_statuses")
    social.create_posts_view(
        statuses.withColumnRenamed("fetch_id", "msg_id"), "polled_posts"
    )
    return spark.sql("""
        SELECT seq AS fetch_id, id, account.id AS account_id, account.username,
               account.followers_count, account.created_at AS account_created_at, created_at,
               content, favourites_count, sensitive, language,
               array_size(media_attachments) AS media_count, card['url'] AS card_url
        FROM polled_posts
    """)


def timeline_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's resume cursor: the post ID after which the next poll starts."""
    return timelines.get_resume_cursors(
        read_table(spark, data_dir, "timeline_statuses")
    )


def backfill_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill posts from the last hour of the recording by paginating each timeline backwards."""
    statuses = read_table(spark, data_dir, "timeline_statuses")
    backfilled_posts = timelines.backfill_timelines(
        statuses, timedelta(hours=1), get_max_timestamp(statuses, "fetched_at")
    )
    return _convert_created_at_to_millis(backfilled_posts).select(
        "server_name",
        "id",
        "walk_no",
        "fetch_id",
        "account_id",
        "content",
        "created_at_ms",
    )


def ingest_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid posts from all server timelines into one topic and return its messages."""
    workspace = Workspace(spark)
    source_path = table_path(data_dir, "timeline_statuses")
    query = social.ingest_timelines(
        spark,
        {"unnamed": source_path},
        workspace / "posts",
        workspace / "rejects",
        workspace.run(),
    )
    query.awaitTermination()
    payload_schema = "id string, content string, created_at bigint, account struct<id string, created_at bigint>"
    return (
        workspace.messages("posts")
        .withColumn("post", F.from_json("payload", payload_schema))
        .selectExpr(
            "msg_id AS fetch_id",
            "origin AS server_name",
            "post.id",
            "post.account.id AS account_id",
            "post.content",
            "post.created_at",
            "post.account.created_at AS account_created_at",
            "payload AS message",
        )
    )


def timelines_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the polled timelines and join each post to the latest version of its account."""
    workspace = Workspace(spark)
    source_path = table_path(data_dir, "timeline_statuses")
    social.store_timelines(
        spark,
        source_path,
        workspace / "posts",
        workspace / "accounts",
        workspace / "rejects",
        workspace.run(),
    ).awaitTermination()
    accounts = get_latest_rows(
        stores.account_store(spark, workspace / "accounts").read(), ["id"], "seq"
    )
    authors = accounts.selectExpr("id AS account_id", "username", "followers_count")
    stored_posts = _convert_created_at_to_millis(
        stores.post_store(spark, workspace / "posts").read()
    ).select("account_id", "id", "created_at_ms", "content", "favourites_count")
    return salted_join(
        stored_posts, authors, ["account_id"], spread_by=["id", "created_at_ms"]
    )


def extract_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts topic as the typed view ``accounts``, with one row per delivered post."""
    workspace = Workspace(spark)
    log_path = table_path(data_dir, "post_log")
    social.extract_accounts(
        spark, log_path, workspace / "accounts", workspace.run()
    ).awaitTermination()
    accounts = social.create_accounts_view(workspace.messages("accounts"), "accounts")
    return accounts.withColumnRenamed("group", "is_group")


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened posts topic as the typed view ``flat_posts``."""
    workspace = Workspace(spark)
    log_path = table_path(data_dir, "post_log")
    social.extract_posts(
        spark, log_path, workspace / "posts", workspace.run()
    ).awaitTermination()
    return social.create_flat_posts_view(workspace.messages("posts"), "flat_posts")


def search_index_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scalar fields of the documents written for the search index."""
    workspace = Workspace(spark)
    log_path = table_path(data_dir, "post_log")
    social.feed_search_index(
        spark, log_path, workspace / "documents", workspace.run()
    ).awaitTermination()
    return workspace.rows(
        "documents", _build_scalar_schema(FLAT_POST_FIELDS, timestamp="string"), "json"
    )


def warehouse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scalar columns of the warehouse post table."""
    workspace = Workspace(spark)
    log_path = table_path(data_dir, "post_log")
    social.warehouse_posts(
        spark, log_path, workspace / "posts", workspace.run()
    ).awaitTermination()
    return workspace.rows(
        "posts",
        _build_scalar_schema(FLAT_POST_FIELDS, timestamp="bigint", boolean="tinyint"),
    )


def warehouse_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scalar columns of the warehouse account table."""
    workspace = Workspace(spark)
    log_path = table_path(data_dir, "post_log")
    social.warehouse_accounts(
        spark, log_path, workspace / "accounts", workspace.run()
    ).awaitTermination()
    accounts = workspace.rows(
        "accounts", _build_scalar_schema(ACCOUNT_FIELDS, boolean="tinyint")
    )
    return accounts.withColumnRenamed("group", "is_group")


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full log into the post store in three batches and return the stored rows."""
    workspace = Workspace(spark)
    store = stores.post_store(spark, workspace / "store")
    _upsert_in_three_batches(
        posts.flatten_posts(read_post_log(spark, data_dir)),
        store,
        stores.POST_KEY,
        workspace,
    )
    return _convert_created_at_to_millis(store.read()).select(
        "account_id",
        "id",
        "created_at_ms",
        "seq",
        "uri",
        "url",
        "content",
        "in_reply_to_id",
        "in_reply_to_account_id",
        "replies_count",
        "reblogs_count",
        "favourites_count",
        "sensitive",
        "spoiler_text",
        "visibility",
        "language",
    )


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full log into the account store in three batches and return the stored rows."""
    workspace = Workspace(spark)
    store = stores.account_store(spark, workspace / "store")
    _upsert_in_three_batches(
        posts.select_accounts(read_post_log(spark, data_dir)),
        store,
        stores.ACCOUNT_KEY,
        workspace,
    )
    value_columns = [
        name
        for name in _get_scalar_field_names(ACCOUNT_FIELDS)
        if name not in stores.ACCOUNT_KEY
    ]
    accounts = store.read().select(*stores.ACCOUNT_KEY, "seq", *value_columns)
    return _convert_created_at_to_millis(accounts).withColumnRenamed(
        "group", "is_group"
    )


def lookup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows for each requested post, newest first."""
    flat_posts = posts.flatten_posts(read_post_log(spark, data_dir))
    matches = lookups.lookup_posts(
        flat_posts, read_table(spark, data_dir, "lookup_requests")
    )
    return _convert_created_at_to_millis(matches).select(
        "request_id",
        "result_no",
        "account_id",
        "id",
        "created_at_ms",
        "seq",
        "content",
        "favourites_count",
    )


def lookup_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored accounts matching each lookup request by ID or username."""
    latest_accounts = stores.last_writes(
        posts.select_accounts(read_post_log(spark, data_dir)), stores.ACCOUNT_KEY
    )
    matches = lookups.lookup_accounts(
        latest_accounts, read_table(spark, data_dir, "lookup_requests")
    )
    return matches.select(
        "request_id",
        *stores.ACCOUNT_KEY,
        "seq",
        "display_name",
        "followers_count",
        "statuses_count",
    )


def serve_store_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a response to each lookup against the persisted stores, including those with no matches."""
    workspace = Workspace(spark)
    log_path = table_path(data_dir, "post_log")
    upsert_queries = [
        social.upsert_posts(
            spark,
            log_path,
            workspace / "posts",
            workspace / "keyless-posts",
            workspace.run("posts"),
        ),
        social.upsert_accounts(
            spark,
            log_path,
            workspace / "accounts",
            workspace / "keyless-accounts",
            workspace.run("accounts"),
        ),
    ]
    for query in upsert_queries:
        query.awaitTermination()
    requests_path = table_path(data_dir, "lookup_requests")
    query = serving.answer_lookups(
        spark,
        requests_path,
        workspace / "posts",
        workspace / "accounts",
        workspace / "answers",
        workspace.run(),
    )
    query.awaitTermination()
    return workspace.rows(
        "answers", "request_id bigint, kind string, matches bigint, seqs array<bigint>"
    )


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thread root and reply depth of each post."""
    return threads.find_thread_roots(
        posts.flatten_posts(read_post_log(spark, data_dir))
    )


def rank_window_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank distinct posts across all 30-second windows by descending favourites count."""
    ranked = rankings.rank_versions(read_post_log(spark, data_dir))
    return ranked.select(
        "window_end_ms", "id", "content", "favourites_count", "favourites_rank"
    )


def top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most favourited posts across all windows."""
    top_versions = rankings.get_top_versions(read_post_log(spark, data_dir))
    return top_versions.select(
        "rank_no", "window_end_ms", "id", "content", "favourites_count"
    )


def top_posts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most favourited posts in each 30-second window."""
    return rankings.get_top_per_window(
        rankings.assign_windows(read_post_log(spark, data_dir))
    )


def stream_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final ranking for each 30-second window, as maintained by the streaming job."""
    workspace = Workspace(spark)
    log_path = table_path(data_dir, "post_log")
    social.keep_top_posts(
        spark, log_path, workspace / "top", workspace.run()
    ).awaitTermination()
    return stores.window_rankings_table(spark, workspace / "top").read()


def stream_recent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 posts in the live feed cache after the stream finishes, numbered oldest first."""
    workspace = Workspace(spark)
    log_path = table_path(data_dir, "post_log")
    social.keep_recent_posts(
        spark, log_path, workspace / "feed", workspace.run()
    ).awaitTermination()
    return stores.feed_cache_table(spark, workspace / "feed").read()


def _convert_created_at_to_millis(df: DataFrame) -> DataFrame:
    converted = df.withColumn("created_at", F.unix_millis("created_at"))
    return converted.withColumnRenamed("created_at", "created_at_ms")


def _get_scalar_field_names(fields: dict[str, str]) -> list[str]:
    return [
        name
        for name, data_type in fields.items()
        if not data_type.startswith(("array", "map"))
    ]


def _build_scalar_schema(fields: dict[str, str], **type_overrides: str) -> str:
    scalar_fields = {
        name: type_overrides.get(fields[name], fields[name])
        for name in _get_scalar_field_names(fields)
    }
    return to_ddl({"seq": "bigint", **scalar_fields})


def _upsert_in_three_batches(
    df: DataFrame, store: KeyedTable, key: Sequence[str], workspace: Workspace
) -> None:
    for batch_id, (start, stop) in enumerate(
        pairwise([*compute_range_starts(df, "seq", 3), 2**63])
    ):
        batch_df = df.where(F.col("seq").between(start, stop - 1))
        social.upsert(
            store,
            key,
            batch_df,
            workspace / "rejects",
            Batch(batch_id, f"third-{batch_id}"),
        )
