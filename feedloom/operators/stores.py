"""Keyed tables maintained by the streaming jobs, each defined by its merge function."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.operators import board, candles, firehose, rankings
from feedloom.plans.selection import get_latest_rows, get_top_rows
from feedloom.schemas import ACCOUNT_FIELDS, FLAT_POST_FIELDS, to_ddl
from feedloom.sources.keyed_table import KeyedTable, day_partitioner, hash_partitioner

# A post redelivered with a different creation time, or a renamed account, is stored as a separate row.
POST_KEY = ("account_id", "id", "created_at")
ACCOUNT_KEY = ("id", "acct", "username")

HISTORY_LENGTH = 1000
FEED_LENGTH = 50


def build_key_not_null_filter(key: Sequence[str]) -> str:
    """Build a SQL predicate requiring every key column to be non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in key)


def last_writes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``seq``, dropping rows with a null key column."""
    return get_latest_rows(rows.where(build_key_not_null_filter(key)), key, "seq")


def post_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of flat posts, with last-write-wins upserts."""
    schema = to_ddl({"seq": "bigint", **FLAT_POST_FIELDS})
    return KeyedTable(
        spark,
        path,
        schema,
        partial(last_writes, key=POST_KEY),
        hash_partitioner("account_id", "id"),
        POST_KEY,
    )


def account_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of accounts, with last-write-wins upserts."""
    schema = to_ddl({"seq": "bigint", **ACCOUNT_FIELDS})
    return KeyedTable(
        spark,
        path,
        schema,
        partial(last_writes, key=ACCOUNT_KEY),
        hash_partitioner("id"),
        ACCOUNT_KEY,
    )


def quote_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each product's latest quote."""
    return KeyedTable(spark, path, board.QUOTE_SCHEMA, board.latest_quotes)


def candle_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of partial candles, which accepts arbitrarily late ticks; see ``candles.finalize_candles``."""
    sort_keys = ["bar_start_ms", "product_id"]
    return KeyedTable(
        spark,
        path,
        candles.PARTIAL_CANDLE_SCHEMA,
        candles.merge_candles,
        day_partitioner("bar_start_ms"),
        sort_keys,
    )


def price_history_table(
    spark: SparkSession, path: str, length: int = HISTORY_LENGTH
) -> KeyedTable:
    """Return the table of each product's latest ``length`` prices in topic order, numbered oldest first."""

    def retain_latest_prices(rows: DataFrame) -> DataFrame:
        latest = get_top_rows(
            rows, "age", ["product_id"], [F.desc("segment"), F.desc("seq")], length
        )
        oldest_first = Window.partitionBy("product_id").orderBy(F.desc("age"))
        return latest.dropDuplicates(["product_id", "age"]).withColumn(
            "point_no", F.row_number().over(oldest_first)
        )

    position_ddl = "product_id string, point_no int, segment bigint, seq bigint"
    schema = f"{position_ddl}, origin string, received_at timestamp, price double"
    return KeyedTable(spark, path, schema, retain_latest_prices)


def window_rankings_table(
    spark: SparkSession, path: str, count: int = 10
) -> KeyedTable:
    """Return the table of the ``count`` most favourited post records per window."""

    def retain_top_posts(rows: DataFrame) -> DataFrame:
        return rankings.get_top_per_window(rows, count).distinct()

    return KeyedTable(
        spark,
        path,
        rankings.WINDOW_RANKING_SCHEMA,
        retain_top_posts,
        day_partitioner("window_end_ms"),
        ["window_end_ms"],
    )


def feed_cache_table(
    spark: SparkSession, path: str, length: int = FEED_LENGTH
) -> KeyedTable:
    """Return the table of the latest ``length`` posts by ``seq``, numbered oldest first."""

    def retain_latest_posts(rows: DataFrame) -> DataFrame:
        latest = rankings.get_most_recent(rows.dropDuplicates(["seq"]), length)
        return latest.withColumn("feed_no", F.row_number().over(Window.orderBy("seq")))

    return KeyedTable(
        spark,
        path,
        "feed_no int, seq bigint, username string, content string",
        retain_latest_posts,
    )


def record_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each record's latest change feed event. Active records are marked ``created``."""
    return KeyedTable(
        spark,
        path,
        firehose.RECORD_CHANGE_SCHEMA,
        firehose.last_changes,
        hash_partitioner("uri"),
        ["uri"],
    )


def cursor_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the single-row table holding the change feed's resume cursor, which never decreases."""

    def get_max_cursor(rows: DataFrame) -> DataFrame:
        return rows.agg(F.max("cursor_seq").alias("cursor_seq"))

    return KeyedTable(spark, path, "cursor_seq bigint", get_max_cursor)


TABLE_FACTORIES = {
    "posts": post_store,
    "accounts": account_store,
    "quotes": quote_table,
    "candles": candle_table,
    "records": record_table,
}
