"""Jobs that serve the market board and post and account lookups from the stored tables."""

from datetime import UTC, datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.times import DAY_MS, EPOCH, to_millis
from feedloom.operators import board, candles, lookups, stores
from feedloom.schemas import LOOKUP_REQUEST_SCHEMA
from feedloom.sources.keyed_table import KeyedTable
from feedloom.sources.locations import Location
from feedloom.streaming.run import Batch, Run, append_files, cached


def _open_store(spark: SparkSession, kind: str, path: str) -> KeyedTable:
    return stores.TABLE_FACTORIES[kind](
        spark, Location(spark, path).require(f"table of {kind}").path
    )


def _build_key_df(spark: SparkSession, **key_values: str) -> DataFrame:
    return spark.range(0, 1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in key_values.items())
    )


def market_board(
    spark: SparkSession,
    quote_table: str,
    candle_table: str,
    lookback: timedelta = timedelta(minutes=5),
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame | None:
    """Return or write each product's latest quote with its recent one-minute candles.

    The chart covers the ``lookback`` period ending with the minute of ``as_of`` (default: now), plus
    any later bars. Daily partitions of the candle table before that period are pruned.
    """
    minute_ms = to_millis(candles.ONE_MINUTE)
    current_bar_ms = (
        ((as_of or datetime.now(UTC)) - EPOCH) // candles.ONE_MINUTE * minute_ms
    )
    start_ms = current_bar_ms + minute_ms - to_millis(lookback)
    recent_candles = _open_store(spark, "candles", candle_table).read(
        range(start_ms // DAY_MS, 2**63 // DAY_MS)
    )
    bars = candles.finalize_candles(
        recent_candles.where(F.col("bar_start_ms") >= start_ms)
    )
    board_df = board.with_charts(
        _open_store(spark, "quotes", quote_table).read().drop("seq"), bars
    )
    return board_df.write.parquet(output) if output else board_df


def find_post(
    spark: SparkSession, store: str, account_id: str, post_id: str
) -> DataFrame:
    """Return the stored rows for a post, newest first, reading only its partition of the store."""
    candidates = _open_store(spark, "posts", store).read_keys(
        _build_key_df(spark, account_id=account_id, id=post_id)
    )
    return lookups.find_post(candidates, account_id, post_id)


def find_accounts(
    spark: SparkSession,
    store: str,
    account_id: str | None = None,
    username: str | None = None,
) -> DataFrame:
    """Look up stored accounts by ID or username. A lookup by ID reads only one partition."""
    table = _open_store(spark, "accounts", store)
    candidates = (
        table.read()
        if account_id is None
        else table.read_keys(_build_key_df(spark, id=account_id))
    )
    return lookups.find_accounts(candidates, account_id, username)


def answer_lookups(
    spark: SparkSession,
    requests: str,
    post_store: str,
    account_store: str,
    output: str,
    run: Run,
) -> StreamingQuery:
    """Respond to each incoming lookup request with the matching stored rows, if any."""
    post_table = _open_store(spark, "posts", post_store)
    account_table = _open_store(spark, "accounts", account_store)

    def process_batch(requests_df: DataFrame, batch: Batch) -> None:
        with cached(requests_df):
            candidate_posts = post_table.read_keys(
                lookups.get_post_requests(requests_df).drop("request_id")
            )
            candidate_accounts = account_table.read()
            if requests_df.where("kind = 'username'").isEmpty():
                candidate_accounts = account_table.read_keys(
                    requests_df.where("kind = 'account_id'").selectExpr(
                        "account_id AS id"
                    )
                )
            append_files(
                lookups.answers(candidate_posts, candidate_accounts, requests_df),
                output,
                batch,
            )

    return run.each_batch(
        run.table(spark, requests, LOOKUP_REQUEST_SCHEMA), process_batch
    )


def export_table(
    spark: SparkSession,
    kind: Literal[*stores.TABLE_FACTORIES],
    table: str,
    output: str | None = None,
) -> DataFrame | None:
    """Return the current rows of a keyed table, or write them as plain Parquet."""
    df = _open_store(spark, kind, table).read()
    return df.write.parquet(output) if output else df


def compact_table(
    spark: SparkSession, kind: Literal[*stores.TABLE_FACTORIES], table: str
) -> str:
    """Compact a keyed table and list its superseded directories. The table must have no active writers."""
    keyed_table = _open_store(spark, kind, table)
    keyed_table.compact()
    return "\n".join(keyed_table.superseded())
