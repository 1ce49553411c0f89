"""Rank posts by favourites count and recency."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.numbers import floor_to
from feedloom.functions.times import to_millis
from feedloom.plans.joins import broadcast_or_salted_join
from feedloom.plans.ordered import number_rows
from feedloom.plans.selection import get_top_rows
from feedloom.sources.locations import materialize

WINDOW_DURATION = timedelta(seconds=30)
WINDOW_RANKING_SCHEMA = "window_end_ms bigint, rank_no int, seq bigint, id string, content string, favourites_count int"


def assign_windows(posts: DataFrame, window: timedelta = WINDOW_DURATION) -> DataFrame:
    """Assign each post by ``created_at`` to an epoch-aligned tumbling window, identified by its end time."""
    window_ms = to_millis(window)
    window_end = floor_to(F.unix_millis("created_at"), window_ms) + window_ms
    return posts.select(
        window_end.alias("window_end_ms"), "seq", "id", "content", "favourites_count"
    )


def deduplicate_versions(
    posts: DataFrame, window: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Deduplicate posts by window, id, content and favourites count."""
    return assign_windows(posts, window).drop("seq").distinct()


def rank_versions(posts: DataFrame, window: timedelta = WINDOW_DURATION) -> DataFrame:
    """Rank all distinct post versions, most favourited first; ties share a ``favourites_rank``.

    Ranks are computed from a histogram of the counts to avoid moving all posts into a single partition.
    """
    versions = materialize(deduplicate_versions(posts, window))
    histogram = versions.groupBy("favourites_count").agg(F.count("*").alias("ties"))
    sort_key = -F.col("favourites_count").cast("bigint")
    histogram = number_rows(
        histogram,
        "last_place",
        [],
        [sort_key],
        F.shiftright(sort_key, 16),
        step=F.col("ties"),
    )
    ranks = histogram.selectExpr(
        "favourites_count", "last_place - ties + 1 AS favourites_rank"
    )
    ranked = broadcast_or_salted_join(
        versions, materialize(ranks), ["favourites_count"], versions.columns
    )
    # The extra sort keys reduce skew by letting Spark split a very common count across partitions.
    return ranked.orderBy(
        F.desc("favourites_count"), "id", "window_end_ms", F.xxhash64("content")
    )


def get_top_versions(
    posts: DataFrame, count: int = 10, window: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Return the ``count`` most favourited distinct versions across all windows, with ``rank_no``.

    The top ``count`` distinct favourites counts each belong to a different version, so posts below them
    can be filtered out first. This scans one column and avoids shuffling the other posts' content.
    """
    top_counts = (
        posts.select("favourites_count")
        .distinct()
        .orderBy(F.desc("favourites_count"))
        .take(count)
    )
    if len(top_counts) == count and top_counts[-1].favourites_count is not None:
        posts = posts.where(
            F.col("favourites_count") >= top_counts[-1].favourites_count
        )
    sort_keys = [F.desc("favourites_count"), "id", "window_end_ms", "content"]
    top_versions = deduplicate_versions(posts, window).orderBy(*sort_keys).limit(count)
    return top_versions.withColumn(
        "rank_no", F.row_number().over(Window.orderBy(*sort_keys))
    )


def get_top_per_window(windowed_posts: DataFrame, count: int = 10) -> DataFrame:
    """Return each window's most favourited rows from :func:`assign_windows`. A post may appear more than once."""
    sort_keys = [F.desc("favourites_count"), "id", "seq"]
    top_posts = get_top_rows(
        windowed_posts, "rank_no", ["window_end_ms"], sort_keys, count
    )
    return top_posts.select(
        "window_end_ms", "rank_no", "seq", "id", "content", "favourites_count"
    )


def get_most_recent(rows: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` rows by ``seq``."""
    return rows.orderBy(F.desc("seq")).limit(count)
