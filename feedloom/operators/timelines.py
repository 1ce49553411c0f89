"""Pagination over the polled timelines of multiple servers.

Post ids are decimal strings that can exceed 64 bits, so they are compared by length first and then
lexicographically.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.posts import check_posts, coalesce_created_at
from feedloom.plans.joins import broadcast_or_salted_join
from feedloom.plans.ordered import number_sorted
from feedloom.plans.selection import get_latest_rows
from feedloom.sources.locations import materialize

_ID_SORT_KEY = "struct(length(id) AS length, id)"


def get_resume_cursors(statuses: DataFrame) -> DataFrame:
    """Return each server's highest valid post id as ``min_id``, the exclusive cursor for the next poll."""
    checked_posts = check_posts(statuses).select("server_name", "reason", "post.id")
    max_valid_id = F.expr(f"max(IF(reason IS NULL, {_ID_SORT_KEY}, NULL)).id AS min_id")
    return checked_posts.groupBy("server_name").agg(max_valid_id)


def backfill_timelines(
    statuses: DataFrame, duration: timedelta, as_of: datetime
) -> DataFrame:
    """Return each timeline's posts from the highest id down to the backfill cutoff.

    Pagination stops before the first post created at or before ``as_of - duration``, even if newer
    posts follow. Posts are deduplicated by server and id, keeping the latest fetch, and ``walk_no``
    numbers them in descending id order.
    """
    valid_posts = (
        check_posts(statuses)
        .where("reason IS NULL")
        .select(
            "server_name",
            "post.id",
            "fetch_id",
            F.col("post.account.id").alias("account_id"),
            "post.content",
            coalesce_created_at("post", "fetched_at").alias("created_at"),
        )
    )
    timeline = materialize(
        get_latest_rows(valid_posts, ["server_name", "id"], "fetch_id")
    )
    reached_cutoff = F.col("created_at") <= F.lit(as_of - duration)
    stop_ids = timeline.groupBy("server_name").agg(
        F.max(F.when(reached_cutoff, F.expr(_ID_SORT_KEY))).alias("stop")
    )
    backfill = broadcast_or_salted_join(
        timeline, materialize(stop_ids), ["server_name"], spread_by=["id"]
    )
    backfill = backfill.where(f"stop IS NULL OR {_ID_SORT_KEY} > stop").drop("stop")
    return number_sorted(
        backfill, "walk_no", ["server_name"], [F.length("id").desc(), F.desc("id")]
    )
