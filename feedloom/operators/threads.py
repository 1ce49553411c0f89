"""Resolve each post's thread root and reply depth."""

from pyspark.sql import DataFrame

from feedloom.plans.joins import salted_join
from feedloom.plans.selection import get_latest_rows
from feedloom.sources.locations import materialize


def find_thread_roots(flat_posts: DataFrame) -> DataFrame:
    """Return ``root_account_id``, ``root_id`` and ``depth`` for the latest version of each post.

    A post whose parent is unknown is a root. All three columns are null if the reply chain has a cycle.

    Uses pointer jumping: each iteration replaces a post's ancestor with that ancestor's own ancestor.
    The distance doubles, so a chain of length n takes log2(n) iterations, and resolved posts are skipped.
    If an iteration resolves nothing, every remaining post is in a cycle or descends from one.
    """
    pointers = materialize(_build_parent_pointers(flat_posts))
    resolved = pointers.where("at_root")
    unresolved = pointers.where("NOT at_root")
    previous_count = None
    unresolved_count = unresolved.count()
    while unresolved_count not in (0, previous_count):
        advanced = materialize(
            _advance_pointers(unresolved, resolved.unionByName(unresolved))
        )
        resolved = resolved.unionByName(advanced.where("at_root"))
        unresolved = advanced.where("NOT at_root")
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
    return resolved.unionByName(unresolved).selectExpr(
        "post.account_id",
        "post.id",
        "IF(at_root, ancestor.account_id, NULL) AS root_account_id",
        "IF(at_root, ancestor.id, NULL) AS root_id",
        "CAST(IF(at_root, distance, NULL) AS int) AS depth",
    )


def _build_parent_pointers(flat_posts: DataFrame) -> DataFrame:
    """Build the initial pointers: replies point to their parent and roots point to themselves."""
    edges = flat_posts.where("account_id IS NOT NULL AND id IS NOT NULL").selectExpr(
        "seq",
        "struct(account_id, id) AS post",
        "struct(in_reply_to_account_id AS account_id, in_reply_to_id AS id) AS parent",
    )
    edges = materialize(get_latest_rows(edges, ["post"], "seq").drop("seq"))
    known_posts = edges.selectExpr("post AS parent", "true AS is_reply")
    return salted_join(
        edges, known_posts, ["parent"], spread_by=["post"], how="left"
    ).selectExpr(
        "post",
        "IF(is_reply, parent, post) AS ancestor",
        "IF(is_reply, 1L, 0L) AS distance",
        "is_reply IS NULL AS at_root",
    )


def _advance_pointers(unresolved: DataFrame, pointers: DataFrame) -> DataFrame:
    next_hops = pointers.selectExpr(
        "post AS via", "struct(ancestor, distance, at_root) AS onward"
    )
    rows = unresolved.withColumnRenamed("ancestor", "via")
    return salted_join(rows, next_hops, ["via"], spread_by=["post"]).selectExpr(
        "post",
        "onward.ancestor",
        "distance + onward.distance AS distance",
        "onward.at_root",
    )
