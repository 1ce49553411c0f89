"""Transformations for a social network's change feed of commits that create and delete records.

Each commit embeds the records it creates, so they are looked up within the row, without a join.
After a reconnect, whole messages are redelivered with the same ``seq``. Deduplication runs last,
once the rows are narrow.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.plans.selection import get_latest_rows

# Maps each tracked record collection to its operation type.
OP_TYPES = {
    "app.bsky.feed.post": "posts",
    "app.bsky.feed.repost": "reposts",
    "app.bsky.feed.like": "likes",
    "app.bsky.graph.follow": "follows",
}
CURSOR_INTERVAL = 20
RECORD_CHANGE_SCHEMA = "uri string, op_type string, author string, cid string, seq bigint, op_pos int, action string"


def parse_commits(messages: DataFrame) -> DataFrame:
    """Return commits that contain blocks. Those without any are skipped entirely, including their deletes."""
    return messages.where("kind = 'commit' AND size(blocks) > 0")


def record_uri(repo: Column, path: Column) -> Column:
    return F.concat(F.lit("at://"), repo, F.lit("/"), path)


def extract_collection(path: Column) -> Column:
    return F.substring_index(path, "/", 1)


def _find_record(op: Column) -> Column:
    """Return the record from the commit's first block that matches the operation's CID."""
    position = F.array_position(F.col("blocks.cid"), op["cid"])
    return F.get("blocks", (position - 1).cast("int"))["record"]


def _op_type(op: Column) -> Column:
    op_type_map = F.create_map(
        *(F.lit(text) for pair in OP_TYPES.items() for text in pair)
    )
    return F.try_element_at(op_type_map, extract_collection(op["path"]))


def _action(op: Column) -> Column:
    """Return ``deleted`` for a delete, ``created`` for a create whose record type matches its collection, else null."""
    type_matches = _find_record(op)["type"] == extract_collection(op["path"])
    action = op["action"]
    return F.when(action == "delete", "deleted").when(
        (action == "create") & type_matches, "created"
    )


def _explode_operations(messages: DataFrame) -> DataFrame:
    return parse_commits(messages).select(
        "*", F.posexplode("ops").alias("op_pos", "op")
    )


def deduplicate_operations(operations: DataFrame) -> DataFrame:
    return operations.dropDuplicates(["seq", "op_pos"])


def resolve_records(messages: DataFrame) -> DataFrame:
    """Return creates from any collection with their records, dropping those with no record in the commit."""
    creates = _explode_operations(messages).where("op.action = 'create'")
    resolved = creates.select(
        "seq",
        "op_pos",
        "repo",
        "op.path",
        "op.cid",
        _find_record(F.col("op")).alias("record"),
    )
    return deduplicate_operations(resolved.where("record IS NOT NULL"))


def classify_ops(messages: DataFrame) -> DataFrame:
    """Return creates and deletes of posts, reposts, likes and follows, without deduplicating.

    ``cid``, ``author`` and ``record`` are null for deletes. Updates are ignored.
    """
    op = F.col("op")
    is_create = op["action"] == "create"
    return (
        _explode_operations(messages)
        .select(
            "seq",
            "op_pos",
            _op_type(op).alias("op_type"),
            _action(op).alias("action"),
            record_uri(F.col("repo"), op["path"]).alias("uri"),
            F.when(is_create, op["cid"]).alias("cid"),
            F.when(is_create, F.col("repo")).alias("author"),
            F.when(is_create, _find_record(op)).alias("record"),
            "repo",
        )
        .where("op_type IS NOT NULL AND action IS NOT NULL")
    )


def extract_created_posts(messages: DataFrame) -> DataFrame:
    """Return the text and languages of each new post, without deduplicating."""
    posts = classify_ops(messages).where("op_type = 'posts' AND action = 'created'")
    return posts.select(
        "seq", "op_pos", "uri", "cid", "author", "record.text", "record.langs"
    )


def group_ops(messages: DataFrame) -> DataFrame:
    """Return the ``created`` and ``deleted`` URIs per commit and operation type, in operation order."""

    def build_op_struct(op: Column) -> Column:
        uri = record_uri(F.col("repo"), op["path"]).alias("uri")
        return F.struct(_op_type(op).alias("op_type"), _action(op).alias("action"), uri)

    def build_uris_expr(action: str) -> str:
        matching_ops = (
            f"filter(ops, op -> op.op_type = op_type AND op.action = '{action}')"
        )
        return f"coalesce({matching_ops}.uri, array()) AS {action}"

    return (
        parse_commits(messages)
        .where("repo IS NOT NULL")
        .select("seq", F.transform("ops", build_op_struct).alias("ops"))
        .dropDuplicates(["seq"])
        .withColumn("op_type", F.explode(F.lit(list(OP_TYPES.values()))))
        .selectExpr(
            "seq", "op_type", build_uris_expr("created"), build_uris_expr("deleted")
        )
    )


def count_active_authors(messages: DataFrame, lg_config_k: int = 15) -> DataFrame:
    """Count ``operations`` (exact) and distinct ``authors`` (HyperLogLog estimate) per operation type and action."""
    distinct_ops = (
        classify_ops(messages)
        .select("seq", "op_pos", "op_type", "action", "repo")
        .distinct()
    )
    approx_authors = F.hll_sketch_estimate(F.hll_sketch_agg("repo", lg_config_k))
    return distinct_ops.groupBy("op_type", "action").agg(
        F.count("*").alias("operations"), approx_authors.alias("authors")
    )


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest operation for each URI.

    Deletes are kept as tombstones so that a redelivered create cannot restore a deleted record.
    """
    return get_latest_rows(changes, ["uri"], "seq", "op_pos")


def get_cursor(messages: DataFrame, interval: int = CURSOR_INTERVAL) -> DataFrame:
    """Return one row with ``cursor_seq``, the highest commit ``seq`` that is a multiple of ``interval``."""
    cursor_expr = f"coalesce(max(IF(seq % {interval} = 0, seq, NULL)), 0) AS cursor_seq"
    return messages.where("kind = 'commit'").selectExpr(cursor_expr)


def get_resume_point(messages: DataFrame, interval: int = CURSOR_INTERVAL) -> DataFrame:
    """Return one row with the cursor and ``commits_after``, the number of commits a restart would replay."""
    cursor_seq = F.lit(get_cursor(messages, interval).first()[0]).cast("bigint")
    replayed = messages.where((F.col("kind") == "commit") & (F.col("seq") > cursor_seq))
    return replayed.agg(
        cursor_seq.alias("cursor_seq"), F.count_distinct("seq").alias("commits_after")
    )
