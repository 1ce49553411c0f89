"""Key lookups on the post and account stores, using a pushed-down filter for one key and a join for many."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.stores import POST_KEY, last_writes
from feedloom.plans.joins import salted_join

_POST_KEYS = ["account_id", "id"]
_ACCOUNT_KEYS = ["kind", "key"]


def find_post(stored_posts: DataFrame, account_id: str, post_id: str) -> DataFrame:
    """Return all stored rows for one post, newest first."""
    predicate = (F.col("account_id") == account_id) & (F.col("id") == post_id)
    return stored_posts.where(predicate).orderBy(F.desc("created_at"))


def find_accounts(
    stored_accounts: DataFrame,
    account_id: str | None = None,
    username: str | None = None,
) -> DataFrame:
    """Return the stored accounts matching an id or a username. Either may match several rows."""
    if (account_id is None) == (username is None):
        raise ValueError("give either an account id or a username")
    predicate = (
        F.col("username") == username
        if account_id is None
        else F.col("id") == account_id
    )
    return stored_accounts.where(predicate)


def get_post_requests(requests: DataFrame) -> DataFrame:
    """Select requests of kind ``post``, renaming columns to match the store."""
    return requests.where("kind = 'post'").selectExpr(
        "request_id", "account_id", "post_id AS id"
    )


def lookup_posts(post_writes: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve requests of kind ``post`` against a store or its full write log.

    ``result_no`` numbers each request's rows, newest first. Unrequested posts are filtered out
    before ranking.
    """
    post_requests = get_post_requests(requests)
    latest_posts = last_writes(
        _filter_by_requested_keys(post_writes, post_requests, _POST_KEYS), POST_KEY
    )
    # A post has one stored row per distinct created_at second, regardless of redeliveries.
    newest_first = Window.partitionBy(*_POST_KEYS).orderBy(F.desc("created_at"))
    numbered = latest_posts.withColumn("result_no", F.row_number().over(newest_first))
    return salted_join(post_requests, numbered, _POST_KEYS, spread_by=["request_id"])


def lookup_accounts(stored_accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve requests of kind ``account_id`` and ``username`` in a single join."""
    matched = salted_join(
        _get_account_requests(requests),
        _unpivot_lookup_keys(stored_accounts),
        _ACCOUNT_KEYS,
        ["request_id"],
    )
    return matched.drop(*_ACCOUNT_KEYS)


def answers(
    stored_posts: DataFrame, stored_accounts: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one row per request with the matching ``posts`` or ``accounts``, their ``seqs`` and a match count.

    Posts are sorted newest first, and accounts by id, acct and username. ``matches`` is 0 for null keys
    and unknown kinds. Results are aggregated once per key, even if the key is requested repeatedly.
    """

    def collect_sorted(store: DataFrame, *sort_keys: Column | str) -> Column:
        """Collect a group's rows in order, comparing only the sort keys because the rows contain unorderable maps."""
        keyed = F.collect_list(
            F.struct(
                F.struct(*sort_keys).alias("order"),
                F.struct(*store.columns).alias("row"),
            )
        )
        return F.array_sort(keyed, _compare_by_order)["row"]

    post_requests = get_post_requests(requests)
    other_requests = _get_account_requests(requests.where("NOT kind <=> 'post'"))
    posts = _filter_by_requested_keys(stored_posts, post_requests, _POST_KEYS).groupBy(
        *_POST_KEYS
    )
    posts = posts.agg(
        collect_sorted(stored_posts, -F.unix_micros("created_at")).alias("posts")
    )
    accounts = _filter_by_requested_keys(
        _unpivot_lookup_keys(stored_accounts), other_requests, _ACCOUNT_KEYS
    ).groupBy(*_ACCOUNT_KEYS)
    accounts = accounts.agg(
        collect_sorted(stored_accounts, "id", "acct", "username").alias("accounts")
    )
    post_results = salted_join(
        post_requests.withColumn("kind", F.lit("post")),
        posts,
        _POST_KEYS,
        ["request_id"],
        "left",
    )
    other_results = salted_join(
        other_requests, accounts, _ACCOUNT_KEYS, ["request_id"], "left"
    )
    seqs = F.coalesce("posts.seq", "accounts.seq", F.array())
    return post_results.unionByName(other_results, allowMissingColumns=True).select(
        "request_id",
        "kind",
        F.size(seqs).cast("bigint").alias("matches"),
        seqs.alias("seqs"),
        "posts",
        "accounts",
    )


def _compare_by_order(first: Column, second: Column) -> Column:
    return (first["order"] > second["order"]).cast("int") - (
        first["order"] < second["order"]
    ).cast("int")


def _filter_by_requested_keys(
    store: DataFrame, requests: DataFrame, join_keys: list[str]
) -> DataFrame:
    return store.join(requests.select(*join_keys).distinct(), join_keys, "left_semi")


def _get_account_requests(requests: DataFrame) -> DataFrame:
    key_expr = "CASE kind WHEN 'account_id' THEN account_id WHEN 'username' THEN username END AS key"
    return requests.selectExpr("request_id", "kind", key_expr)


def _unpivot_lookup_keys(stored_accounts: DataFrame) -> DataFrame:
    return stored_accounts.selectExpr(
        "*", "stack(2, 'account_id', id, 'username', username) AS (kind, key)"
    )
