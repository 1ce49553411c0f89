"""Tests for posts, timelines, threads, lookups and the firehose. All test data is synthetic."""

import json
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from feedloom.operators import (
    firehose,
    lookups,
    posts,
    rankings,
    stores,
    threads,
    timelines,
)
from feedloom.queries import firehose as firehose_queries
from feedloom.queries import firehose_sql, social
from tests.building import (
    ABSENT,
    START_MS,
    make_account,
    timestamp_at,
    make_commit,
    make_firehose_df,
    messages,
    make_post,
    make_statuses_df,
    values,
)
from tests.comparing import assert_same_rows, run_sql

POST = "app.bsky.feed.post"
LIKE = "app.bsky.feed.like"


def make_typed_posts(spark, payloads):
    return posts.parse_typed_posts(messages(spark, payloads))


def test_validation_reports_first_error(spark):
    cases = [
        (make_post(created_at=None, muted=None, extra=1, replies_count=2**70), None),
        (make_post(url=None), "post.url is missing"),
        (
            make_post(account=make_account(fields=None)),
            "post.account.fields is missing",
        ),
        (make_post(favourites_count="3"), "post.favourites_count is not an integer"),
        (make_post(reblogs_count=2.0), "post.reblogs_count is not an integer"),
        (make_post(muted="true"), "post.muted is not a boolean"),
        (make_post(account=make_account(bot=0)), "post.account.bot is not a boolean"),
        (make_post(created_at=""), "post.created_at is not a readable time"),
        (json.dumps(make_post())[:-1], "not a JSON object"),
    ]
    payloads, reasons = zip(*cases, strict=True)
    assert values(
        posts.check_posts(make_statuses_df(spark, payloads)), "reason", order="fetch_id"
    ) == list(reasons)


def test_post_message_has_exact_schema_fields_and_preserves_json_types(spark):
    nested_fields = {
        "poll": {"multiple": False, "options": [{"votes": 2}]},
        "emojis": [{"shortcode": "x"}],
    }
    statuses_df = make_statuses_df(
        spark, [make_post(second=1.9, unknown=1, **nested_fields)], first_id=5
    )
    (payload,) = values(
        posts.to_post_messages(posts.check_posts(statuses_df)), "payload"
    )
    message = json.loads(payload)
    assert (len(message), len(message["account"])) == (26, 23)
    assert message["created_at"] == START_MS // 1000 + 1
    assert message["account"]["created_at"] == START_MS // 1000 + 5
    assert message["language"] is None
    assert {name: message[name] for name in nested_fields} == nested_fields


def test_invalid_field_nulls_only_its_own_column(spark):
    malformed_post = make_post(
        second=0.0019,
        favourites_count=2**31,
        replies_count="1",
        sensitive="maybe",
        account="nobody",
        card={"url": "é", "size": {"width": 4}, "image": None},
    )
    columns = (
        "unix_micros(created_at)",
        "favourites_count",
        "replies_count",
        "reblogs_count",
    )
    assert values(
        make_typed_posts(spark, [malformed_post, "[]"]),
        *columns,
        "sensitive",
        "account",
        "card",
    ) == [
        (
            (START_MS + 1) * 1000,
            *(None, None, 0, None, None),
            {"url": "é", "size": '{"width":4}', "image": None},
        )
    ]


def test_warehouse_rows_have_no_nulls_or_booleans(spark):
    sparse_df = make_typed_posts(spark, [{"account": {}, "sensitive": True}])
    row = posts.to_warehouse_posts(posts.flatten_posts(sparse_df)).first()
    assert (row.sensitive, row.muted, row.language, row.card, row.tags) == (
        1,
        0,
        "",
        {},
        [],
    )
    assert None not in [
        *row,
        *posts.to_warehouse_rows(posts.select_accounts(sparse_df)).first(),
    ]


def test_resume_cursor_advances_to_longer_id_and_ignores_invalid_posts(spark):
    statuses_df = make_statuses_df(
        spark, [make_post("1000"), make_post("999"), make_post("2000", url=None)]
    )
    cursors_df = timelines.get_resume_cursors(
        statuses_df.union(make_statuses_df(spark, [None], "two.example", 9))
    )
    assert dict(cursors_df.collect()) == {"one.example": "1000", "two.example": None}


def test_backfill_stops_at_first_post_at_cutoff(spark):
    timeline = [
        make_post("1001", second=-99),
        make_post("1001", second=50),
        make_post("1000", created_at=ABSENT),
        make_post("999", second=0),
        make_post("998", second=55),
    ]
    statuses_df = make_statuses_df(spark, timeline).union(
        make_statuses_df(spark, [make_post("1", 1)], "two.example", 9)
    )
    backfill_df = timelines.backfill_timelines(
        statuses_df, timedelta(minutes=1), as_of=timestamp_at(60)
    )
    assert values(backfill_df, "id", "walk_no", order="fetch_id") == [
        ("1001", 1),
        ("1000", 2),
        ("1", 1),
    ]


def test_version_ranking_deduplicates_but_window_ranking_keeps_duplicates(spark):
    favourites = [("1", 5), ("1", 5), ("2", 5), ("1", 9), ("3", 0)]
    posts_df = make_typed_posts(
        spark,
        [
            make_post(post_id, 29, favourites_count=count)
            for post_id, count in favourites
        ],
    )
    ranked = values(rankings.rank_versions(posts_df), "id", "favourites_rank")
    assert ranked == [("1", 1), ("1", 2), ("2", 2), ("3", 4)]
    top_df = rankings.get_top_per_window(rankings.assign_windows(posts_df), count=3)
    assert values(top_df, "seq", f"window_end_ms - {START_MS}", order="rank_no") == [
        (3, 30_000),
        (0, 30_000),
        (1, 30_000),
    ]


@pytest.mark.parametrize(
    ("count", "expected"), [(2, ["1", "1"]), (3, ["1", "1", "2"]), (9, list("1123"))]
)
def test_top_versions_breaks_ties_by_id_and_returns_at_most_count_rows(
    spark, count, expected
):
    favourites = [("2", 5), ("1", 5), ("1", 5), ("1", 9), ("3", 0)]
    posts_df = make_typed_posts(
        spark,
        [
            make_post(post_id, favourites_count=num_favourites)
            for post_id, num_favourites in favourites
        ],
    )
    assert (
        values(rankings.get_top_versions(posts_df, count), "id", order="rank_no")
        == expected
    )


def test_ranked_posts_are_sorted_by_favourites_descending(spark, data_dir):
    counts = [
        row.favourites_count
        for row in social.rank_window_posts(spark, data_dir).collect()
    ]
    assert counts == sorted(counts, reverse=True)


def test_changed_username_or_timestamp_inserts_new_row(spark):
    posts_df = make_typed_posts(
        spark,
        [
            make_post(),
            make_post(),
            make_post(second=9, account=make_account(username="grace")),
        ],
    )
    stored_posts_df = stores.last_writes(posts.flatten_posts(posts_df), stores.POST_KEY)
    stored_accounts_df = stores.last_writes(
        posts.select_accounts(posts_df), stores.ACCOUNT_KEY
    )
    assert values(lookups.find_post(stored_posts_df, "1", "100"), "seq") == [2, 1]
    assert values(
        lookups.find_accounts(stored_accounts_df, account_id="1"), "seq", order="seq"
    ) == [1, 2]
    assert values(lookups.find_accounts(stored_accounts_df, username="ada"), "seq") == [
        1
    ]
    with pytest.raises(ValueError, match="either"):
        lookups.find_accounts(stored_accounts_df)


def test_thread_roots_match_naive_traversal_for_chains_branches_and_cycles(spark):
    rng = random.Random(8)
    parents = {n: n - 1 for n in range(1, 70)}
    parents |= {n: rng.choice([0, 0, rng.randrange(n)]) for n in range(70, 300)}
    parents |= {0: None, 300: 9999, 301: 301, 302: 303, 303: 304, 304: 302, 305: 304}

    def find_root(start):
        node, depth = start, 0
        while parents[node] in parents and depth <= len(parents):
            node, depth = parents[node], depth + 1
        return ("a", str(node), depth) if depth <= len(parents) else (None, None, None)

    rows = [
        (n, "a", str(n), "a", None if parent is None else str(parent))
        for n, parent in parents.items()
    ]
    rows += [
        (-1, "a", "5", "a", "301"),
        (-2, None, "7", "a", "0"),
        (-3, "b", "1", "b", "0"),
    ]
    columns = ["seq", "account_id", "id", "in_reply_to_account_id", "in_reply_to_id"]
    expected = [
        *(("a", str(n), *find_root(n)) for n in parents),
        ("b", "1", "b", "1", 0),
    ]
    assert_same_rows(
        threads.find_thread_roots(spark.createDataFrame(rows, columns)), expected
    )


@pytest.fixture(scope="module")
def odd_feed(spark):
    ops = [
        ("create", f"{POST}/1", "good"),
        ("create", f"{POST}/2", None),
        ("create", f"{POST}/3", "elsewhere"),
        ("create", f"{POST}/4", "empty first"),
        ("create", f"{LIKE}/5", "good"),
        ("update", f"{POST}/6", "good"),
        ("delete", "unknown.collection/7", None),
        None,
        ("delete", f"{LIKE}/8", "good"),
    ]
    blocks = [
        (None, POST),
        ("empty first", None),
        ("empty first", POST),
        ("good", POST),
    ]
    multi_op_commit = make_commit(21, ops, blocks)
    return make_firehose_df(
        spark,
        [
            multi_op_commit,
            multi_op_commit,
            make_commit(40, [("delete", f"{POST}/1", None)], []),
            make_commit(41, None, [("elsewhere", POST)]),
            make_commit(42, ops[:1], blocks, repo=None),
            make_commit(60, ops, blocks, kind="identity"),
        ],
    )


def test_keeps_only_valid_creates_and_deletes_from_known_collections(odd_feed):
    ops_df = firehose.deduplicate_operations(firehose.classify_ops(odd_feed))
    assert sorted(
        values(ops_df, "seq", "op_pos", "op_type", "action", "uri", "cid")
    ) == [
        (21, 0, "posts", "created", f"at://did:example:a/{POST}/1", "good"),
        (21, 8, "likes", "deleted", f"at://did:example:a/{LIKE}/8", None),
        (42, 0, "posts", "created", None, "good"),
    ]
    resolved_df = firehose.resolve_records(odd_feed)
    assert sorted(values(resolved_df, "seq", "op_pos")) == [(21, 0), (21, 4), (42, 0)]


def test_commit_without_operations_yields_four_rows_of_empty_arrays(odd_feed):
    grouped_df = firehose.group_ops(odd_feed)
    assert sorted(values(grouped_df, "seq")) == [21] * 4 + [41] * 4
    assert values(grouped_df.where("seq = 41"), "created", "deleted") == [([], [])] * 4


def test_cursor_advances_on_commit_without_blocks_and_ignores_non_commit_events(
    odd_feed,
):
    assert tuple(firehose.get_resume_point(odd_feed).first()) == (40, 2)
    assert tuple(
        firehose.get_resume_point(odd_feed.where(F.col("seq") < 40)).first()
    ) == (0, 1)


def test_approx_author_counts_are_close_to_exact_counts(spark, data_dir):
    exact = run_sql(
        data_dir, f"{firehose_sql.EXACT_ACTIVE_AUTHORS} ORDER BY ALL"
    ).to_pylist()
    estimates = sorted(
        firehose_queries.approx_active_authors(spark, data_dir).collect()
    )
    assert [row.asDict() for row in estimates] == [
        {**row, "authors": pytest.approx(row["authors"], rel=0.03, abs=1)}
        for row in exact
    ]
