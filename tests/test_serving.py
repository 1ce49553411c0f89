"""Test lookups served from the persisted post and account stores."""

import pytest

from feedloom.operators import stores
from feedloom.queries.workspace import Workspace
from feedloom.schemas import LOOKUP_REQUEST_SCHEMA
from feedloom.sources.topics import open_topic
from feedloom.streaming import serving, social
from tests.building import make_account, messages, make_post, values


@pytest.fixture(scope="module")
def saved(spark):
    workspace = Workspace(spark)
    posts = [
        make_post(
            str(n),
            account=make_account(str(n), username=f"user{n % 15}"),
            created_at=1000,
        )
        for n in range(20)
    ]
    posts.append(
        make_post(
            "7",
            account=make_account("7", username="renamed"),
            created_at=2000,
            content="again",
        )
    )
    open_topic(spark, workspace / "log").append(messages(spark, posts))
    for job, name in [
        (social.upsert_posts, "posts"),
        (social.upsert_accounts, "accounts"),
    ]:
        job(
            spark,
            workspace / "log",
            workspace / name,
            workspace / f"not-{name}",
            workspace.run(name),
            "json",
        ).awaitTermination()
    return workspace


def test_point_lookup_reads_single_store_file(spark, saved):
    posts_df = serving.find_post(spark, saved / "posts", "7", "7")
    assert values(posts_df, "seq") == [20, 7]
    accounts_df = serving.find_accounts(spark, saved / "accounts", account_id="7")
    assert sorted(values(accounts_df, "username")) == ["renamed", "user7"]
    assert len(posts_df.inputFiles()) == len(accounts_df.inputFiles()) == 1
    assert len(stores.post_store(spark, saved / "posts").read().inputFiles()) > 4
    assert sorted(
        values(serving.find_accounts(spark, saved / "accounts", username="user2"), "id")
    ) == ["17", "2"]


def test_each_request_gets_exactly_one_response_across_restart(spark, saved):
    workspace = Workspace(spark)
    first_batch = [
        (0, "post", "7", "7", None),
        (1, "post", "07", "7", None),
        (2, "account_id", "7", None, None),
    ]
    second_batch = [
        (3, "username", None, None, "user2"),
        (4, "username", "2", None, None),
        (5, None, "7", "7", "user2"),
    ]
    for requests in (first_batch, second_batch):
        spark.createDataFrame(requests, LOOKUP_REQUEST_SCHEMA).write.mode(
            "append"
        ).parquet(workspace / "asked")
        tables = saved / "posts", saved / "accounts"
        serving.answer_lookups(
            spark, workspace / "asked", *tables, workspace / "out", workspace.run()
        ).awaitTermination()
    responses = workspace.rows(
        "out",
        "request_id long, matches long, seqs array<long>, posts array<struct<content string>>",
    )
    assert values(responses, "seqs", order="request_id") == [
        [20, 7],
        [],
        [20, 7],
        [17, 2],
        [],
        [],
    ]
    assert values(responses, "matches", order="request_id") == [2, 0, 2, 2, 0, 0]
    assert values(responses.where("request_id = 0"), "posts[0].content") == ["again"]


def test_missing_store_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="table of posts"):
        serving.find_post(spark, f"{tmp_path}/none", "1", "1")
