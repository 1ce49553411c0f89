"""Stream jobs give the same result however their input is cut and wherever they are stopped."""

import json
import threading
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedloom.operators import stores
from feedloom.operators.messages import parse_json_messages
from feedloom.queries import (
    live,
    live_sql,
    models,
    social,
    social_sql,
    workspace,
)
from feedloom.sources.locations import Location
from feedloom.sources.tables import table_path
from feedloom.sources.topics import open_topic
from feedloom.streaming import averages, learning, market
from feedloom.streaming import firehose as firehose_jobs
from feedloom.streaming import social as social_jobs
from feedloom.streaming import transport as transport_jobs
from feedloom.streaming.run import Run
from tests.building import (
    make_account,
    make_commit,
    make_firehose_df,
    make_frame,
    messages,
    make_post,
    random_walk,
    make_statuses_df,
    make_ticker,
    values,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.concurrently import check_cases


def simulate_arrivals(data_dir: str, table: str, folder: Path):
    """Let a table grow in three uneven pieces, yielding the data folder after each.

    After the second piece the last commit of every job below the folder is lost, as in a crash
    between writing a batch and recording that, so the job runs that batch again.
    """
    rows = pq.read_table(table_path(data_dir, table))
    rows = rows.sort_by(rows.column_names[0])
    landing = Path(table_path(f"{folder}/data", table))
    landing.mkdir(parents=True)
    for piece, (start, end) in enumerate(
        pairwise([0, len(rows) // 3, len(rows) * 4 // 5, len(rows)])
    ):
        if piece == 2:
            commits = list(folder.glob("**/commits/*1*"))
            assert commits
            for path in commits:
                path.unlink()
        pq.write_table(rows[start:end], landing / f"{piece}.parquet")
        yield f"{folder}/data"


_restart_state = threading.local()


@pytest.fixture(scope="module")
def in_pieces(spark, tmp_path_factory):
    """Run a query after each of the :func:`arrivals`, restarting its job instead of beginning anew."""
    root = tmp_path_factory.mktemp("pieces")
    fresh = workspace.scratch

    def run(query, recording, table):
        folder = root / query.__name__
        _restart_state.workspace = Location(spark, folder / "work")
        try:
            return [
                query(spark, grown)
                for grown in simulate_arrivals(recording, table, folder)
            ][-1]
        finally:
            del _restart_state.workspace

    def scratch(*arguments):
        return getattr(_restart_state, "workspace", None) or fresh(*arguments)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(workspace, "scratch", scratch)
        yield run


# Jobs whose limits and rules only come into play with more rows.
LARGER_CASES = [
    (live.stream_trading_signals, "ticker_frames", live_sql.PUBLISHED_SIGNALS),
    (live.stream_count_windows, "ticks", live_sql.COUNT_WINDOWS),
    (live.live_price_history, "ticker_frames", live_sql.PRICE_HISTORY),
    (social.stream_top_posts, "post_log", social_sql.TOP_POSTS_PER_WINDOW),
]


@pytest.fixture(scope="module")
def restarts(request, in_pieces, small_dir, data_dir):
    def compare(query, table, statement, *free):
        recording = data_dir if (query, table, statement) in LARGER_CASES else small_dir
        assert_matches_sql(
            in_pieces(query, recording, table), recording, statement, free
        )

    return check_cases(request, compare)


def test_the_perceptron_goes_on_from_its_saved_weights(spark, in_pieces, small_dir):
    restarted = in_pieces(models.stream_perceptron, small_dir, "ticker_frames")
    assert_same_rows(restarted, models.stream_perceptron(spark, small_dir))


def test_moving_averages_do_not_depend_on_the_cuts(spark, tmp_path, small_dir):
    run = Run(f"{tmp_path}/job")
    output = f"{tmp_path}/averages"
    for grown in simulate_arrivals(small_dir, "ticker_frames", tmp_path):
        frames = table_path(grown, "ticker_frames")
        averages.publish_moving_average(spark, frames, output, run).awaitTermination()
    for _ in range(2):
        averages.flush_moving_average(spark, output, run)
    published = parse_json_messages(
        open_topic(spark, output).scan(), averages.get_average_fields(), ["topic"]
    )
    assert_matches_sql(published, small_dir, live_sql.AVERAGES_WITHOUT_LATE_TICKS)


def test_a_closed_or_flushed_window_is_never_published_again(spark, tmp_path):
    run = Run(f"{tmp_path}/job")
    source = f"{tmp_path}/ticker"
    output = f"{tmp_path}/averages"

    def deliver(first_id, *points):
        frames = [
            make_frame(make_ticker(price=str(price)), second=second)
            for second, price in points
        ]
        open_topic(spark, source).append(messages(spark, frames or ["{"], first_id))
        averages.publish_moving_average(spark, source, output, run).awaitTermination()

    def published():
        means = parse_json_messages(
            open_topic(spark, output).scan(), averages.get_average_fields()
        )
        return values(means, "window_end div 1000 % 60", "ma5s", order="window_end")

    deliver(0)
    deliver(10, (10, 1), (13, 3))
    assert published() == [(11, 1), (12, 1)]
    deliver(20, (8.5, 5), (2, 99))
    averages.flush_moving_average(spark, output, run)
    deliver(30, (14, 7))
    averages.flush_moving_average(spark, output, run)
    assert published()[2:] == [
        (13, 3),
        (14, 2),
        (15, 2),
        (16, 3),
        (17, 3),
        (18, 3),
        (19, 7),
    ]


@pytest.mark.parametrize("as_one_backlog", [False, True])
def test_ticks_from_a_log_with_smaller_positions_still_come_later(
    spark, tmp_path, as_one_backlog
):
    run = Run(f"{tmp_path}/job")
    source = f"{tmp_path}/ticker"
    output = f"{tmp_path}/rsi"
    for first_id, prices in [(500, [10, 12, 11, 14]), (0, [9, 10])]:
        frames = [
            make_frame(make_ticker(product, str(price)))
            for price in prices
            for product in "AB"
        ]
        open_topic(spark, source).append(messages(spark, frames, first_id))
        if first_id == 0 or not as_one_backlog:
            market.publish_rsi(
                spark, source, output, run, product="A", period=4
            ).awaitTermination()
    assert values(open_topic(spark, output).scan(), "payload", order="msg_id") == [
        '{"product_id":"A","price":9.0,"rsi14":83.3333}',
        '{"product_id":"A","price":10.0,"rsi14":33.3333}',
    ]


def test_retraining_counts_batches_across_restarts_and_reports_each_by_its_status(
    spark, tmp_path
):
    run = Run(f"{tmp_path}/job")
    source = f"{tmp_path}/ticker"
    output = f"{tmp_path}/out"
    one_rise = [100 - n + 3 * (n == 20) for n in range(40)]
    prices = [*range(40), *one_rise, *random_walk(55, seed=9)]
    for start, end in pairwise([0, 40, 93, len(prices)]):
        frames = [
            make_frame(make_ticker(price=str(price))) for price in prices[start:end]
        ]
        open_topic(spark, source).append(messages(spark, frames, start))
        learning.retrain_on_batches(
            spark, source, output, run, size=40
        ).awaitTermination()

    def published(topic, *members):
        sent = open_topic(spark, open_topic(spark, output).address_of(topic)).scan()
        return sorted(
            tuple(map(json.loads(text).get, members))
            for text in values(sent, "payload")
        )

    statuses_seen = published(learning.OUTCOMES_TOPIC, "batch_no", "status")
    assert statuses_seen == [(0, "skipped"), (1, "error"), (2, "trained")]
    assert published(learning.ERRORS_TOPIC, "batch_no") == [(1,)]
    assert published(learning.REPORTS_TOPIC, "batch_no") == [(2,)] * 4


def test_serving_fails_at_once_without_a_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="model"):
        learning.serve_predictions(
            spark, "ticker", f"{tmp_path}/none", "out", Run(f"{tmp_path}/job")
        )


def test_a_latest_reader_skips_the_past_once_and_misses_nothing_while_stopped(
    spark, tmp_path, capsys
):
    topic = f"{tmp_path}/topic"
    run = Run(f"{tmp_path}/job", start="latest")
    for first_id, payloads in [
        (50, ["before"]),
        (0, ["after", "", None]),
        (9, ["while stopped"]),
    ]:
        open_topic(spark, topic).append(messages(spark, payloads, first_id))
        transport_jobs.tail_topic(spark, topic, run, show=True).awaitTermination()
    assert capsys.readouterr().out.splitlines() == [
        "after",
        "",
        "None",
        "while stopped",
    ]


def test_a_job_with_a_trigger_keeps_running(spark, tmp_path):
    source = open_topic(spark, f"{tmp_path}/in")
    output = f"{tmp_path}/out"
    source.append(messages(spark, ["{}"]))
    job = transport_jobs.convert_epochs(
        spark, f"{tmp_path}/in", output, Run(f"{tmp_path}/job", "0 seconds")
    )
    try:
        job.processAllAvailable()
        source.append(messages(spark, ["{}"], first_id=1))
        job.processAllAvailable()
    finally:
        job.stop()
    assert values(open_topic(spark, output).scan(), "msg_id", order="msg_id") == [0, 1]


def test_polls_flow_through_the_posts_topic_into_the_stores_and_the_warehouse(spark):
    work = workspace.Workspace(spark)
    polls = {
        "one.example": [make_post("1", 9, content="old"), make_post("2", 3, url=None)],
        "two.example": [
            make_post("1", 9, content="new", tags=[{"name": "t"}]),
            make_post("3", account=make_account("2")),
        ],
    }
    for first_id, (server, payloads) in zip([0, 10], polls.items(), strict=True):
        make_statuses_df(spark, payloads, server, first_id).coalesce(1).write.parquet(
            work / server
        )
    sources = {server: work / server for server in polls}
    topic = work / "topic"
    social_jobs.ingest_timelines(
        spark, sources, topic, work / "invalid", work.run()
    ).awaitTermination()
    for job in (
        social_jobs.upsert_posts(
            spark, topic, work / "posts", work / "keyless", work.run("a"), "json"
        ),
        social_jobs.upsert_accounts(
            spark, topic, work / "users", work / "nameless", work.run("b"), "json"
        ),
        social_jobs.warehouse_posts(
            spark, topic, work / "warehouse", work.run("c"), "json"
        ),
    ):
        job.awaitTermination()

    set_aside = work.rows("invalid", "fetch_id long, reason string")
    assert values(set_aside, "fetch_id", "reason") == [(1, "post.url is missing")]
    stored = stores.post_store(spark, work / "posts").read().where("id = '1'")
    assert values(stored, "content", "tags") == [("new", [{"name": "t"}])]
    assert stores.account_store(spark, work / "users").read().count() == 2
    in_file_order = work.rows("warehouse", "created_at long").select(
        "_metadata.file_path", "created_at"
    )
    rows = in_file_order.collect()
    assert len(rows) == 3
    assert all(
        earlier <= later for earlier, later in pairwise(rows) if earlier[0] == later[0]
    )


def test_rows_without_a_full_key_are_set_aside(spark):
    work = workspace.Workspace(spark)
    authors = [
        make_account(),
        make_account(account_id=None),
        make_account("2", acct=None),
    ]
    log = [make_post(account=author, created_at=1_700_000_000) for author in authors]
    open_topic(spark, work / "topic").append(messages(spark, log))
    for job, store, stored, rejected in [
        (social_jobs.upsert_posts, stores.post_store, [0, 2], [1]),
        (social_jobs.upsert_accounts, stores.account_store, [0], [1, 2]),
    ]:
        name = job.__name__
        running = job(
            spark,
            work / "topic",
            work / name,
            work / f"not-{name}",
            work.run(name),
            "json",
        )
        running.awaitTermination()
        assert values(store(spark, work / name).read(), "seq", order="seq") == stored
        assert (
            values(work.rows(f"not-{name}", "seq long"), "seq", order="seq") == rejected
        )


def test_the_watermark_drops_a_late_tick_of_a_later_batch_and_leaves_the_last_windows_open(
    spark,
):
    work = workspace.Workspace(spark)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for first_id, points in [
        (0, [(10, 1), (20, 2)]),
        (10, [(21, 2)]),
        (20, [(10, 99), (23, 2)]),
    ]:
        frames = [
            make_frame(make_ticker(price=str(price)), second=second)
            for second, price in points
        ]
        open_topic(spark, work / "ticker").append(messages(spark, frames, first_id))
        job = averages.publish_watermarked_average(
            spark, work / "ticker", work / "out", work.run(), state_partitions=1
        )
        job.awaitTermination()
    means = parse_json_messages(work.messages("out"), averages.get_average_fields())
    assert values(means, "window_end div 1000 % 60", "ma5s", order="window_end") == [
        *((end, 1) for end in range(11, 16)),
        (21, 2),
        (22, 2),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_every_status_of_many_servers_is_sent_or_set_aside_in_one_scan(spark):
    work = workspace.Workspace(spark)
    polls = make_statuses_df(
        spark,
        [
            make_post(str(n), url=None) if n % 5 == 0 else make_post(str(n))
            for n in range(20)
        ],
    )
    polls.withColumn("server_name", polls.fetch_id.cast("string")).write.parquet(
        work / "polls"
    )
    sources = {"1": work / "polls", "another name": work / "polls/"}
    job = social_jobs.ingest_timelines(
        spark, sources, work / "topic", work / "invalid", work.run()
    )
    job.awaitTermination()
    assert len(job.lastProgress.sources) == 1
    assert values(work.messages("topic"), "origin", order="msg_id") == [
        str(n) for n in range(20) if n % 5
    ]
    assert values(
        work.rows("invalid", "fetch_id long"), "fetch_id", order="fetch_id"
    ) == [0, 5, 10, 15]


def test_replayed_tickers_come_before_live_ones_of_the_same_time_whatever_their_ids(
    spark,
):
    work = workspace.Workspace(spark)
    replayed = {
        "product_id": "A",
        "price": 1,
        "parent_timestamp": make_frame()["timestamp"],
    }
    open_topic(spark, work / "ticker").append(messages(spark, [replayed], first_id=900))
    open_topic(spark, work / "ticker").append(
        messages(spark, [make_frame(make_ticker(price="2"))])
    )
    history = market.build_candle_history(spark, work / "ticker", work / "candles")
    assert values(history, "open", "close", "tick_count") == [(1, 2, 2)]


def test_a_commit_delivered_again_neither_repeats_a_post_nor_revives_it(spark):
    work = workspace.Workspace(spark)
    collection = "app.bsky.feed.post"

    def change(seq, action, key):
        return make_commit(
            seq, [(action, f"{collection}/{key}", "c")], [("c", collection)]
        )

    kept = change(20, "create", "kept")
    doomed = change(21, "create", "doomed")
    early = change(10, "create", "early")
    deletion = change(40, "delete", "doomed")
    source = work / "feed"
    for delivery in ([early, kept, doomed], [deletion], [kept, doomed]):
        make_firehose_df(spark, delivery).write.mode("append").parquet(source)
        for job in (
            firehose_jobs.collect_new_posts(
                spark, source, work / "posts", work.run(), start_cursor=10
            ),
            firehose_jobs.keep_live_records(
                spark, source, work / "live", work.run("live")
            ),
        ):
            job.awaitTermination()
    assert values(
        work.rows("posts", firehose_jobs.NEW_POST_SCHEMA), "seq", order="seq"
    ) == [20, 21]
    assert values(
        firehose_jobs.read_live_records(spark, work / "live"), "seq", order="seq"
    ) == [10, 20]
    assert firehose_jobs.saved_cursor(spark, work.run()) == 40
    opened = firehose_jobs.find_overlapping_folders(
        Location(spark, work / "posts"), 30, 50
    )
    assert [Path(folder).name[:9] for folder in opened] == ["seq_40_40"]
