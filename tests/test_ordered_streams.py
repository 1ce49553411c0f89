"""Test that order-dependent jobs receive bounded batches in log order, regardless of file layout or appends."""

import json
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedloom.ml.models import save_models
from feedloom.ml.training import score_table, read_topic_ticks
from feedloom.queries import live
from feedloom.queries.workspace import Workspace
from feedloom.schemas import TICK_SCHEMA
from feedloom.sources.topics import open_topic
from feedloom.streaming import averages, learning, market, pieces, transport
from feedloom.streaming.run import Run
from feedloom.streaming.series import Handover
from tests.building import (
    make_frame,
    messages,
    random_walk,
    make_series,
    make_ticker,
    values,
)
from tests.comparing import assert_same_rows
from tests.concurrently import check_cases

PRICES = random_walk(240, seed=4)
FRAMES = [
    make_frame(make_ticker("AAB"[n % 3], str(price)), second=n / 3 - 4 * (n % 17 == 0))
    for n, price in enumerate(PRICES)
]


@pytest.fixture(scope="module")
def inputs(spark):
    """Write ordered and unordered copies of the same frames and ticks, plus a model.

    The unordered copies are hash-partitioned into files, and the later half of the frames has lower IDs.
    """
    workspace = Workspace(spark)
    log = messages(spark, FRAMES, first_id=1000)
    log.coalesce(1).write.parquet(workspace / "frames")
    for half in (
        log.where("msg_id < 1120"),
        log.where("msg_id >= 1120").withColumn("msg_id", log.msg_id - 1000),
    ):
        open_topic(spark, workspace / "scattered frames").append(
            half.repartition(4, "msg_id")
        )
    ticks = make_series(spark, PRICES).withColumn(
        "product_id", F.expr("IF(seq % 3 = 0, 'B/é [1]', 'A')")
    )
    ticks.coalesce(1).write.parquet(workspace / "ticks")
    ticks.repartition(4, "seq").write.partitionBy("product_id").parquet(
        workspace / "scattered ticks"
    )
    parameters = {
        "means": [0.0] * 5,
        "scales": [1.0] * 5,
        "coefficients": [0.1, 0.2, 0.3, 0.4, 0.5],
        "intercept": 0.0,
    }
    model = spark.sql("SELECT string(NULL) AS product_id").withColumns(
        {k: F.lit(v) for k, v in parameters.items()}
    )
    save_models(model, workspace / "model")
    return workspace


JOBS = [
    (market.publish_rsi, ("period", 10)),
    (market.publish_anomalies, ("window", 9), ("threshold", 1.5)),
    (market.publish_signals, ("length", 12), ("deviations", 0.2)),
    (market.emit_count_windows, ("size", 7), ("slide", 3)),
    (averages.publish_moving_average, ("input_ends", True)),
    (learning.serve_predictions,),
    (learning.learn_perceptron,),
    (learning.retrain_on_batches, ("size", 50)),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, inputs):
    def compare(job, *options):
        workspace = Workspace(spark)
        table = "ticks" if job is market.emit_count_windows else "frames"
        model_args = [inputs / "model"] if job is learning.serve_predictions else []

        def run_job(source, **settings):
            run_config = Run(workspace / f"{source}-job", **settings)
            job(
                spark,
                inputs / source,
                *model_args,
                workspace / source,
                run_config,
                **dict(options),
            ).awaitTermination()
            if table == "ticks":
                return workspace.rows(source, market.COUNT_WINDOW_SCHEMA)
            return workspace.messages(source).selectExpr(
                "topic", "msg_id % 1000", "payload"
            )

        expected = run_job(table)
        assert not expected.isEmpty()
        assert_same_rows(
            run_job(
                f"scattered {table}",
                batch_rows=80,
                source_options={"maxFilesPerTrigger": "2"},
            ),
            expected,
        )

    return check_cases(request, compare)


@pytest.mark.parametrize("case", JOBS, ids=lambda case: case[0].__name__)
def test_unordered_backlog_in_bounded_batches_matches_single_sorted_batch(
    comparisons, case
):
    comparisons[case].result()


def test_both_count_window_types_share_single_read(spark, small_dir, monkeypatch):
    original_read, chunks_read = pieces.Plan.read, []

    def spy_read(plan, chunk, *args):
        chunks_read.append(chunk)
        return original_read(plan, chunk, *args)

    monkeypatch.setattr(pieces.Plan, "read", spy_read)
    assert not live.stream_count_windows(spark, small_dir).isEmpty()
    assert len(chunks_read) == 1


def test_count_windows_from_shared_job_match_separate_jobs(spark):
    workspace = Workspace(spark)
    source = workspace / "ticks"
    # Synthetic edge cases: null positions, products and prices, a single-tick product and duplicate ticks.
    edge_cases = [
        (None, "A", None, 1.0),
        (90, None, None, 2.0),
        (91, "A", None, None),
        (92, "C", None, 0.0),
    ]
    rows = [(seq, "AAB"[seq % 3], None, price) for seq, price in enumerate(PRICES[:60])]
    spark.createDataFrame(
        [*rows, *rows[4::13], *edge_cases], TICK_SCHEMA
    ).write.parquet(source)
    window_specs = [(3, 1), (4, 3), (9, 9)]

    def start_job(name, sink, *extra_sinks):
        run_config = workspace.run(name, batch_rows=30)
        return market.emit_count_windows(
            spark,
            source,
            sink.output,
            run_config,
            sink.size,
            sink.slide,
            also=extra_sinks,
        )

    shared_sinks = [
        market.CountWindows(workspace / f"shared-{size}", size, slide)
        for size, slide in window_specs
    ]
    separate_sinks = [
        sink._replace(output=workspace / f"alone-{sink.size}") for sink in shared_sinks
    ]
    for job in [
        start_job("shared", *shared_sinks),
        *(start_job(f"alone-{sink.size}", sink) for sink in separate_sinks),
    ]:
        job.awaitTermination()
    for size, _ in window_specs:
        actual, expected = (
            workspace.rows(f"{mode}-{size}", market.COUNT_WINDOW_SCHEMA)
            for mode in ("shared", "alone")
        )
        assert not expected.isEmpty()
        assert_same_rows(actual, expected)
    with pytest.raises(ValueError, match="an output of its own"):
        start_job("twice", shared_sinks[0], shared_sinks[0])


def test_long_lookback_state_is_pruned_with_window_group_limit(spark, monkeypatch):
    workspace = Workspace(spark)
    original_leave = Handover.leave
    plans = []

    def spy_leave(state_table, version, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_leave(state_table, version, df)

    monkeypatch.setattr(Handover, "leave", spy_leave)
    make_series(spark, range(3000)).write.parquet(workspace / "ticks")
    run_config = workspace.run(batch_rows=2000)
    market.emit_count_windows(
        spark, workspace / "ticks", workspace / "out", run_config, 1200, 1200
    ).awaitTermination()
    windows = values(
        workspace.rows("out", market.COUNT_WINDOW_SCHEMA), "prices", order="seq"
    )
    assert windows == [list(range(1200)), list(range(1200, 2400))]
    assert ["WindowGroupLimit" in plan for plan in plans] == [True, True]
    assert spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold") == "1000"


def test_scoring_partitioned_ticks_matches_single_file(spark, inputs):
    actual, expected = (
        score_table(spark, inputs / name, inputs / "model")
        for name in ("scattered ticks", "ticks")
    )
    assert expected.count() == len(PRICES) - 10
    assert_same_rows(actual, expected)


def test_training_reads_ticks_in_topic_order_across_appends(spark, inputs):
    assert (
        values(
            read_topic_ticks(spark, inputs / "scattered frames"), "price", order="seq"
        )
        == PRICES
    )


def test_serving_resumes_from_saved_prices_after_restart(spark, inputs):
    workspace = Workspace(spark)
    for start, stop in [(0, 4), (4, 30)]:
        open_topic(spark, workspace / "ticker").append(
            messages(spark, FRAMES[start:stop], start)
        )
        job = learning.serve_predictions(
            spark,
            workspace / "ticker",
            inputs / "model",
            workspace / "out",
            workspace.run(),
        )
        job.awaitTermination()
    baseline_job = learning.serve_predictions(
        spark,
        workspace / "ticker",
        inputs / "model",
        workspace / "all",
        workspace.run("all"),
    )
    baseline_job.awaitTermination()
    assert workspace.messages("all").count() == 20
    assert_same_rows(
        *(
            workspace.messages(name).select("msg_id", "payload")
            for name in ("out", "all")
        )
    )


def test_restart_mid_backlog_replays_only_unfinished_chunk_with_same_boundaries(
    spark, inputs
):
    workspace, seen_chunks = Workspace(spark), []

    def process_batch(df, batch):
        seen_chunks.append((batch.number, sorted(values(df, "msg_id % 1000"))))
        if len(seen_chunks) == 3:
            raise RuntimeError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        workspace.run(batch_rows=50).in_order(
            spark, inputs / "scattered frames", process_batch
        ).awaitTermination()
    workspace.run(batch_rows=7).in_order(
        spark, inputs / "scattered frames", process_batch
    ).awaitTermination()
    assert seen_chunks.pop(2) == seen_chunks[2]
    assert [number for number, _ in seen_chunks] == list(range(len(seen_chunks)))
    assert [position for _, chunk in seen_chunks for position in chunk] == list(
        range(len(FRAMES))
    )
    assert max(len(chunk) for _, chunk in seen_chunks) <= 50


def test_late_rows_behind_read_position_fail_job(spark):
    workspace = Workspace(spark)

    def append_and_relay(first_id):
        messages(spark, ["{}"] * 3, first_id).write.mode("append").parquet(
            workspace / "landing"
        )
        transport.relay_frames(
            spark, workspace / "landing", workspace / "topic", workspace.run()
        ).awaitTermination()

    append_and_relay(10)
    with pytest.raises(
        StreamingQueryException, match="holds position 5, but the log was read up to 12"
    ):
        append_and_relay(5)


def test_messages_without_position_are_not_dropped(spark):
    workspace = Workspace(spark)
    open_topic(spark, workspace / "topic").append(
        spark.range(3).selectExpr("string(id) AS payload")
    )
    transport.tail_topic(
        spark, workspace / "topic", workspace.run(batch_rows=2), workspace / "copy"
    ).awaitTermination()
    assert sorted(values(workspace.messages("copy"), "payload")) == ["0", "1", "2"]


def test_named_topics_are_consumed_in_bounded_chunks_with_contiguous_offsets(spark):
    workspace = Workspace(spark)
    products = ["ETH-USD", "ö/x ", "other", "ETH-USD"] * 3
    for first_id in (100, 0):
        open_topic(spark, workspace / "ticker").append(
            messages(
                spark, [make_frame(make_ticker(name)) for name in products], first_id
            )
        )
        transport.split_by_product(
            spark, workspace / "ticker", workspace / "topics", workspace.run("split")
        ).awaitTermination()
        job = transport.consume_topics(
            spark,
            workspace / "topics",
            workspace / "out",
            workspace.run(batch_rows=6),
            products[:2],
        )
        job.awaitTermination()
    delivered_df = workspace.rows("out", transport.DELIVERED_MESSAGE)
    special_topic_rows = values(
        delivered_df.where("topic = 'ö/x '"),
        "topic_offset",
        "msg_id",
        order=["piece_no", "msg_id"],
    )
    assert special_topic_rows == list(enumerate([101, 105, 109, 1, 5, 9]))
    chunk_sizes = Counter(values(delivered_df, "piece_no"))
    assert (sorted(chunk_sizes), chunk_sizes.total()) == ([0, 1, 2, 3], 18)
    assert max(chunk_sizes.values()) <= 6


def test_hot_topic_is_split_across_tasks_despite_few_shuffle_partitions(
    spark, configure
):
    configure(
        {
            "spark.feedloom.blockRows": 800,
            "spark.feedloom.taskRows": 800,
            "spark.sql.shuffle.partitions": 2,
        }
    )
    workspace = Workspace(spark)
    sent_df = messages(
        spark, [make_frame(make_ticker(price=str(n))) for n in range(3000)]
    ).selectExpr("*", "'A' AS topic")
    open_topic(spark, workspace / "topics").fan_out(sent_df, "all")
    transport.consume_topics(
        spark, workspace / "topics", workspace / "out", workspace.run(batch_rows=2000)
    ).awaitTermination()
    delivered_df = workspace.rows("out", transport.DELIVERED_MESSAGE)
    assert values(delivered_df, "topic_offset", "payload", order="msg_id") == values(
        sent_df, "msg_id", "payload"
    )
    assert set(values(delivered_df, "piece_no")) == {0, 1}
    assert max(Counter(values(delivered_df, "input_file_name()")).values()) <= 500
