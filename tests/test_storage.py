"""Tests for directories, topics, keyed tables, archives and databases, including write failures."""

import json
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedloom.plans.selection import get_latest_rows
from feedloom.schemas import ARCHIVE_FIELDS
from feedloom.sources import topics
from feedloom.sources.keyed_table import KeyedTable, hash_partitioner
from feedloom.sources.locations import (
    EntryStore,
    Location,
    IterationStore,
    materialize,
    scratch,
)
from feedloom.sources.topics import open_topic
from feedloom.streaming import market
from feedloom.streaming.run import Run
from tests.building import (
    timestamp_at,
    make_frame,
    messages,
    make_series,
    make_ticker,
    values,
)


def test_entry_store_writes_are_atomic_and_idempotent(spark, tmp_path):
    store = EntryStore(spark, tmp_path)

    def fail_mid_write(path):
        Path(path).write_text("half")
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        store.publish("entry", fail_mid_write)
    assert not list(tmp_path.iterdir())
    assert store.remember("entry", lambda: "first") == "first"
    assert store.remember("entry", lambda: "second") == "first"


def test_scratch_dirs_are_under_session_checkpoint_dir(spark):
    scratch_dir = scratch(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.path.startswith(checkpoint_dir)


def test_iteration_store_keeps_only_latest_result_and_preserves_input(spark):
    initial_df = materialize(spark.range(1))
    store = IterationStore()
    intermediate_dfs = []

    def increment_ids(df):
        intermediate_dfs.append(materialize(df.selectExpr("id + 1 AS id")))
        return intermediate_dfs[-1]

    previous_df = store.advance(increment_ids, initial_df)
    latest_df = store.advance(increment_ids, previous_df)
    assert values(latest_df.union(initial_df), "id") == [2, 0]
    assert not any(
        Location(spark, df.inputFiles()[0]).exists()
        for df in (*intermediate_dfs, previous_df)
    )


def test_fan_out_isolates_similar_and_unsafe_topic_names(spark, tmp_path):
    # Synthetic product names that would cause collisions, path traversal or length errors as directory names.
    names = ["a-b", "A-B", "a/b", "a-b ", "../up", "_hidden", "Ö😀=*", "x" * 300]
    names.append(open_topic(spark, "out").address_of("a/b").removeprefix("out/"))
    messages_df = spark.createDataFrame(
        [(name, name) for name in names], "topic string, payload string"
    )
    output = open_topic(spark, str(tmp_path / "out"))
    output.fan_out(messages_df.where("topic = 'a-b'"), "batch")
    output.fan_out(messages_df, "batch")
    assert sorted(values(output.scan(), "payload")) == sorted(names)
    for name in names:
        assert values(open_topic(spark, output.address_of(name)).scan(), "topic") == [
            name
        ]
    assert values(open_topic(spark, f"{tmp_path}/out/A-B").scan(), "topic") == ["A-B"]


@pytest.mark.parametrize("adaptive", [True, False])
def test_fan_out_writes_one_file_for_low_volume_topic(
    spark, configure, tmp_path, adaptive
):
    configure({"spark.sql.adaptive.enabled": adaptive})
    messages_df = spark.range(0, 60, numPartitions=6).selectExpr(
        "id AS msg_id", "'' AS payload", "'t' AS topic"
    )
    open_topic(spark, str(tmp_path)).fan_out(messages_df, "batch")
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_append_uses_requested_codec(spark, tmp_path):
    open_topic(spark, str(tmp_path)).append(
        messages(spark, ["x"]).coalesce(1), codec="gzip"
    )
    (parquet_file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "GZIP"


def test_broker_address_is_parsed_into_connector_options(spark):
    # The broker address is a placeholder; no connection is made.
    broker = open_topic(
        spark, "kafka+tls://a.example:9093,b.example:9093?ssl.truststore.type=PEM"
    )
    topic = open_topic(spark, broker.address_of("ticker"))
    client_options = {
        "kafka.bootstrap.servers": "a.example:9093,b.example:9093",
        "kafka.security.protocol": "SSL",
        "kafka.ssl.truststore.type": "PEM",
    }
    read_options = {
        **client_options,
        "subscribe": "ticker",
        "startingOffsets": "latest",
    }
    write_options = {
        **client_options,
        "kafka.acks": "all",
        "kafka.compression.type": "gzip",
    }
    assert topic.read_options("latest").items() >= read_options.items()
    assert topic.write_options("gzip").items() >= write_options.items()
    with pytest.raises(ValueError, match="start"):
        topic.read_options("yesterday")


def test_sanitizes_only_invalid_kafka_topic_names(spark):
    names = ["ETH-USD", "ETH-USD ", "Ö/x", ".."]
    sanitized_df = topics.sanitize_topics(
        spark.createDataFrame([(name,) for name in names], "topic string")
    )
    broker = open_topic(spark, "kafka://a.example:9092")
    sanitized_names = values(sanitized_df, "topic")
    assert [
        name == sanitized
        for name, sanitized in zip(names, sanitized_names, strict=True)
    ] == [True, False, False, False]
    assert [
        open_topic(spark, broker.address_of(name)).name for name in names
    ] == sanitized_names


def add_broker_columns(records_df, first_offset=0):
    """Add Kafka's offset, partition and timestamp columns. Null keys go to a separate partition."""
    offset = F.monotonically_increasing_id() + first_offset
    return records_df.withColumns(
        {
            "offset": offset,
            "partition": F.isnull("key").cast("int"),
            "timestamp": F.lit(timestamp_at(99)),
        }
    )


def test_messages_round_trip_through_kafka_record_format(spark):
    sent_df = spark.createDataFrame(
        [
            (1, "t", "k", "one.example", timestamp_at(1.5), "é"),
            (2, "t", None, None, timestamp_at(2), None),
        ],
        "msg_id long, topic string, key string, origin string, received_at timestamp, payload string",
    )
    received_df = topics.from_kafka_records(
        add_broker_columns(topics.to_kafka_records(sent_df, "batch"))
    )
    assert values(received_df, *sent_df.columns, order="msg_id") == values(
        sent_df, *sent_df.columns
    )
    assert values(received_df, "partition", order="msg_id") == [0, 1]


def test_results_are_keyed_by_product_and_relayed_frames_are_not(spark):
    results_df = market.build_rsi_messages(
        make_series(spark, [1, 2, 3]), period=2
    ).withColumn("topic", F.lit("rsi"))
    assert values(topics.to_kafka_records(results_df, "batch"), "string(key)") == ["A"]
    assert values(
        topics.to_kafka_records(messages(spark, [make_frame(make_ticker())]), "batch"),
        "key",
    ) == [None]


def test_resent_kafka_messages_are_deduplicated_within_and_across_batches(
    spark, tmp_path
):
    run_config = Run(f"{tmp_path}/job")
    log_path = f"{tmp_path}/log"
    for offset, append_id in enumerate(["first", "first", "second"]):
        records_df = add_broker_columns(
            topics.to_kafka_records(messages(spark, ["same"]).coalesce(1), append_id),
            offset,
        )
        records_df.write.mode("append").parquet(log_path)
        stream_df = topics.from_kafka_records(
            spark.readStream.schema(records_df.schema).parquet(log_path)
        )
        run_config.to_folder(stream_df, f"{tmp_path}/seen").awaitTermination()
    assert values(
        Location(spark, tmp_path / "seen").read("offset long"), "offset", order="offset"
    ) == [0, 2]
    assert topics.from_kafka_records(spark.read.parquet(log_path)).count() == 2


def make_last_write_wins_table(spark, path, *partition_args):
    return KeyedTable(
        spark,
        str(path),
        "key bigint, seq bigint",
        lambda df: get_latest_rows(df, ["key"], "seq"),
        *partition_args,
    )


def make_updates(spark, keys, seq):
    return spark.range(keys.start, keys.stop, numPartitions=1).selectExpr(
        "id AS key", f"{seq}L AS seq"
    )


def test_keyed_table_stays_correct_across_restarts_and_limits_file_count(
    spark, tmp_path
):
    expected = {}
    assert make_last_write_wins_table(spark, tmp_path).read().isEmpty()
    for seq in [0, 1, 2, 2, 3, 0, 4, 5, 6, 7]:
        table = make_last_write_wins_table(spark, tmp_path)
        table.merge(make_updates(spark, range(seq, seq + 3), seq))
        expected |= {key: max(seq, expected.get(key, 0)) for key in range(seq, seq + 3)}
        assert sorted(values(table.read(), "key", "seq")) == sorted(expected.items())
        assert len(table.read().inputFiles()) <= 4


def test_small_merges_do_not_rewrite_other_partitions_or_large_files(
    spark, configure, tmp_path
):
    configure({"spark.feedloom.storeBuckets": 3})
    table = make_last_write_wins_table(spark, tmp_path, hash_partitioner("key"))
    table.merge(make_updates(spark, range(30_000), 0))
    initial_files = set(table.read().inputFiles())
    configure({"spark.feedloom.storeBuckets": 7})
    for seq in range(1, 5):
        table.merge(make_updates(spark, range(5, 6), seq))
    assert len(initial_files) == 3
    assert len(set(table.read().inputFiles()) ^ initial_files) == 1
    lookup_df = table.read_keys(make_updates(spark, range(5, 6), 0).select("key"))
    assert (len(lookup_df.inputFiles()), values(lookup_df, "seq")) == (2, [4])

    table.compact()
    assert len(initial_files & set(table.read().inputFiles())) == 2
    assert values(table.read(), "count(*)", "sum(seq)") == [(30_000, 4)]
    assert len(Location(spark, tmp_path).names()) == 3


def test_failed_merge_preserves_table_and_later_run_lists_superseded_parts_without_deleting(
    spark, tmp_path
):
    make_last_write_wins_table(spark, tmp_path).merge(
        make_updates(spark, range(1, 2), 1)
    )
    (initial_part,) = Location(spark, tmp_path).names()
    table = make_last_write_wins_table(spark, tmp_path)
    with pytest.raises(PySparkException):
        table.merge(
            spark.range(9).selectExpr(
                "id AS key", "IF(id = 8, raise_error('lost'), 2L) AS seq"
            )
        )
    assert values(table.read(), "key", "seq") == [(1, 1)]
    for seq in (2, 3):
        table.merge(make_updates(spark, range(1, 2), seq))
        table.compact()
    assert str(tmp_path / initial_part) in table.superseded()


@pytest.fixture
def ticker_topic(spark, tmp_path):
    frames = [
        make_frame(make_ticker("B ", "0.1"), make_ticker("Ö", "1e-300", low_52_w="")),
        "{",
        make_frame(make_ticker("A")),
    ]
    open_topic(spark, str(tmp_path / "live")).append(messages(spark, frames))
    return str(tmp_path / "live")


@pytest.fixture
def database_url(spark, tmp_path):
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{tmp_path}/derby.log"
    )
    return f"jdbc:derby:{tmp_path}/database"
