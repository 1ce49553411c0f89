"""Test that skew-aware plans match standard windows and joins and distribute hot keys across partitions."""

import random
import re
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedloom.operators import indicators
from feedloom.plans import joins, ordered, ranges, selection
from feedloom.queries import frames, history, samples, social
from tests.building import values
from tests.comparing import assert_same_rows


def reference_window():
    return Window.partitionBy("product_id").orderBy("seq")


@pytest.fixture(scope="module")
def uneven(spark):
    """Return a skewed DataFrame with one hot key, one medium-frequency key and many rare keys.

    Positions are shuffled, non-contiguous, and both negative and positive.
    """
    rng = random.Random(1)
    positions = rng.sample(range(-20_000, 20_000), 3000) + [2**62, -(2**63)]
    keys = ["hot"] * 60 + ["warm"] * 10 + [f"rare{n}" for n in range(20)]
    rows = [(seq, rng.choice(keys), rng.randrange(1000)) for seq in positions]
    return spark.createDataFrame(
        [*rows, (30_000, "lone", 1)], "seq long, product_id string, price long"
    )


@pytest.fixture(autouse=True)
def small_groups_of_blocks(monkeypatch):
    monkeypatch.setattr(ordered, "_BLOCKS_PER_GROUP", 16)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df) -> float:
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("block", "depth", "wide", "keep_warmup"),
    [
        (1, 3, True, False),
        (7, 1, False, True),
        (40, 6, False, False),
        (3, 40, True, True),
    ],
)
def test_with_history_matches_reference_window(
    configure, uneven, block, depth, wide, keep_warmup
):
    configure(
        {
            "spark.feedloom.blockRows": block,
            "spark.feedloom.widePartitions": 0 if wide else 99,
        }
    )

    def add_lookback(df, window):
        return df.withColumn(
            "seen", F.collect_list("seq").over(window.rowsBetween(-depth, 0))
        )

    expected = add_lookback(uneven, reference_window()).where(
        F.lit(keep_warmup) | (F.size("seen") > depth)
    )
    assert_same_rows(
        ordered.with_history(uneven, depth, add_lookback, keep_warmup=keep_warmup),
        expected,
    )


@pytest.mark.parametrize(("block", "wide"), [(30, False), (2, True)])
def test_row_numbers_totals_and_limits_match_reference_window(
    configure, uneven, block, wide
):
    configure(
        {
            "spark.feedloom.blockRows": block,
            "spark.feedloom.widePartitions": 0 if wide else 99,
        }
    )
    block = ordered.plan_blocks(uneven, "seq")
    numbered_df = ordered.number_rows(
        uneven, "n", ["product_id"], ["seq"], block, total="of", limit=90
    )
    expected = uneven.withColumns(
        {
            "n": F.row_number().over(reference_window()),
            "of": F.count("*").over(Window.partitionBy("product_id")),
        }
    ).where("n <= 90")
    assert_same_rows(numbered_df.select(expected.columns), expected)


def test_numbering_by_string_sort_key_matches_reference_window(configure, uneven):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    sort_keys = [F.col("price").cast("string").desc(), "seq"]
    window = Window.partitionBy("product_id").orderBy(*sort_keys)
    expected = uneven.withColumn("n", F.row_number().over(window))
    numbered_df = ordered.number_sorted(uneven, "n", ["product_id"], sort_keys)
    assert_same_rows(numbered_df.select(expected.columns), expected)


@pytest.mark.parametrize(("block", "wide"), [(10, False), (1, True)])
def test_running_max_matches_reference_window(configure, uneven, block, wide):
    configure(
        {
            "spark.feedloom.blockRows": block,
            "spark.feedloom.widePartitions": 0 if wide else 99,
        }
    )
    value = F.col("price") + F.col("seq") % 100_000 / 20
    expected = uneven.withColumn("best", F.max(value).over(Window.orderBy("seq")))
    assert_same_rows(ordered.with_running_max(uneven, "best", value), expected)


@pytest.mark.parametrize(("count", "wide"), [(3, False), (3, True), (1200, False)])
def test_top_rows_match_reference_window(configure, uneven, count, wide):
    configure({"spark.feedloom.widePartitions": 0 if wide else 99})
    expected = uneven.withColumn("n", F.row_number().over(reference_window())).where(
        F.col("n") <= count
    )
    assert_same_rows(
        selection.get_top_rows(uneven, "n", ["product_id"], ["seq"], count), expected
    )


def test_top_and_latest_rows_apply_partial_limit_before_shuffle(uneven):
    assert "1000, Partial" in get_executed_plan(
        selection.get_top_rows(uneven, "n", ["product_id"], ["seq"], 1000)
    )
    assert "1, Partial" in get_executed_plan(
        selection.get_latest_rows(uneven, ["product_id"], "seq")
    )


def test_latest_row_preserves_nulls(spark):
    df = spark.createDataFrame(
        [("k", 1, "old"), ("k", 2, None)], "key string, seq int, v string"
    )
    assert values(selection.get_latest_rows(df, ["key"], "seq"), "seq", "v") == [
        (2, None)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, uneven, how):
    pairs = [("hot", 1), ("hot", 2), ("lone", 3), (None, 4)]
    lookup_df = spark.createDataFrame(pairs, "product_id string, fact int")
    joined_df = joins.salted_join(uneven, lookup_df, ["product_id"], ["seq"], how)
    assert_same_rows(joined_df, uneven.join(lookup_df, "product_id", how))


def test_lookup_is_broadcast_only_within_row_threshold(configure, uneven):
    lookup_df = uneven.groupBy("product_id").count()
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    broadcast_df = joins.broadcast_or_salted_join(uneven, lookup_df, ["product_id"])
    configure({"spark.feedloom.broadcastRows": 5})
    salted_df = joins.broadcast_or_salted_join(uneven, lookup_df, ["product_id"])
    assert "Broadcast" in get_executed_plan(broadcast_df)
    assert "Broadcast" not in get_executed_plan(salted_df)
    assert_same_rows(salted_df, broadcast_df)


@pytest.mark.parametrize(
    "spacing", ["seq", "seq % 100003 * 1000000", "CAST(pow(seq % 100003, 3) AS bigint)"]
)
def test_hot_key_is_distributed_regardless_of_position_spacing(
    configure, uneven, spacing
):
    uneven = uneven.withColumn("seq", F.expr(spacing))
    configure(
        {
            "spark.feedloom.blockRows": 40,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 16,
        }
    )

    def add_previous_price(df, window):
        return df.withColumn("previous", F.lag("price").over(window))

    block = ordered.plan_blocks(uneven, "seq")
    lookup_df = uneven.groupBy("product_id").count()
    assert (
        max_partition_fraction(
            add_previous_price(uneven, reference_window()).where("previous >= 0")
        )
        > 0.6
    )
    for balanced_df in (
        ordered.with_history(uneven, 1, add_previous_price),
        ordered.number_rows(uneven, "n", ["product_id"], ["seq"], block),
        joins.salted_join(uneven, lookup_df.drop("count"), ["product_id"], ["seq"]),
    ):
        assert max_partition_fraction(balanced_df) < 0.25


@pytest.mark.parametrize("count", [1, 2, 11, 32, 33, 1000])
def test_range_index_matches_bisect(spark, count):
    starts = [n**3 for n in range(-(count // 2), count - count // 2)]
    positions = [
        -(2**63),
        2**63 - 1,
        *(start + offset for start in starts for offset in (-1, 0, 1)),
    ]
    df = spark.createDataFrame([(seq,) for seq in [None, *positions]], "seq long")
    actual = values(
        df.withColumn("n", ranges.find_range_index(F.col("seq"), starts)), "seq", "n"
    )
    assert dict(actual) == {None: 0} | {
        seq: max(bisect_right(starts, seq) - 1, 0) for seq in positions
    }


def test_labelled_ticks_are_shuffled_once_with_single_codegen_block_index(
    spark, configure, data_dir
):
    configure({"spark.feedloom.blockRows": 5000, "spark.feedloom.taskRows": 2000})
    labelled_df = samples.next_move_labels(spark, data_dir)
    labelled_df.collect()
    final_plan = get_executed_plan(labelled_df).split("== Initial Plan ==")[0]
    (shuffled_columns,) = re.findall(r"ReusedExchange \[(.*?)\]", final_plan)
    assert len(shuffled_columns.split(",")) == len(
        ["seq", "product_id", "price", "_cell"]
    )
    assert final_plan.count("FileScan") == 1
    assert "lambda" not in final_plan


@pytest.mark.parametrize(("task_rows", "wide"), [(4, False), (4, True), (1000, True)])
def test_partitioned_history_preserves_null_keys_null_positions_and_duplicates(
    spark, configure, task_rows, wide
):
    # Synthetic edge cases: a null key, a null position and duplicate rows.
    rows = [(seq, [None, "A", "A", "B"][seq % 4], seq * seq) for seq in range(200)]
    input_df = spark.createDataFrame(
        [(None, "A", -1), *rows, *rows[::9]], "seq long, product_id string, price long"
    )
    sizes = {
        "blockRows": 10,
        "taskRows": task_rows,
        "widePartitions": 0 if wide else 99,
    }
    configure({f"spark.feedloom.{name}": size for name, size in sizes.items()})

    def add_lag(df, window):
        return df.withColumn("before", F.lag("price", 2).over(window))

    assert_same_rows(
        ordered.with_history(input_df, 2, add_lag, keep_warmup=True),
        add_lag(input_df, reference_window()),
    )
    assert ordered.with_history(input_df.where("price < -1"), 2, add_lag).isEmpty()


def test_blocks_are_balanced_with_sampled_quantiles(spark, monkeypatch):
    original_quantiles = ranges._quantiles

    def guarded_quantiles(column, count):
        return F.when(
            F.count(column) < 25_000, original_quantiles(column, count)
        ).otherwise(F.raise_error("too many values"))

    monkeypatch.setattr(ranges, "_quantiles", guarded_quantiles)
    df = spark.range(500_000).selectExpr("id * id AS seq")
    block_index, num_blocks = ranges.compute_block_index(df, "seq", 125_000)
    sizes = values(df.groupBy(block_index).count(), "count")
    assert len(sizes) == num_blocks == 4
    assert max(sizes) < 1.05 * 125_000


def test_block_index_uses_exact_count_for_duplicate_null_and_empty_input(spark):
    def compute_blocks(count, seq_expr):
        return ranges.compute_block_index(
            spark.range(count).selectExpr(f"bigint({seq_expr}) AS seq"), "seq", 100_000
        )

    assert compute_blocks(0, "id") is None
    assert compute_blocks(200_000, "NULL") is None
    assert compute_blocks(200_000, "IF(id % 2 = 0, id, NULL)") is None
    assert compute_blocks(100_001, "id")[1] == 2
    assert compute_blocks(200_000, "7")[1] == 1


@pytest.mark.parametrize(("length", "wide"), [(8000, False), (24_000, True)])
def test_long_lookback_task_size_stays_bounded_as_series_grows(
    spark, configure, length, wide
):
    ticks = spark.range(length).selectExpr(
        "id * 7 AS seq", "IF(id % 50 = 0, 'B', 'A') AS product_id", "sin(id) price"
    )
    expected = values(indicators.add_rsi(ticks, 32), "seq", "rsi14", order="seq")
    configure(
        {
            "spark.feedloom.blockRows": 1000,
            "spark.feedloom.taskRows": 1000,
            "spark.feedloom.widePartitions": 0 if wide else 99,
            "spark.sql.shuffle.partitions": 2,
        }
    )
    actual = values(
        indicators.add_rsi(ticks, 32), "seq", "rsi14", "spark_partition_id()"
    )
    assert sorted(row[:2] for row in actual) == expected
    assert max(Counter(row[2] for row in actual).values()) <= 1100


def test_scans_use_column_pruning_and_predicate_pushdown(spark, configure, data_dir):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    assert "ts:timestamp" not in get_executed_plan(
        samples.delta_features(spark, data_dir)
    )
    assert "GreaterThan(received_at" in get_executed_plan(
        frames.watchlist_recent_prices(spark, data_dir)
    )
    for lookup in (social.lookup_accounts, social.lookup_posts):
        assert "avatar" not in get_executed_plan(lookup(spark, data_dir))


def test_only_requested_posts_are_ranked(spark, data_dir):
    plan = get_executed_plan(social.lookup_posts(spark, data_dir))
    assert plan.rindex("Window") < plan.index("LeftSemi")


@pytest.mark.parametrize(
    "query",
    [
        frames.parse_any_ticker,
        frames.board_cards,
        frames.validate_frames,
        social.typed_posts,
    ],
)
def test_payload_is_parsed_once(spark, data_dir, query):
    assert get_executed_plan(query(spark, data_dir)).count("from_json(") == 1


def test_indicators_scan_and_shuffle_ticks_once_without_python_udfs(
    spark, configure, data_dir
):
    configure({"spark.feedloom.blockRows": 5000})
    signals = history.trading_signals(spark, data_dir)
    signals.collect()
    final_plan = get_executed_plan(signals).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
    assert "Python" not in final_plan
