"""Partition and task sizing. Settings can be overridden per session and never affect results."""

import math

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    # Target rows per block of a series, across all keys.
    "spark.feedloom.blockRows": 1 << 22,
    # Maximum row count for broadcasting a per-key lookup table.
    "spark.feedloom.broadcastRows": 100_000,
    # Samples that one task holds in memory while fitting a model.
    "spark.feedloom.shardRows": 100_000,
    # Number of hash partitions for a keyed table, fixed when the table is created.
    "spark.feedloom.storeBuckets": 8,
    # Average number of narrow rows, such as ticks, per sort or aggregation task.
    "spark.feedloom.taskRows": 1 << 19,
    # Shuffle partition count above which partial results are merged in two stages instead of one.
    "spark.feedloom.widePartitions": 256,
}

_PAYLOAD_BYTES_PER_TASK = 100 << 10
_MIN_SPLIT_BYTES = 4 << 20


def get_setting(spark: SparkSession, name: str) -> int:
    key = f"spark.feedloom.{name}"
    return int(spark.conf.get(key, str(DEFAULTS[key])))


def size(df: DataFrame, name: str) -> int:
    return get_setting(df.sparkSession, name)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def has_many_partitions(df: DataFrame) -> bool:
    """Return whether there are enough shuffle partitions to make a single-task merge a bottleneck."""
    return get_shuffle_partitions(df) > size(df, "widePartitions")


def tasks_for(df: DataFrame, count: int) -> int | None:
    """Return the number of tasks for ``count`` narrow rows, or None if one task is enough."""
    num_tasks = math.ceil(count / size(df, "taskRows"))
    return (
        max(num_tasks, df.sparkSession.sparkContext.defaultParallelism)
        if num_tasks > 1
        else None
    )


def repartition_by_keys(df: DataFrame, num_tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if ``num_tasks`` is set.

    Use this where the session's fixed partition count would make task size grow with the input.
    """
    return df.repartition(num_tasks, *keys) if num_tasks else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Triggers a count and assumes narrow rows."""
    return df.count() <= size(df, "broadcastRows")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_target_parallelism(messages: DataFrame) -> int | None:
    """Return the target task count for parsing, or None if the scan has an estimated half of it or more.

    Compressed JSON is small on disk but slow to parse, so Spark assigns too few tasks to small inputs.
    Inputs that already use half the cores are never shuffled just to increase parallelism.
    """
    size_bytes = estimate_size_bytes(messages)
    target_tasks = min(
        size_bytes // _PAYLOAD_BYTES_PER_TASK,
        messages.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        target_tasks
        if 2 * math.ceil(size_bytes / _MIN_SPLIT_BYTES) < target_tasks
        else None
    )


def repartition_if_needed(messages: DataFrame, position: str) -> DataFrame:
    """Repartition a table or micro-batch by ``position`` if its parallelism is too low."""
    num_tasks = get_target_parallelism(messages)
    return messages.repartition(num_tasks, position) if num_tasks else messages
