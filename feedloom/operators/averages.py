"""Moving average price per product over sliding event-time windows."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.numbers import floor_to
from feedloom.functions.times import to_millis
from feedloom.plans import sizing

WINDOW_SUMS_SCHEMA = "product_id string, window_end bigint, total double, ticks bigint"
# Large enough that few partial sums span two time buckets.
_WINDOW_SIZES_PER_BUCKET = 32


@dataclass(frozen=True)
class SlidingWindows:
    """Half-open windows of length ``size`` that start at every multiple of ``slide`` since the epoch."""

    size: timedelta = timedelta(seconds=5)
    slide: timedelta = timedelta(seconds=1)

    def __post_init__(self):
        if to_millis(self.size) % to_millis(self.slide):
            raise ValueError("a window's size must be a multiple of its slide")

    @property
    def label(self) -> str:
        """The name used for the moving average column and its topics, such as ``ma5s``."""
        return f"ma{self.size.total_seconds():g}s".replace(".", "_")


DEFAULT_WINDOWS = SlidingWindows()


def moving_average(
    ticks: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return the mean price per product and non-empty window; ``window_end`` is in epoch milliseconds."""
    tasks = estimate_task_count(ticks)
    return means(
        merge_partial_sums(
            partial_window_sums(ticks, windows, tasks=tasks), windows, tasks
        ),
        windows,
    )


def estimate_task_count(ticks: DataFrame) -> int | None:
    """Estimate the number of tasks needed for the window aggregation.

    Return None without counting rows if the estimated size in bytes is at most ``taskRows``.
    """
    if sizing.estimate_size_bytes(ticks) <= sizing.size(ticks, "taskRows"):
        return None
    return sizing.tasks_for(ticks, ticks.count())


def partial_window_sums(
    ticks: DataFrame,
    windows: SlidingWindows,
    watermark: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Compute the partial ``total`` and ``ticks`` for each window range from ``first_end`` to ``last_end``.

    A tick is excluded from windows that end at or before its ``watermark``. Ticks that share the same
    windows are pre-aggregated before being exploded to one row per window.
    """
    size = to_millis(windows.size)
    slide = to_millis(windows.slide)
    start = floor_to(F.unix_millis("ts"), slide)
    open_after = (
        start if watermark is None else F.greatest(start, floor_to(watermark, slide))
    )
    # Salt with the input partition ID so that a burst within one slide does not skew a single task.
    salt = {"part": F.spark_partition_id()} if tasks else {}
    end_bounds = (open_after + slide).alias("first_end"), (start + size).alias(
        "last_end"
    )
    spans = ticks.select("product_id", *end_bounds, "price").withColumns(salt)
    keys = ("product_id", "first_end", "last_end", *salt)
    aggs = F.sum("price").alias("total"), F.count("*").alias("ticks")
    return (
        sizing.repartition_by_keys(spans, tasks, *keys)
        .groupBy(*keys)
        .agg(*aggs)
        .where("first_end <= last_end")
        .drop("part")
    )


def to_partial_sums(sums: DataFrame) -> DataFrame:
    """Convert ``WINDOW_SUMS_SCHEMA`` rows to single-window partial sums that can be merged with others."""
    return sums.selectExpr(
        "product_id",
        "window_end AS first_end",
        "window_end AS last_end",
        "total",
        "ticks",
    )


def merge_partial_sums(
    partials: DataFrame, windows: SlidingWindows, tasks: int | None = None
) -> DataFrame:
    """Merge partial sums into one ``WINDOW_SUMS_SCHEMA`` row per product and window.

    Each partial sum is shuffled to the one or two time buckets it overlaps, then exploded into its windows.
    """
    slide = to_millis(windows.slide)
    bucket_ms = to_millis(windows.size) * _WINDOW_SIZES_PER_BUCKET
    buckets = F.sequence(
        floor_to(F.col("first_end"), bucket_ms),
        floor_to(F.col("last_end"), bucket_ms),
        F.lit(bucket_ms),
    )
    bucketed = sizing.repartition_by_keys(
        partials.withColumn("stretch", F.explode(buckets)),
        tasks,
        "product_id",
        "stretch",
    )
    window_ends = f"sequence(greatest(first_end, stretch), least(last_end, stretch + {bucket_ms - slide}L), {slide}L)"
    return (
        bucketed.withColumn("window_end", F.explode(F.expr(window_ends)))
        .groupBy("product_id", "stretch", "window_end")
        .agg(F.sum("total").alias("total"), F.sum("ticks").alias("ticks"))
        .drop("stretch")
    )


def means(sums: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Return each window's mean price, rounded to six decimal places."""
    mean = F.round(F.col("total") / F.col("ticks"), 6)
    return sums.select("product_id", "window_end", mean.alias(windows.label))


def watermarked_moving_average(
    ticks: DataFrame, windows: SlidingWindows, watermark_delay: timedelta
) -> DataFrame:
    """Compute a streaming moving average with Spark's built-in windows, emitted as the watermark passes.

    The watermark advances once per micro-batch, so which late ticks are included depends on the
    batch boundaries.
    """
    window = F.window(
        "ts",
        f"{to_millis(windows.size)} milliseconds",
        f"{to_millis(windows.slide)} milliseconds",
    )
    sums = (
        ticks.withWatermark(
            "ts", f"{watermark_delay // timedelta(milliseconds=1)} milliseconds"
        )
        .groupBy("product_id", window)
        .agg(F.sum("price").alias("total"), F.count("*").alias("ticks"))
    )
    return means(sums.withColumn("window_end", F.unix_millis("window.end")), windows)
