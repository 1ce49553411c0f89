"""Filter, number and window each product's ticks."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.numbers import is_finite
from feedloom.functions.times import EPOCH
from feedloom.plans import ordered
from feedloom.plans.selection import get_top_rows


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null product and a finite price."""
    return ticks.where(F.col("product_id").isNotNull() & is_finite(F.col("price")))


def filter_timestamped_ticks(ticks: DataFrame) -> DataFrame:
    """Keep priced ticks with a non-null timestamp."""
    return filter_priced_ticks(ticks).where("ts IS NOT NULL")


def filter_by_products(ticks: DataFrame, products: Iterable[str]) -> DataFrame:
    """Keep ticks whose product exactly matches one of ``products``."""
    return ticks.where(F.col("product_id").isin(list(products)))


def filter_by_product(ticks: DataFrame, product: str | None) -> DataFrame:
    """Keep the ticks for one product, or all ticks if ``product`` is None."""
    return ticks if product is None else filter_by_products(ticks, [product])


def get_max_timestamp(rows: DataFrame, column: str) -> datetime:
    """Return the maximum of a timestamp column, for use as the current time in historical data."""
    micros = rows.agg(F.unix_micros(F.max(column))).first()[0]
    return EPOCH + timedelta(microseconds=micros or 0)


def filter_by_lookback(
    rows: DataFrame,
    duration: timedelta,
    as_of: datetime,
    column: str = "ts",
    inclusive: bool = True,
) -> DataFrame:
    """Keep rows from ``as_of - duration`` onwards. The filter is pushed down to the scan."""
    timestamp = F.col(column)
    cutoff = F.lit(as_of - duration)
    return rows.where(timestamp >= cutoff if inclusive else timestamp > cutoff)


def build_price_line(
    ticks: DataFrame, duration: timedelta, as_of: datetime
) -> DataFrame:
    """Return raw line chart points, with ``point_no`` numbering them per product in time order."""
    recent = filter_by_lookback(ticks, duration, as_of)
    return ordered.number_sorted(recent, "point_no", ["product_id"], ["ts", "seq"])


def get_latest_ticks(ticks: DataFrame, count: int) -> DataFrame:
    """Return each product's latest ``count`` ticks by arrival order, with ``age`` 1 for the newest."""
    return get_top_rows(ticks, "age", ["product_id"], [F.desc("seq")], count)


def list_products(ticks: DataFrame) -> DataFrame:
    """Return the distinct products, with ``sort_no`` numbering them in code point order."""
    products = ticks.select("product_id").distinct()
    return ordered.number_sorted(products, "sort_no", [], ["product_id"])


def merge_segments(ticks: DataFrame) -> DataFrame:
    """Drop ``segment`` from a topic's ticks, renumbering ``seq`` if it does not increase across segments."""
    seq_ranges = ticks.groupBy("segment").agg(
        F.min("seq").alias("low"), F.max("seq").alias("high")
    )
    if (
        seq_ranges.withColumn("before", F.lag("high").over(Window.orderBy("segment")))
        .where("low <= before")
        .isEmpty()
    ):
        return ticks.drop("segment")
    numbered = ordered.number_sorted(ticks, "place", [], ["segment", "seq"])
    return numbered.withColumn("seq", F.col("place")).drop("segment", "place")


def with_max_event_time(ticks: DataFrame) -> DataFrame:
    """Add ``clock``: the running maximum event time across all products, in arrival order."""
    return ordered.with_running_max(ticks, "clock", F.col("ts"))


def find_late_ticks(
    ticks: DataFrame, tolerance: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Return ticks more than ``tolerance`` behind the running maximum event time, with lateness in ``behind_us``."""
    lateness_us = F.unix_micros("clock") - F.unix_micros("ts")
    rows = with_max_event_time(ticks).withColumn("behind_us", lateness_us).drop("clock")
    return rows.where(F.col("behind_us") > tolerance // timedelta(microseconds=1))


def number_ticks(ticks: DataFrame, **options) -> DataFrame:
    """Add ``tick_no``, each tick's row number within its product; see ``ordered.number_rows``."""
    block = ordered.plan_blocks(ticks, "seq")
    return ordered.number_rows(
        ticks, "tick_no", ["product_id"], ["seq"], block, **options
    )


def assign_count_batches(ticks: DataFrame, size: int) -> DataFrame:
    """Split each series into batches of ``size`` ticks, dropping the last batch if it is incomplete."""
    numbered = number_ticks(ticks, total="series_length")
    return (
        numbered.where(f"tick_no <= series_length div {size} * {size}")
        .withColumn("batch_no", F.expr(f"(tick_no - 1) div {size}"))
        .withColumn(
            "batch_pos", F.expr(f"CAST(tick_no - 1 - batch_no * {size} AS int)")
        )
        .drop("tick_no", "series_length")
    )


def build_sliding_windows(ticks: DataFrame, size: int) -> DataFrame:
    """Add ``prices``, the last ``size`` prices ordered oldest first, to each tick with a full window."""

    def add_prices(rows, window):
        frame = window.rowsBetween(1 - size, Window.currentRow)
        return rows.withColumn("prices", F.collect_list("price").over(frame))

    return ordered.with_history(ticks, size - 1, add_prices)


def build_hopping_windows(
    numbered_ticks: DataFrame, size: int, slide: int
) -> DataFrame:
    """Build complete windows of ``size`` numbered ticks, starting every ``slide`` ticks.

    Each row has the product, a zero-based ``window_no``, the ``seq`` of its last tick and its ``prices``.
    """
    if size < 1 or slide < 1:
        raise ValueError("window size and slide must be positive")
    first_window = f"greatest(tick_no - {size} + {slide - 1}, 0) div {slide}"
    last_window = f"(tick_no - 1) div {slide}"
    windowed_ticks = numbered_ticks.where(
        f"{first_window} <= {last_window}"
    ).withColumn(
        "window_no", F.expr(f"explode(sequence({first_window}, {last_window}))")
    )
    windows = windowed_ticks.groupBy("product_id", "window_no").agg(
        F.max_by("seq", "tick_no").alias("seq"),
        F.sort_array(F.collect_list(F.struct("tick_no", "price")))["price"].alias(
            "prices"
        ),
        F.count("*").alias("length"),
    )
    return windows.where(F.col("length") == size).drop("length")
