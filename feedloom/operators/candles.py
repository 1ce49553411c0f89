"""OHLC (open, high, low, close) candles per product and time interval."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.numbers import floor_to
from feedloom.functions.times import to_millis
from feedloom.plans import sizing

ONE_MINUTE = timedelta(minutes=1)
OHLC_COLUMNS = ("open", "high", "low", "close")

_TICK_TYPE = "struct<ts timestamp, seq bigint, price double>"
PARTIAL_CANDLE_SCHEMA = f"product_id string, bar_start_ms bigint, first {_TICK_TYPE}, high double, low double, last {_TICK_TYPE}"

_MERGE_EXPRS = (
    "min(first) AS first",
    "max(high) AS high",
    "min(low) AS low",
    "max(last) AS last",
)
_BARS_PER_RUN = 4096


def build_candles(
    ticks: DataFrame,
    interval: timedelta = ONE_MINUTE,
    keys: Sequence[str] = ("product_id",),
    logs: Sequence[str] = (),
) -> DataFrame:
    """Build one candle, with its ``tick_count``, per key and non-empty epoch-aligned interval.

    Open and close are determined by event time, with ``seq`` as the tiebreaker. If the ticks come from
    several consecutive logs, the ``logs`` columns define the order of those logs.
    """
    return finalize_candles(build_partial_candles(ticks, interval, keys, logs))


def build_partial_candles(
    ticks: DataFrame,
    interval: timedelta = ONE_MINUTE,
    keys: Sequence[str] = ("product_id",),
    logs: Sequence[str] = (),
) -> DataFrame:
    """Build partial candles that retain their ``first`` and ``last`` tick so they can be merged.

    Comparing (ts, seq) pairs would make Spark sort all ticks. Within one bucket of ``seq`` values the
    pair packs into a single integer, which allows a hash aggregate; only the per-bucket results are sorted.
    """
    interval_micros = to_millis(interval) * 1000
    seq_bits = 63 - interval_micros.bit_length()
    sort_key = f"shiftleft(pmod(unix_micros(ts), {interval_micros}L), {seq_bits}) + pmod(seq, {1 << seq_bits}L)"
    bar_start = floor_to(F.unix_millis("ts"), to_millis(interval)).alias("bar_start_ms")

    def build_tick_expr(agg_func: str) -> str:
        fields = (
            f"{agg_func}({name}, place) AS {name}"
            for name in ("ts", *logs, "seq", "price")
        )
        return f"struct({', '.join(fields)})"

    bucket_candles = (
        ticks.withColumn("place", F.expr(sort_key))
        .groupBy(*keys, bar_start, *logs, F.shiftright("seq", seq_bits))
        .agg(
            F.expr(build_tick_expr("min_by")).alias("first"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.expr(build_tick_expr("max_by")).alias("last"),
            F.count("*").alias("tick_count"),
        )
    )
    merge_exprs = (*_MERGE_EXPRS, "sum(tick_count) AS tick_count")
    return bucket_candles.groupBy(*keys, "bar_start_ms").agg(*map(F.expr, merge_exprs))


def merge_candles(partials: DataFrame) -> DataFrame:
    """Merge partial candles for the same bar. The merge is idempotent, so duplicates have no effect."""
    return partials.groupBy("product_id", "bar_start_ms").agg(
        *map(F.expr, _MERGE_EXPRS)
    )


def finalize_candles(partials: DataFrame) -> DataFrame:
    """Replace each partial candle's first and last tick with its ``open`` and ``close`` prices."""
    prices = partials.withColumns(
        {"first": F.col("first.price"), "last": F.col("last.price")}
    )
    return prices.withColumnsRenamed({"first": "open", "last": "close"})


def fill_gaps(
    bars: DataFrame,
    interval: timedelta = ONE_MINUTE,
    keys: Sequence[str] = ("product_id",),
) -> DataFrame:
    """Add a null bar for each missing interval between a key's first and last bar, without forward-filling.

    The window processes one row per bar regardless of tick volume, so hot keys cause no skew.
    """
    step = to_millis(interval)
    next_start = F.lead("bar_start_ms").over(
        Window.partitionBy(*keys).orderBy("bar_start_ms")
    )
    df = bars.withColumn("gap_end", F.coalesce(next_start - step, "bar_start_ms"))
    # Chunk and repartition long gaps so that an outlier timestamp cannot create an oversized array or task.
    chunk_ms = step * _BARS_PER_RUN
    chunk_starts = f"explode(sequence(bar_start_ms, gap_end, {chunk_ms}L))"
    bar_starts = (
        f"explode(sequence(run, least(run + {chunk_ms - step}L, gap_end), {step}L))"
    )
    df = df.withColumn("run", F.expr(chunk_starts)).repartition(
        sizing.get_shuffle_partitions(bars), *keys, "run"
    )
    df = df.withColumn("start", F.expr(bar_starts))
    price_exprs = (
        f"IF(start = bar_start_ms, {name}, NULL) AS {name}" for name in OHLC_COLUMNS
    )
    return df.selectExpr(*keys, "start AS bar_start_ms", *price_exprs)


def realized_volatility(
    ticks: DataFrame,
    interval: timedelta = ONE_MINUTE,
    period: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Compute the square root of the sum of squared close-to-close log returns per product and period.

    Only positive prices are used. A return spans any empty bars and belongs to the period of its later
    close. Ticks are aggregated to bars before the shuffle, so high-volume products do not skew the window.
    """
    prev_close = F.lag("close").over(
        Window.partitionBy("product_id").orderBy("bar_start_ms")
    )
    closes = (
        build_candles(ticks.where("price > 0"), interval)
        .withColumn("previous", prev_close)
        .dropna(subset=["previous"])
    )
    # The log of the ratio is more precise, provided the ratio neither overflows nor underflows.
    log_diff = F.log("close") - F.log("previous")
    log_return = F.when(
        F.abs(log_diff) < 1, F.log(F.col("close") / F.col("previous"))
    ).otherwise(log_diff)
    period_start = floor_to(F.col("bar_start_ms"), to_millis(period)).alias(
        "period_start_ms"
    )
    return closes.groupBy("product_id", period_start).agg(
        F.count("*").alias("return_count"),
        F.sqrt(F.sum(log_return**2)).alias("volatility"),
    )
