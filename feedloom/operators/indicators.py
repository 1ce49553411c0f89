"""Technical indicators computed per product over priced ticks, in arrival order."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from feedloom.functions.columns import let
from feedloom.functions.json_text import parse_json_object
from feedloom.functions.numbers import ratio_or_zero, read_number
from feedloom.plans.ordered import get_lag_column_names, with_history, with_lags
from feedloom.schemas import texts

RSI_PERIOD = 100
MOMENTUM_LAG = 4
ANOMALY_WINDOW = 100
ANOMALY_THRESHOLD = 3.5

_MAX_LAGS = 32
# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745
_SCORE_TOLERANCE = 1e-9


def add_rsi(ticks: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Add the simple-average relative strength index (RSI) to each tick with ``period`` preceding ticks.

    ``rsi14`` uses only the price changes between the preceding ticks, excluding the current price. Its
    name is fixed for downstream consumers, regardless of the period. ``rsi_with_last`` also includes
    the current tick's price change.
    """
    if period < 2:
        raise ValueError("the period must be at least 2")

    def build_rsi_expr(gains: str, losses: str) -> str:
        return (
            f"IF({losses} = 0, 100, round(100 - 100 / (1 + ({gains}) / ({losses})), 4))"
        )

    last_gain, last_loss = _move_sum_expressions(get_lag_column_names("price", 1))
    return with_history(
        ticks, period, partial(_add_prior_move_sums, moves=period - 1)
    ).selectExpr(
        *ticks.columns,
        build_rsi_expr("rises", "falls") + " AS rsi14",
        build_rsi_expr(f"rises + {last_gain}", f"falls + {last_loss}")
        + " AS rsi_with_last",
    )


def _add_prior_move_sums(rows: DataFrame, window: WindowSpec, moves: int) -> DataFrame:
    """Add ``rises`` and ``falls``, summed over the ``moves`` price changes ending at the previous tick.

    Spark recomputes a sliding frame for every row. Summing short chunks and then combining them takes
    about the square root of that work, and avoids the precision loss of subtracting running totals.
    """
    chunk_size = math.isqrt(moves)
    num_chunks, remainder = divmod(moves, chunk_size)
    # The most recent chunk also includes the remainder.
    lag_cols = get_lag_column_names("price", chunk_size + remainder + 1)[:-1]
    (chunk_gains, chunk_losses), (gains, losses) = _move_sum_expressions(
        lag_cols[remainder:]
    ), _move_sum_expressions(lag_cols)
    rows = with_lags(rows, window, "price", len(lag_cols)).selectExpr(
        *rows.columns,
        lag_cols[-1],
        f"{chunk_gains} AS _run_rises",
        f"{chunk_losses} AS _run_falls",
        f"{gains} AS rises",
        f"{losses} AS falls",
    )

    def sum_chunks(name: str) -> Column:
        prior_sums = (
            F.lag(f"_run_{name}", remainder + chunk_size * i).over(window)
            for i in range(1, num_chunks)
        )
        return sum(prior_sums, F.col(name))

    return rows.withColumns(
        {"rises": sum_chunks("rises"), "falls": sum_chunks("falls")}
    )


def _move_sum_expressions(price_cols: Sequence[str]) -> tuple[str, str]:
    """Return SQL expressions for the total gains and losses across price columns ordered oldest first."""
    gains = " + ".join(f"greatest({b} - {a}, 0)" for a, b in pairwise(price_cols))
    losses = " + ".join(f"greatest({a} - {b}, 0)" for a, b in pairwise(price_cols))
    return gains, losses


def read_rsi_messages(messages: DataFrame) -> DataFrame:
    """Parse the product and ``rsi14`` from published messages, dropping those that lack either."""
    value = parse_json_object(F.col("payload"), texts("product_id", "rsi14")).alias(
        "value"
    )
    parsed = messages.select(F.col("msg_id").alias("seq"), value)
    rsi = read_number(F.col("value.rsi14")).alias("rsi14")
    return parsed.select("seq", "value.product_id", rsi).dropna()


def rsi_zone(rsi: Column, overbought: float = 70, oversold: float = 30) -> Column:
    """Classify an RSI value as ``overbought``, ``oversold`` or ``neutral``. Thresholds are inclusive."""
    zone = F.when(rsi >= overbought, "overbought").when(rsi <= oversold, "oversold")
    return zone.otherwise("neutral")


@dataclass(frozen=True)
class SignalRule:
    """Buy a call when the price touches the lower Bollinger band with positive momentum, and
    a put when it touches the upper band with negative momentum."""

    length: int = 20
    deviations: float = 2.0
    momentum_lag: int = MOMENTUM_LAG
    confidence: float = 0.7
    # Relative tolerance for band comparisons, so floating-point summation order cannot change a signal.
    tolerance: float = 1e-9

    @property
    def depth(self) -> int:
        """The number of preceding ticks a signal depends on."""
        return max(self.length - 1, self.momentum_lag)

    def add_bands(self, rows: DataFrame, window: WindowSpec) -> DataFrame:
        """Add ``sma`` and the upper and lower bands, using the population standard deviation."""
        add_moments = (
            _moments_from_lags if self.length <= _MAX_LAGS else _moments_from_frame
        )
        width = f"{self.deviations!r}D * sqrt(_variance)"
        bands = (f"sma + {width} AS upper_band", f"sma - {width} AS lower_band")
        return add_moments(rows, window, self.length).selectExpr(
            *rows.columns, "sma", *bands
        )

    def add_signal(self, rows: DataFrame, window: WindowSpec) -> DataFrame:
        """Add the bands, ``momentum`` and ``signal_type``, which is null where there is no signal."""
        signal_expr = f"""CASE
            WHEN momentum > 0 AND price <= lower_band + abs(lower_band) * {self.tolerance!r}D
                THEN 'CALL_BUY'
            WHEN momentum < 0 AND price >= upper_band - abs(upper_band) * {self.tolerance!r}D
                THEN 'PUT_BUY'
        END"""
        rows = self.add_bands(
            _add_momentum_over_window(rows, window, self.momentum_lag), window
        )
        return rows.withColumn("signal_type", F.expr(signal_expr))


DEFAULT_SIGNAL_RULE = SignalRule()


def _moments_from_lags(rows: DataFrame, window: WindowSpec, length: int) -> DataFrame:
    """Add ``sma`` and ``_variance`` from lag columns, which is faster than a sliding frame for short windows.

    Prices are centered on the latest price to preserve precision, so the mean of a constant series is exact.
    """
    offsets = [
        f"({lag_col} - price)" for lag_col in get_lag_column_names("price", length - 1)
    ]
    mean_offset = f"({' + '.join(offsets)}) / {length} AS _offset"
    mean_square = f"({' + '.join(f'{offset} * {offset}' for offset in offsets)}) / {length} AS _square"
    rows = with_lags(rows, window, "price", length - 1).selectExpr(
        "*", mean_offset, mean_square
    )
    return rows.selectExpr(
        "*", "price + _offset AS sma", "_square - _offset * _offset AS _variance"
    )


def _moments_from_frame(rows: DataFrame, window: WindowSpec, length: int) -> DataFrame:
    frame = window.rowsBetween(1 - length, 0)
    rows = rows.withColumns(
        {"sma": F.avg("price").over(frame), "_variance": F.var_pop("price").over(frame)}
    )
    return rows.withColumn("sma", F.expr("IF(_variance = 0, price, sma)"))


def add_bollinger_bands(
    ticks: DataFrame, length: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Add ``sma``, ``upper_band`` and ``lower_band`` over the last ``length`` prices."""
    return with_history(ticks, length - 1, SignalRule(length, deviations).add_bands)


def add_momentum(ticks: DataFrame, lag: int = MOMENTUM_LAG) -> DataFrame:
    """Add ``momentum``: the price change over ``lag`` ticks, or 0 if there is not enough history."""
    return with_history(
        ticks, lag, partial(_add_momentum_over_window, lag=lag), keep_warmup=True
    )


def _add_momentum_over_window(
    rows: DataFrame, window: WindowSpec, lag: int
) -> DataFrame:
    change = F.col("price") - F.lag("price", lag).over(window)
    return rows.withColumn("momentum", F.coalesce(change, F.lit(0.0)))


def trading_signals(
    ticks: DataFrame, rule: SignalRule = DEFAULT_SIGNAL_RULE
) -> DataFrame:
    """Return the ticks that trigger the rule, with their indicator values. No cooldown is applied."""
    # Filter with explode: predicate pushdown would duplicate the band expressions at every reference.
    non_null_signal = F.explode(
        F.when(F.isnotnull("signal_type"), F.array("signal_type"))
    )
    signals = with_history(ticks, rule.depth, rule.add_signal).withColumn(
        "signal_type", non_null_signal
    )
    return signals.withColumn("confidence", F.lit(rule.confidence))


def signal_outcomes(
    ticks: DataFrame, rule: SignalRule = DEFAULT_SIGNAL_RULE
) -> DataFrame:
    """Compute the hit rate per product and signal type: how often the next price moved as predicted."""

    def add_previous_signal(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rule.add_signal(rows, window).withColumns(
            {
                "signal_type": F.lag("signal_type").over(window),
                "move": F.col("price") - F.lag("price").over(window),
            }
        )

    outcomes = with_history(ticks, rule.depth + 1, add_previous_signal)
    is_hit = F.expr("IF(signal_type = 'CALL_BUY', move > 0, move < 0)")
    return (
        outcomes.where("signal_type IS NOT NULL")
        .groupBy("product_id", "signal_type")
        .agg(F.count("*").alias("signals"), F.count_if(is_hit).alias("hits"))
        .withColumn("hit_rate", F.col("hits") / F.col("signals"))
    )


def add_tick_returns(ticks: DataFrame) -> DataFrame:
    """Add ``tick_return``: the relative change from the previous price, or 0 if that price is 0."""

    def add_return(rows: DataFrame, window: WindowSpec) -> DataFrame:
        previous = F.col("_previous")
        rows = rows.withColumn("_previous", F.lag("price").over(window))
        return rows.withColumn(
            "tick_return", ratio_or_zero(F.col("price") - previous, previous)
        )

    return with_history(ticks, 1, add_return).drop("_previous")


def return_quantiles(
    ticks: DataFrame,
    percentiles: Sequence[int] = (1, 10, 50, 90, 99),
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate each product's return percentiles with a mergeable sketch (relative rank error 1/accuracy)."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = (
        add_tick_returns(ticks)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("return_count"),
            F.percentile_approx("tick_return", probabilities, accuracy).alias(
                "estimate"
            ),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
    )
    pairs = F.inline(F.arrays_zip("percentile", "estimate"))
    return estimates.select("product_id", "return_count", pairs)


def detect_anomalies(
    ticks: DataFrame, window: int = ANOMALY_WINDOW, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return outlier ticks, based on the modified z-score against the preceding ``window`` prices.

    ``median_price`` and ``deviation`` (the median absolute deviation) are robust to earlier spikes.
    When the deviation is 0, ``score`` is null and any price other than the median is an anomaly.
    """
    if window < 1:
        raise ValueError("the window must hold at least one price")

    def array_median(values: Column) -> Column:
        return let(
            F.sort_array(values),
            lambda ordered: (ordered[(window - 1) // 2] + ordered[window // 2]) / 2,
        )

    def add_recent_prices(rows: DataFrame, window_spec: WindowSpec) -> DataFrame:
        return rows.withColumn(
            "recent", F.collect_list("price").over(window_spec.rowsBetween(-window, -1))
        )

    def build_median_stats(median_price: Column) -> Column:
        deviation = array_median(
            F.transform("recent", lambda price: F.abs(price - median_price))
        )
        return F.struct(
            median_price.alias("median_price"), deviation.alias("deviation")
        )

    # Use a generator so the optimizer does not duplicate the two sorts in the filter below.
    median_stats = F.inline(
        F.transform(F.array(array_median(F.col("recent"))), build_median_stats)
    )
    residual = F.col("price") - F.col("median_price")
    rows = with_history(ticks, window, add_recent_prices).select(
        *ticks.columns, median_stats
    )
    rows = rows.withColumn("score", F.try_divide(_NORMAL_MAD * residual, "deviation"))
    return rows.where(
        F.coalesce(F.abs("score") - threshold > _SCORE_TOLERANCE, residual != 0)
    )
