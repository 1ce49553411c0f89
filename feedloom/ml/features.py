"""Build samples from priced ticks. Features ``d1`` to ``d5`` are the latest price deltas, oldest first."""

from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from feedloom.functions.numbers import ratio_or_zero
from feedloom.functions.times import whole_second_ms
from feedloom.operators.ticks import number_ticks
from feedloom.plans.ordered import get_lag_column_names, with_history, with_lags

LAGS = 5
FEATURES = tuple(f"d{i}" for i in range(1, LAGS + 1))
# Returns above this threshold (0.05 percent) get a positive perceptron label.
RETURN_THRESHOLD = 0.0005


def add_delta_features(ticks: DataFrame, lags: int = LAGS) -> DataFrame:
    """Add price delta features to every tick that has at least ``lags`` preceding ticks."""
    lagged_df = with_history(ticks, lags, partial(with_lags, name="price", count=lags))
    return lagged_df.selectExpr(
        *ticks.columns, *_delta_expressions(get_lag_column_names("price", lags))
    )


def next_move_samples(ticks: DataFrame, lags: int = LAGS) -> DataFrame:
    """Return ticks with features, ``next_price`` and a ``label`` of 1 if the next price is higher, else 0.

    Each sample is built on the following tick's row, so only a backward-looking window is needed.
    """
    passthrough_cols = [
        name for name in ticks.columns if name not in ("product_id", "price")
    ]

    def add_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
        lagged_cols = {
            f"_{name}1": F.lag(name).over(window) for name in passthrough_cols
        }
        return with_lags(df, window, "price", lags + 1).withColumns(lagged_cols)

    return with_history(ticks, lags + 1, add_lags).selectExpr(
        "product_id",
        *(f"_{name}1 AS {name}" for name in [*passthrough_cols, "price"]),
        *_delta_expressions(get_lag_column_names("price", lags + 1)[:-1]),
        "price AS next_price",
        "IF(price > _price1, 1, 0) AS label",
    )


def training_sample(
    ticks: DataFrame, max_ticks: int | None = 1200, max_samples: int | None = 1000
) -> DataFrame:
    """Return the first samples from each product's first ticks, with ``sample_no``. None disables a limit."""
    caps = [max_ticks, None if max_samples is None else max_samples + LAGS + 1]
    limit = min((cap for cap in caps if cap is not None), default=None)
    samples = next_move_samples(number_ticks(ticks, limit=limit))
    return samples.withColumn("sample_no", F.col("tick_no") - LAGS).drop("tick_no")


def current_move_samples(
    ticks: DataFrame, threshold: float = RETURN_THRESHOLD
) -> DataFrame:
    """Build perceptron samples from each trailing six-tick window, sorted by timestamp in whole seconds.

    ``price`` and ``ts_ms`` come from the last tick in that order. ``label`` is 1 if that tick's return
    exceeds the threshold, else -1. The same move is also the last feature, which causes label leakage;
    use :func:`next_return_samples` to measure real predictive performance.
    """
    add_lags = partial(with_lags, name="tick", count=LAGS)
    tick = F.struct(whole_second_ms(F.col("ts")).alias("ts_ms"), "seq", "price").alias(
        "tick"
    )
    lagged_df = with_history(ticks.select("seq", "product_id", tick), LAGS, add_lags)
    sorted_ticks = F.sort_array(F.array(*get_lag_column_names("tick", LAGS)))
    prices = [f"recent[{i}].price" for i in range(LAGS + 1)]
    return (
        lagged_df.withColumn("recent", sorted_ticks)
        .withColumn(
            "label", _return_label(F.expr(prices[-2]), F.expr(prices[-1]), threshold)
        )
        .selectExpr(
            "seq",
            "product_id",
            f"{prices[-1]} AS price",
            f"recent[{LAGS}].ts_ms AS ts_ms",
            *_delta_expressions(prices),
            "label",
        )
    )


def next_return_samples(
    ticks: DataFrame, threshold: float = RETURN_THRESHOLD
) -> DataFrame:
    """Build samples whose ``label`` is 1 if the next tick's return exceeds the threshold, else -1."""
    label = _return_label(F.col("price"), F.col("next_price"), threshold)
    return next_move_samples(ticks).withColumn("label", label)


def _return_label(start_price: Column, end_price: Column, threshold: float) -> Column:
    return F.when(
        ratio_or_zero(end_price - start_price, start_price) > threshold, 1
    ).otherwise(-1)


def _delta_expressions(prices: list[str]) -> list[str]:
    return [f"{b} - {a} AS d{i}" for i, (a, b) in enumerate(pairwise(prices), start=1)]
