"""Preprocessing for labelled samples: class weights, train/test split and feature scaling.

These steps scan their input twice, once for per-product statistics and once to transform each row,
so a materialized table is the cheapest input.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.ml.features import FEATURES
from feedloom.plans.joins import broadcast_or_salted_join
from feedloom.sources.locations import materialize

Z_SCORE_COLUMNS = tuple(name.replace("d", "z") for name in FEATURES)
LABEL_COUNT_EXPRS = ("count(*) AS samples", "sum(label) AS up_samples")
SEED = 42

_BUCKET_ROWS = 50_000


def label_balance(samples: DataFrame) -> DataFrame:
    """Return the ``samples`` count, ``share`` and balanced class ``weight`` per product and label."""
    counts = samples.groupBy("product_id", "label").agg(F.count("*").alias("samples"))
    count = F.col("samples")
    total = F.sum("samples").over(Window.partitionBy("product_id"))
    return counts.withColumns({"share": count / total, "weight": total / (2 * count)})


def label_counts(samples: DataFrame) -> DataFrame:
    """Return each product's total (``samples``) and positive (``up_samples``) sample counts."""
    return samples.groupBy("product_id").agg(*map(F.expr, LABEL_COUNT_EXPRS))


def stratified_split(
    samples: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for exactly ``test_quota`` rows of each product and label.

    Each product holds out ``test_fraction`` of its samples, rounded up and allocated between the labels
    by the largest remainder method. The product's :func:`label_counts` are also added to each row.

    Assignment depends only on a seeded hash of ``seq``, so it is deterministic across reruns and file
    layouts. Large classes are split into hash buckets that each supply an equal part of the quota.
    Buckets have an expected size of tens of thousands of rows and supply at most 90% of that, so each
    has enough rows to meet its quota.
    """
    if not 0 < test_fraction <= 0.9:
        raise ValueError("the test share must be above 0 and at most 0.9")
    ratio = Fraction(test_fraction).limit_denominator(10_000)
    test_count_expr = f"(samples * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    quotas = (
        label_counts(samples)
        .selectExpr("*", f"{test_count_expr} AS _tests")
        .selectExpr("*", "CAST(_tests AS decimal(18, 0)) * up_samples AS _due")
        .selectExpr(
            "*", "_due div samples + IF(_due % samples * 2 > samples, 1, 0) AS _ups"
        )
        .drop("_due")
    )
    class_size_expr = "IF(label = 1, up_samples, samples - up_samples)"
    bucketed = (
        broadcast_or_salted_join(samples, materialize(quotas), ["product_id"])
        .selectExpr(
            "*",
            "IF(label = 1, _ups, _tests - _ups) AS test_quota",
            f"({class_size_expr} - 1) div {_BUCKET_ROWS} + 1 AS _buckets",
            f"xxhash64({seed}L, seq) AS _draw",
        )
        .withColumn("_bucket", F.pmod("_draw", "_buckets"))
    )
    bucket_window = Window.partitionBy("product_id", "label", "_bucket").orderBy(
        "_draw", "seq"
    )
    is_test = F.row_number().over(bucket_window) <= F.expr(
        "(test_quota + _bucket) div _buckets"
    )
    return bucketed.withColumn("is_test", is_test).drop(
        "_tests", "_ups", "_buckets", "_draw", "_bucket"
    )


def fit_scaling(
    train_df: DataFrame, keys: Sequence[str] = ("product_id",), also: Sequence[str] = ()
) -> DataFrame:
    """Compute feature ``means`` and ``scales`` per key, plus any aggregate expressions in ``also``.

    The scale is the population standard deviation, or 1 for a constant feature. Constant features are
    detected by min = max, because merging partial aggregates leaves them a deviation of about 1e-16.
    """
    means = (
        f"IF(min({name}) = max({name}), min({name}), avg({name}))" for name in FEATURES
    )
    scales = (
        f"IF(min({name}) = max({name}) OR stddev_pop({name}) = 0, 1, stddev_pop({name}))"
        for name in FEATURES
    )
    return materialize(
        train_df.groupBy(*keys).agg(
            F.expr(f"array({', '.join(means)}) AS means"),
            F.expr(f"array({', '.join(scales)}) AS scales"),
            *map(F.expr, also),
        )
    )


def with_z_scores(df: DataFrame) -> DataFrame:
    """Add z-scores ``z1`` to ``z5``, computed from the feature, ``means`` and ``scales`` columns."""
    z_score_exprs = (
        f"({name} - means[{i}]) / scales[{i}] AS {Z_SCORE_COLUMNS[i]}"
        for i, name in enumerate(FEATURES)
    )
    return df.selectExpr("*", *z_score_exprs)


def standardize(
    df: DataFrame, scaling: DataFrame, keys: Sequence[str] = ("product_id",)
) -> DataFrame:
    """Add z-scores and any extra columns from the fitted ``scaling``. Rows with unmatched keys are dropped."""
    return with_z_scores(broadcast_or_salted_join(df, scaling, keys)).drop(
        "means", "scales"
    )
