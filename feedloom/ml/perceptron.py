"""Per-product online perceptron that predicts each sample, then updates its weights on an error.

Each update depends on the previous weights, so this is the only computation that cannot be
parallelized within a product. The surrounding work is parallel: samples are built in blocks, and a
task only streams sorted batches through a few multiplications per sample. Long histories are
trained sequentially by block, so no task sorts more than one block.
"""

import math
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.ml import kernels
from feedloom.ml.features import FEATURES, LAGS
from feedloom.plans import ranges, sizing
from feedloom.sources.locations import materialize

LEARNING_RATE = 0.01
WEIGHTS_SCHEMA = "product_id string, weights array<double>"


def train_online(
    samples: DataFrame, rate: float = LEARNING_RATE, start: DataFrame | None = None
) -> DataFrame:
    """Train on samples labelled 1 or -1, replacing their features with the pre-update ``prediction``.

    Some rows also carry a ``weights`` snapshot; :func:`final_weights` selects the latest. Weights are
    initialized to zero unless the product has a row in ``start``. That row is included in the output
    with a null prediction.

    Large inputs are materialized in the shared directory, as are the predictions for each block.
    """
    blocks = _split_into_blocks(samples)
    if len(blocks) == 1:
        return _train_block(blocks[0], rate, start)
    results = []
    for block in blocks:
        # ``_step`` identifies the latest weights even when ``seq`` has duplicates.
        trained = materialize(
            _train_block(block, rate, start).withColumn(
                "_step", F.monotonically_increasing_id()
            )
        )
        results.append(trained.where("prediction IS NOT NULL") if results else trained)
        snapshots = trained.where("weights IS NOT NULL")
        start = snapshots.groupBy("product_id").agg(
            F.max_by("weights", "_step").alias("weights")
        )
    return reduce(DataFrame.union, results).drop("_step")


def _split_into_blocks(samples: DataFrame) -> list[DataFrame]:
    """Split samples into consecutive ``seq`` ranges of about ``blockRows`` rows each."""
    block_rows = sizing.size(samples, "blockRows")
    if sizing.estimate_size_bytes(samples.select("seq")) <= block_rows:
        return [samples]
    materialized = materialize(samples)
    seq = F.col("seq")
    num_blocks = math.ceil(materialized.count() / block_rows)
    bounds = (
        ranges.compute_range_starts(materialized, "seq", num_blocks)[1:]
        if num_blocks > 1
        else []
    )
    if not bounds:
        return [materialized]
    inner_ranges = ((seq >= low) & (seq < high) for low, high in pairwise(bounds))
    return [
        materialized.where(cond)
        for cond in (seq.isNull() | (seq < bounds[0]), *inner_ranges, seq >= bounds[-1])
    ]


def _train_block(samples: DataFrame, rate: float, start: DataFrame | None) -> DataFrame:
    # Use an empty array instead of null: Arrow takes quadratic time to write a long run of null lists.
    df = samples.withColumn("weights", F.array().cast("array<double>"))
    if start is not None:
        df = df.unionByName(start, allowMissingColumns=True)
    passthrough_dtypes = df.drop(*FEATURES, "weights").dtypes
    schema = ", ".join(f"{name} {dtype}" for name, dtype in passthrough_dtypes)
    return (
        df.repartition("product_id")
        .sortWithinPartitions("product_id", F.asc_nulls_first("seq"))
        .mapInArrow(
            partial(kernels.learn_online, features=FEATURES, rate=rate),
            f"{schema}, prediction int, weights array<double>",
        )
    )


_LAST_WEIGHTS_EXPR = (
    "max_by(weights, struct(seq)) FILTER (WHERE weights IS NOT NULL) AS weights"
)


def final_weights(trained: DataFrame) -> DataFrame:
    """Return each product's final ``weights`` (bias last) from the output of :func:`train_online`."""
    return (
        trained.where("weights IS NOT NULL")
        .groupBy("product_id")
        .agg(F.expr(_LAST_WEIGHTS_EXPR))
    )


def forecast_report(samples: DataFrame, rate: float = LEARNING_RATE) -> DataFrame:
    """Report each product's sample count, error count, accuracy, final ``w1`` to ``w5`` and bias."""
    trained = train_online(
        samples.select("seq", "product_id", *FEATURES, "label"), rate
    )
    totals = trained.groupBy("product_id").agg(
        F.count("*").alias("samples"),
        F.count_if(F.col("prediction") != F.col("label")).alias("mistakes"),
        F.expr(_LAST_WEIGHTS_EXPR),
    )
    return totals.selectExpr(
        "product_id",
        "samples",
        "mistakes",
        "(samples - mistakes) / samples AS accuracy",
        *(f"weights[{i}] AS w{i + 1}" for i in range(LAGS)),
        f"weights[{LAGS}] AS bias",
    )
