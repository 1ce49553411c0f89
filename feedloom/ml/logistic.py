"""Class-balanced logistic regression: one model for all samples, per key, or per batch of ticks.

Every model minimises the summed logistic loss, with sample weights n / (2 * class count), plus an
L2 penalty of half the sum of squared coefficients divided by ``c``. The intercept is not regularised.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.ml import kernels, metrics
from feedloom.ml.features import LAGS
from feedloom.ml.preparation import (
    LABEL_COUNT_EXPRS,
    SEED,
    Z_SCORE_COLUMNS,
    fit_scaling,
    standardize,
)
from feedloom.plans import sizing
from feedloom.plans.joins import broadcast_or_salted_join
from feedloom.sources.locations import materialize

BATCH_TICKS = 1055
BATCH_SAMPLES = 1000

_TERMS = (*Z_SCORE_COLUMNS, "1")
_BATCH_OUTCOME_COLUMNS = ("up_samples", "status", "error", *metrics.CONFUSION_COLUMNS)


def fit_pooled(samples: DataFrame, c: float = 1.0) -> DataFrame:
    """Fit one MLlib model across all products, with features z-scored per product.

    Returns one row with sample counts, ``coefficients``, ``intercept`` and ``objective``, or an empty
    DataFrame if either class is missing.
    """
    schema = (
        "samples bigint, up_samples bigint,"
        " coefficients array<double>, intercept double, objective double"
    )
    scaling = fit_scaling(samples, also=LABEL_COUNT_EXPRS)
    count, num_up = scaling.agg(F.sum("samples"), F.sum("up_samples")).first()
    if not count or num_up in (0, count):
        return samples.sparkSession.createDataFrame([], schema)
    weight = F.when(F.col("label") == 1, count / (2 * num_up)).otherwise(
        count / (2 * (count - num_up))
    )
    train_df = standardize(samples, scaling).select(
        array_to_vector(F.array(*Z_SCORE_COLUMNS)).alias("features"),
        "label",
        weight.alias("weight"),
    )
    # MLlib minimises the mean loss, and the weights sum to the number of samples.
    model = LogisticRegression(
        weightCol="weight",
        regParam=1 / (c * count),
        standardization=False,
        tol=1e-10,
        maxIter=500,
    ).fit(train_df)
    objective = model.summary.objectiveHistory[-1] * count
    values = (
        count,
        num_up,
        model.coefficients.toArray().tolist(),
        model.intercept,
        objective,
    )
    row = F.struct(*map(F.lit, values)).cast(f"struct<{schema}>")
    return samples.sparkSession.range(0, 1, numPartitions=1).select(
        F.inline(F.array(row))
    )


def fit_per_key(
    samples: DataFrame, keys: Sequence[str] = ("product_id",), c: float = 1.0
) -> DataFrame:
    """Fit scaling parameters and a model for every key that has both classes, in parallel.

    Each key's samples are hash-partitioned into shards of bounded size, and each shard is fitted in
    memory. A single shard gives the final model. With more, their mean coefficients warm-start a Newton
    solver whose loss and derivatives Spark aggregates over all samples, so even the largest key is
    spread across tasks and needs few passes.
    """
    scaling = fit_scaling(samples, keys, also=LABEL_COUNT_EXPRS).where(
        "up_samples NOT IN (0, samples)"
    )
    train_df = standardize(samples, scaling, keys).selectExpr(
        *keys,
        "seq",
        "label",
        *Z_SCORE_COLUMNS,
        "samples / (2 * IF(label = 1, up_samples, samples - up_samples)) AS weight",
        f"(samples - 1) div {sizing.size(samples, 'shardRows')} + 1 AS shards",
    )
    states_df = _fit_shards(train_df, keys, 1 / c)
    converged_dfs = []
    for _ in range(kernels.MAX_NEWTON_STEPS):
        states_df = materialize(states_df)
        converged_dfs.append(states_df.where("done"))
        if states_df.where("NOT done").isEmpty():
            break
        states_df = _newton_pass(train_df, states_df.where("NOT done"), keys, 1 / c)
    else:
        raise ArithmeticError("logistic regression did not converge")
    models_df = reduce(DataFrame.unionByName, converged_dfs).selectExpr(
        *keys,
        f"slice(theta, 1, {LAGS}) AS coefficients",
        f"theta[{LAGS}] AS intercept",
        "objective",
    )
    return scaling.join(models_df, list(keys))


def _fit_shards(train_df: DataFrame, keys: Sequence[str], penalty: float) -> DataFrame:
    @F.pandas_udf("array<double>")
    def fit(num_shards: pd.Series, label: pd.Series, *z_scores: pd.Series) -> list:
        features = np.column_stack(z_scores)
        is_up = label.to_numpy() == 1
        state = kernels.fit_balanced_logistic(
            features, is_up, penalty / num_shards.iloc[0]
        )
        return [*state.theta, state.objective]

    shard = F.pmod(F.xxhash64("seq"), "shards").alias("shard")
    shard_models_df = train_df.groupBy(*keys, shard).agg(
        fit("shards", "label", *Z_SCORE_COLUMNS).alias("fit")
    )
    term_indices = range(len(_TERMS))
    return shard_models_df.groupBy(*keys).agg(
        F.array(*(F.avg(F.col("fit")[i]) for i in term_indices)).alias("theta"),
        F.lit([0.0 for _ in term_indices]).alias("step"),
        F.expr(
            f"IF(count(*) = 1, max(fit[{len(term_indices)}]), double('Infinity')) AS objective"
        ),
        F.expr("count(*) = 1 AS done"),
    )


def _newton_pass(
    train_df: DataFrame, states_df: DataFrame, keys: Sequence[str], penalty: float
) -> DataFrame:
    num_terms = len(_TERMS)

    @F.pandas_udf(
        "theta array<double>, step array<double>, objective double, done boolean"
    )
    def advance(states: pd.DataFrame) -> pd.DataFrame:
        next_states = []
        for theta, step, objective, loss, gradient, hessian_upper in states.itertuples(
            index=False
        ):
            hessian = np.zeros((num_terms, num_terms))
            hessian[np.triu_indices(num_terms)] = hessian.T[
                np.triu_indices(num_terms)
            ] = hessian_upper
            state = kernels.NewtonState(
                np.array(theta), np.array(step), objective, False
            )
            next_states.append(
                kernels.advance(state, loss, np.array(gradient), hessian, penalty)
            )
        return pd.DataFrame(next_states, columns=kernels.NewtonState._fields)

    margin = " + ".join(
        f"(theta[{i}] + step[{i}]) * {term}" for i, term in enumerate(_TERMS)
    )
    loss = "greatest(margin, 0) - label * margin + log1p(exp(-abs(margin)))"
    gradient = (f"sum(slope * {term})" for term in _TERMS)
    hessian_upper = (
        f"sum(bend * {a} * {b})" for a, b in combinations_with_replacement(_TERMS, 2)
    )
    aggregates_df = (
        broadcast_or_salted_join(train_df, states_df, keys)
        .selectExpr("*", f"{margin} AS margin")
        .selectExpr("*", "1 / (1 + exp(-margin)) AS p")
        .selectExpr(
            "*", "weight * (p - label) AS slope", "weight * p * (1 - p) AS bend"
        )
        .groupBy(*keys)
        .agg(
            F.expr(f"sum(weight * ({loss})) AS loss"),
            F.expr(f"array({', '.join(gradient)}) AS gradient"),
            F.expr(f"array({', '.join(hessian_upper)}) AS triangle"),
        )
    )
    next_state = advance(
        F.struct("theta", "step", "objective", "loss", "gradient", "triangle")
    )
    return (
        states_df.join(aggregates_df, list(keys))
        .withColumn("moved", next_state)
        .select(*keys, "moved.*")
    )


def evaluate_batches(batches: DataFrame, max_samples: int = BATCH_SAMPLES) -> DataFrame:
    """Train and test an independent model on each row's ``prices``; see ``ticks.build_hopping_windows``.

    ``status`` is ``trained``, ``skipped`` if all samples have the same label, or ``error`` with the
    message in the ``error`` column. Only trained batches have hold-out counts and an accuracy.
    """
    columns = list(_BATCH_OUTCOME_COLUMNS)
    lags = LAGS
    seed = SEED
    schema_ddl = ", ".join(
        f"{n} {'string' if n in ('status', 'error') else 'bigint'}" for n in columns
    )

    @F.pandas_udf(schema_ddl)
    def evaluate(prices: pd.Series) -> pd.DataFrame:
        outcomes = [
            kernels.evaluate_batch(batch, lags, max_samples, seed) for batch in prices
        ]
        return pd.DataFrame(
            [map(row.get, columns) for row in outcomes], columns=columns, dtype=object
        )

    outcomes = batches.withColumn("outcome", evaluate("prices"))
    return outcomes.selectExpr(
        "product_id", "window_no AS batch_no", "seq", "outcome.*"
    ).selectExpr(
        "*", "true_up + false_not_up AS test_up", f"{metrics.ACCURACY_EXPR} AS accuracy"
    )


def batch_reports(outcomes: DataFrame) -> DataFrame:
    """Return a classification report for every trained batch from :func:`evaluate_batches`."""
    trained_df = outcomes.where("status = 'trained'")
    return metrics.classification_report(trained_df, ["product_id", "batch_no", "seq"])
