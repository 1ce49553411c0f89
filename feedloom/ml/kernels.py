"""Numerical kernels that run in Python workers. This module imports nothing else from the library."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_NEWTON_STEPS = 100


class NewtonState(NamedTuple):
    """Damped Newton solver state: the best ``theta`` so far (intercept last) and the ``step`` to try next."""

    theta: np.ndarray
    step: np.ndarray
    objective: float
    done: bool


def advance(
    state: NewtonState,
    loss: float,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalty: float,
) -> NewtonState:
    """Run one damped Newton iteration, given the loss and its derivatives at ``theta + step``."""
    candidate = state.theta + state.step
    ridge = np.append(np.full(len(candidate) - 1, penalty), 0.0)
    objective = loss + ridge @ candidate**2 / 2
    if objective > state.objective * (1 + 1e-12):
        return state._replace(step=state.step / 2)
    objective_gradient = gradient + ridge * candidate
    step = -np.linalg.solve(hessian + np.diag(ridge), objective_gradient)
    expected_decrease = -(objective_gradient @ step) / 2
    if expected_decrease > 1e-10 * objective:
        return NewtonState(candidate, step, objective, False)
    # This close to the optimum the step is effectively exact, so apply it without re-evaluating the loss.
    return NewtonState(candidate + step, step, objective - expected_decrease, True)


def fit_balanced_logistic(
    features: np.ndarray, is_up: np.ndarray, penalty: float
) -> NewtonState:
    """Fit a logistic regression in memory with balanced class weights."""
    design = np.column_stack([features, np.ones(len(is_up))])
    weights = len(is_up) / (2 * np.where(is_up, is_up.sum(), (~is_up).sum()))
    zeros = np.zeros(design.shape[1])
    state = NewtonState(zeros, zeros, np.inf, is_up.all() or not is_up.any())
    for _ in range(MAX_NEWTON_STEPS):
        if state.done:
            return state
        margin = design @ (state.theta + state.step)
        probability = (1 + np.tanh(margin / 2)) / 2
        state = advance(
            state,
            weights @ np.logaddexp(0, np.where(is_up, -margin, margin)),
            design.T @ (weights * (probability - is_up)),
            (design.T * (weights * probability * (1 - probability))) @ design,
            penalty,
        )
    raise ArithmeticError("logistic regression did not converge")


def evaluate_batch(prices: np.ndarray, lags: int, max_samples: int, seed: int) -> dict:
    """Train on 80% of a batch's samples and compute the confusion matrix on the remaining 20%."""
    deltas = np.lib.stride_tricks.sliding_window_view(np.diff(prices), lags + 1)[
        :max_samples
    ]
    features = deltas[:, :-1]
    is_up = deltas[:, -1] > 0
    outcome = {"up_samples": int(is_up.sum())}
    minority_count = min(is_up.sum(), (~is_up).sum())
    if minority_count == 0:
        return {**outcome, "status": "skipped"}
    if minority_count == 1:
        return {
            **outcome,
            "status": "error",
            "error": "a label has one sample, too few to split",
        }
    test_mask = _holdout_mask(is_up, seed)
    try:
        with np.errstate(over="raise", invalid="raise", divide="raise"):
            train_features = features[~test_mask]
            scales = np.where(
                np.ptp(train_features, axis=0) > 0, train_features.std(axis=0), 1.0
            )
            scaled = (features - train_features.mean(axis=0)) / scales
            theta = fit_balanced_logistic(
                scaled[~test_mask], is_up[~test_mask], 1.0
            ).theta
    except (ArithmeticError, np.linalg.LinAlgError) as exc:
        return {**outcome, "status": "error", "error": str(exc)}
    predicted = scaled[test_mask] @ theta[:-1] + theta[-1] > 0
    confusion_counts = np.bincount(
        2 * is_up[test_mask] + predicted, minlength=4
    ).tolist()
    names = ("true_not_up", "false_up", "false_not_up", "true_up")
    return {
        **outcome,
        "status": "trained",
        **dict(zip(names, confusion_counts, strict=True)),
    }


def _holdout_mask(is_up: np.ndarray, seed: int) -> np.ndarray:
    test_size = -(-len(is_up) // 5)
    quotient, remainder = divmod(test_size * int(is_up.sum()), len(is_up))
    num_up = quotient + (2 * remainder > len(is_up))
    shuffled = np.random.RandomState(seed).permutation(len(is_up))
    test_indices = np.concatenate(
        [
            shuffled[is_up[shuffled]][:num_up],
            shuffled[~is_up[shuffled]][: test_size - num_up],
        ]
    )
    return np.isin(np.arange(len(is_up)), test_indices)


def learn_online(
    batches: Iterator[pa.RecordBatch], features: Sequence[str], rate: float
) -> Iterator[pa.RecordBatch]:
    """Train one five-feature online perceptron per product on rows sorted by product and arrival order.

    A product's first row may hold initial ``weights`` (bias last) instead of a sample. In the output,
    each sample has a ``prediction``, and a product's last row in each batch has the weights learned
    so far. Only one batch is in memory at a time.
    """
    current_product, weights = None, []
    for batch in batches:
        runs = pc.run_end_encode(batch["product_id"])
        columns = [batch[name].fill_null(0).to_numpy() for name in (*features, "label")]
        predictions, weight_snapshots = [], [None] * len(batch)
        for product_id, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            if product_id != current_product:
                current_product = product_id
                initial_weights = batch["weights"][len(predictions)].as_py()
                weights = initial_weights or [0.0] * (len(features) + 1)
                predictions += [None] if initial_weights else []
            values = (column[len(predictions) : end].tolist() for column in columns)
            weights = _train_perceptron(
                weights, zip(*values, strict=True), rate, predictions.append
            )
            weight_snapshots[end - 1] = weights
        yield (
            batch.drop_columns([*features, "weights"])
            .append_column("prediction", pa.array(predictions, pa.int32()))
            .append_column(
                "weights", pa.array(weight_snapshots, pa.list_(pa.float64()))
            )
        )


def _train_perceptron(
    weights: list[float],
    samples: Iterable[tuple],
    rate: float,
    emit: Callable[[int], None],
) -> list[float]:
    # The dot product is unrolled because this loop is the serial bottleneck, and because near zero the
    # floating-point summation order determines the sign.
    w1, w2, w3, w4, w5, bias = weights
    for d1, d2, d3, d4, d5, label in samples:
        predicted_up = w1 * d1 + w2 * d2 + w3 * d3 + w4 * d4 + w5 * d5 + bias >= 0
        emit(1 if predicted_up else -1)
        if predicted_up != (label > 0):
            update = rate * label
            w1 = w1 + update * d1
            w2 = w2 + update * d2
            w3 = w3 + update * d3
            w4 = w4 + update * d4
            w5 = w5 + update * d5
            bias = bias + update
    return [w1, w2, w3, w4, w5, bias]
