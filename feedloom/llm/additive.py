"""Generalized additive model with pairwise interactions (GA2M; Lou et al. 2013).

The log odds are a sum of lookup tables, one per binned feature and one per selected feature pair.
The tables are trained by cyclic gradient boosting: each in turn is updated with a shallow tree fitted
to the current residuals. Each tree is built only from histograms over its own table's bins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for table and tree sizes, boosting cycles and the learning rate."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    depth: int = 2
    min_leaf_rows: int = 2
    cycles: int = 150
    pair_cycles: int = 50
    learning_rate: float = 0.03


@dataclass(frozen=True)
class TermTable:
    """Lookup table of per-bin log-odds contributions for a feature or feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    values: np.ndarray

    @classmethod
    def blank(
        cls, samples: np.ndarray, features: Sequence[int], bins: int
    ) -> TermTable:
        """Create a zero-initialized table with quantile bins computed from the samples."""
        edges = tuple(
            _quantile_edges(samples[:, feature], bins) for feature in features
        )
        return cls(
            tuple(features),
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.values.shape)

    def histograms(
        self, cells: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> np.ndarray:
        """Return the residual sum, Hessian sum and sample count for each cell."""
        sums = [
            np.bincount(cells, weights, self.values.size)
            for weights in (residuals, hessians, None)
        ]
        return np.reshape(sums, (3, *self.values.shape))


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    tables: tuple[TermTable, ...]

    def contributions(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds contributions, with one row per sample and one column per table."""
        return np.column_stack(
            [table.values.take(table.cells(samples)) for table in self.tables]
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _quantile_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges at midpoints between adjacent distinct values, so equal values always share a bin."""
    distinct, counts = np.unique(values, return_counts=True)
    bin_indices = (np.cumsum(counts) - counts / 2) * bins // max(len(values), 1)
    boundaries = np.flatnonzero(np.diff(bin_indices))
    return (distinct[boundaries] + distinct[boundaries + 1]) / 2


def _leaf_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def shallow_tree(histograms: np.ndarray, depth: int, min_leaf_rows: int) -> np.ndarray:
    """Fit a greedy tree up to the given depth and return its Newton step for each cell."""
    totals = histograms.reshape(3, -1).sum(axis=1)
    best_split = None
    for axis in range(1, histograms.ndim if depth else 1):
        left = (
            histograms.swapaxes(1, axis)
            .reshape(3, histograms.shape[axis], -1)
            .sum(axis=2)
            .cumsum(axis=1)
        )
        right = totals[:, None] - left
        scores = np.where(
            np.minimum(left[2], right[2]) >= min_leaf_rows,
            _leaf_score(left) + _leaf_score(right),
            -1,
        )
        if scores.max() > (best_split[0] if best_split else -1):
            best_split = scores.max(), axis, scores.argmax() + 1
    if best_split is None:
        return np.full(histograms.shape[1:], totals[0] / (totals[1] + _L2_PENALTY))
    _, axis, split_index = best_split
    children = np.split(histograms, [split_index], axis)
    return np.concatenate(
        [shallow_tree(child, depth - 1, min_leaf_rows) for child in children], axis - 1
    )


def _quadrant_gains(histograms: np.ndarray) -> np.ndarray:
    """Return the gain from splitting a feature pair's table into four quadrants after each cell."""
    upper_left = histograms.cumsum(axis=1).cumsum(axis=2)
    upper = upper_left[:, :, -1:]
    left = upper_left[:, -1:, :]
    total = upper_left[:, -1:, -1:]
    quadrants = (
        upper_left,
        upper - upper_left,
        left - upper_left,
        total - upper - left + upper_left,
    )
    return sum(map(_leaf_score, quadrants)) - _leaf_score(total)


def pair_tree(histograms: np.ndarray, depth: int, min_leaf_rows: int) -> np.ndarray:
    """Fit a tree whose root split maximizes quadrant gain, since a single split cannot detect an interaction."""
    split_index = _quadrant_gains(histograms).max(axis=1).argmax() + 1
    children = [
        child for child in np.split(histograms, [split_index], axis=1) if child.size
    ]
    return np.concatenate(
        [shallow_tree(child, depth - 1, min_leaf_rows) for child in children]
    )


def fit_additive(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)

    def compute_residual_stats() -> tuple[np.ndarray, np.ndarray]:
        probabilities = logistic(log_odds)
        return labels - probabilities, probabilities * (1 - probabilities)

    def boost(
        tables: Sequence[TermTable],
        fit_tree: Callable[[np.ndarray, int, int], np.ndarray],
        cycles: int,
    ) -> None:
        table_cells = [(table, table.cells(samples)) for table in tables]
        for table, cells in table_cells * cycles:
            tree = fit_tree(
                table.histograms(cells, *compute_residual_stats()),
                config.depth,
                config.min_leaf_rows,
            )
            table.values[...] += config.learning_rate * tree
            log_odds[...] += config.learning_rate * tree.take(cells)

    features = range(samples.shape[1])
    main_effects = [
        TermTable.blank(samples, [feature], config.bins) for feature in features
    ]
    boost(main_effects, shallow_tree, config.cycles)

    residual_stats = compute_residual_stats()
    pairs = [
        TermTable.blank(samples, pair, config.pair_bins)
        for pair in combinations(features, 2)
    ]
    pairs.sort(
        key=lambda table: -_quadrant_gains(
            table.histograms(table.cells(samples), *residual_stats)
        ).max()
    )
    boost(pairs[: config.pairs], pair_tree, config.pair_cycles)
    return AdditiveModel(intercept, (*main_effects, *pairs[: config.pairs]))
