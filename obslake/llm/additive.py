"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup tables, one per binned feature and one per selected feature pair. The tables are
trained by cyclic gradient boosting: each in turn gets a small update from a shallow tree restricted to its features.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

Term = tuple[int, ...]

# L2 regularization added to a leaf's Hessian. Keeps the updates of small or pure leaves finite.
_L2_PENALTY = 1.0
_TREE_DEPTH = 2


class AdditiveModel(NamedTuple):
    """A fitted model: bin edges per feature, an intercept, and a lookup table per term with one axis per feature."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin indexes for a feature matrix, with shape ``(n_features, n_samples)``."""
        return np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[list(term)])]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    max_bins: int = 32,
    pairs: int = 6,
    num_rounds: int = 100,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Boost the main effects for ``num_rounds``, then the top ``pairs`` interactions that best explain the residuals.

    ``labels`` are 0 or 1. With an empty training set, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(
        [_compute_bin_edges(values, max_bins) for values in features.T], intercept, {}
    )
    binned = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def get_shape(term: Term) -> list[int]:
        return [len(model.edges[feature]) + 1 for feature in term]

    def get_cell_indexes(term: Term) -> np.ndarray:
        return np.ravel_multi_index(binned[list(term)], get_shape(term))

    def boost(terms: list[Term]) -> None:
        term_cells = {term: get_cell_indexes(term) for term in terms}
        for term in terms * num_rounds:
            step = learning_rate * _fit_tree(
                _build_gradient_histogram(
                    term_cells[term], get_shape(term), labels, log_odds
                )
            )
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step.ravel()[term_cells[term]]

    def score_interaction(pair: Term) -> float:
        return _quadrant_gains(
            _build_gradient_histogram(
                get_cell_indexes(pair), get_shape(pair), labels, log_odds
            )
        ).max()

    nonconstant_features = [
        feature for feature, edges in enumerate(model.edges) if len(edges)
    ]
    boost([(feature,) for feature in nonconstant_features])
    boost(
        sorted(
            combinations(nonconstant_features, 2), key=score_interaction, reverse=True
        )[:pairs]
    )
    return model


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute approximate quantile bin edges, each at the midpoint of two adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    if len(distinct) < 2:
        return distinct[:0]
    lower_idx = np.searchsorted(
        np.cumsum(counts), np.arange(1, max_bins) * len(values) / max_bins
    )
    lower_idx = np.unique(np.minimum(lower_idx, len(distinct) - 2))
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _build_gradient_histogram(
    cells: np.ndarray, shape: list[int], labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the negative gradient and the Hessian of the log loss per cell, stacked along the last axis."""
    probabilities = _sigmoid(log_odds)
    derivatives = (labels - probabilities, probabilities * (1 - probabilities))
    return np.stack(
        [
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in derivatives
        ],
        axis=-1,
    )


def _fit_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a shallow tree on one or two features and return its Newton step as a lookup table."""
    if histogram.ndim == 2:
        leaves = _split_intervals(histogram, 0, len(histogram), _TREE_DEPTH)
    else:
        row, column = np.add(
            np.unravel_index(_quadrant_gains(histogram).argmax(), histogram.shape[:2]),
            1,
        )
        leaves = [
            (rows, columns)
            for rows in np.s_[:row, row:]
            for columns in np.s_[:column, column:]
        ]
    step = np.zeros(histogram.shape[:-1])
    for leaf in leaves:
        neg_gradient, hessian = histogram[leaf].reshape(-1, 2).sum(axis=0)
        step[leaf] = neg_gradient / (hessian + _L2_PENALTY)
    return step


def _split_intervals(
    histogram: np.ndarray, start: int, stop: int, depth: int
) -> list[slice]:
    if depth == 0 or stop - start < 2:
        return [slice(start, stop)]
    prefix_sums = np.cumsum(histogram[start:stop], axis=0)
    split = (
        start
        + 1
        + int(
            (
                _gain(prefix_sums[:-1]) + _gain(prefix_sums[-1] - prefix_sums[:-1])
            ).argmax()
        )
    )
    return _split_intervals(histogram, start, split, depth - 1) + _split_intervals(
        histogram, split, stop, depth - 1
    )


def _quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute, for each cell, the gain of splitting both features immediately after that cell."""
    top_left = histogram.cumsum(axis=0).cumsum(axis=1)
    top = top_left[:, -1:]
    left = top_left[-1:, :]
    total = top_left[-1, -1]
    return (
        _gain(top_left)
        + _gain(top - top_left)
        + _gain(left - top_left)
        + _gain(total - top - left + top_left)
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + _L2_PENALTY)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
