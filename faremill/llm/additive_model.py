"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). Features are binned, and the log-odds are a sum of lookup tables: one per feature and one
per selected feature pair. Boosting cycles through the tables, updating each with a shallow tree
that is fitted on only that table's features and scaled by the learning rate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from faremill.llm.labelled import sigmoid

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingSettings:
    """Training hyperparameters."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 100
    pair_cycles: int = 40
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus a sum of terms."""

    intercept: float
    terms: tuple[Term, ...]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        contributions = (term.table.ravel()[term.cells(rows)] for term in self.terms)
        return sigmoid(sum(contributions, np.full(len(rows), self.intercept)))


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Unless both classes are present, return an intercept-only model that predicts the smoothed
    positive rate (0.5 for empty input).
    """
    num_positives = labels.sum()
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, ())
    state = _TrainingState(
        rows, labels, np.full(len(labels), intercept), settings.learning_rate
    )
    features = range(rows.shape[1])

    fine_edges = [_bin_edges(values, settings.bins) for values in rows.T]
    main_effects = [_init_term((feature,), fine_edges) for feature in features]
    state.boost(main_effects, settings.cycles, _fit_interval_tree)

    coarse_edges = [_bin_edges(values, settings.pair_bins) for values in rows.T]
    candidates = [_init_term(pair, coarse_edges) for pair in combinations(features, 2)]
    interactions = sorted(candidates, key=state.interaction_strength, reverse=True)[
        : settings.pairs
    ]
    state.boost(interactions, settings.pair_cycles, _fit_quadrant_tree)
    return AdditiveModel(intercept, (*main_effects, *interactions))


@dataclass
class _TrainingState:
    """The training data and its current predicted log-odds."""

    rows: np.ndarray
    labels: np.ndarray
    log_odds: np.ndarray
    learning_rate: float

    def boost(self, terms: list[Term], cycles: int, fit_tree: Callable) -> None:
        term_cells = [(term, term.cells(self.rows)) for term in terms]
        for term, cells in term_cells * cycles:
            step = self.learning_rate * fit_tree(self._histogram(term, cells))
            term.table[...] += step
            self.log_odds += step.ravel()[cells]

    def interaction_strength(self, term: Term) -> float:
        histogram = self._histogram(term, term.cells(self.rows))
        return _gain(_quadrant_sums(histogram)).sum(axis=0).max()

    def _histogram(self, term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the log-loss negative gradient (index 0) and Hessian (index 1) per cell."""
        probabilities = sigmoid(self.log_odds)
        derivatives = self.labels - probabilities, probabilities * (1 - probabilities)
        sums = [
            np.bincount(cells, derivative, term.table.size)
            for derivative in derivatives
        ]
        return np.reshape(sums, (2, *term.table.shape))


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between quantiles, so they fall in gaps between clusters of values."""
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, num_bins), method="nearest")
    )
    return (quantiles[:-1] + quantiles[1:]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(feature_edges) + 1 for feature_edges in term_edges]),
    )


def _newton_step(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _newton_step(sums)


def _fit_interval_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    total = histogram.sum(axis=1, keepdims=True)
    left_sums = np.cumsum(histogram, axis=1)[:, :-1]
    gains = _gain(left_sums) + _gain(total - left_sums) - _gain(total)
    if depth == 0 or not (gains > 0).any():
        return np.repeat(_newton_step(total), histogram.shape[1])
    children = np.hsplit(histogram, [gains.argmax() + 1])
    return np.concatenate([_fit_interval_tree(child, depth - 1) for child in children])


def _quadrant_sums(histogram: np.ndarray) -> np.ndarray:
    """Return the four quadrant sums, along axis 1, for a split after each cell of a 2D table."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=1,
    )


def _fit_quadrant_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits each of two features once and return each cell's leaf value."""
    quadrants = _quadrant_sums(histogram)
    gains = _gain(quadrants).sum(axis=0)
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    row_indices, col_indices = np.indices(gains.shape)
    return _newton_step(quadrants[:, :, split_row, split_col])[
        2 * (row_indices > split_row) + (col_indices > split_col)
    ]
