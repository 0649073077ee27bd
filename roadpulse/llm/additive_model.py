"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup tables: one main effect per binned feature, plus interaction terms for a few feature
pairs over coarser bins. Cyclic boosting adds a shallow tree to each table in turn, with a learning rate low enough
that the order does not matter. Interactions are selected on the main-effect residuals, then boosted with the rest.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from heapq import nlargest
from itertools import combinations

import numpy as np

_L2 = 1.0


@dataclass(frozen=True)
class AdditiveSettings:
    """Hyperparameters. Boosting runs ``cycles`` rounds before interaction selection and the same number after.

    Single-feature trees have ``tree_depth`` levels. Interaction trees split once on each of their two features.
    """

    cycles: int = 50
    learning_rate: float = 0.05
    tree_depth: int = 2
    bins: int = 256
    pairs: int = 8
    pair_bins: int = 16


@dataclass(frozen=True)
class Term:
    """A log-odds lookup ``table`` with one axis per feature. A value's bin is the number of ``edges`` below it."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], all_edges: Sequence[np.ndarray]) -> Term:
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, x: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, x[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float = 0.0
    terms: tuple[Term, ...] = ()

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix ``x``."""
        contributions = (term.table.ravel()[term.cells(x)] for term in self.terms)
        return _sigmoid(sum(contributions, np.full(len(x), self.intercept)))

    def to_json(self) -> str:
        terms = [
            [
                term.features,
                [edges.tolist() for edges in term.edges],
                term.table.tolist(),
            ]
            for term in self.terms
        ]
        return json.dumps({"intercept": self.intercept, "terms": terms})

    @classmethod
    def from_json(cls, text: str) -> AdditiveModel:
        data = json.loads(text)
        terms = (
            Term(tuple(cols), tuple(map(np.array, edges)), np.array(table))
            for cols, edges, table in data["terms"]
        )
        return cls(data["intercept"], tuple(terms))


def fit_additive_model(
    x: np.ndarray, labels: np.ndarray, settings: AdditiveSettings = AdditiveSettings()
) -> AdditiveModel:
    """Fit on feature matrix ``x`` and 0/1 labels with logistic loss. Empty input gives a model that predicts 0.5."""
    if not len(labels):
        return AdditiveModel()
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    log_odds = np.full(len(labels), intercept)
    main_edges, pair_edges = (
        [_quantile_bin_edges(col, bins) for col in x.T]
        for bins in (settings.bins, settings.pair_bins)
    )

    main_effects = [Term.blank((feature,), main_edges) for feature in range(x.shape[1])]
    _boost(main_effects, x, labels, log_odds, settings)
    probs = _sigmoid(log_odds)

    def score_interaction(term: Term) -> float:
        return _quadrant_gains(_histogram(term, term.cells(x), labels, probs)).max()

    candidates = (
        Term.blank(pair, pair_edges) for pair in combinations(range(x.shape[1]), 2)
    )
    terms = (
        *main_effects,
        *nlargest(settings.pairs, candidates, key=score_interaction),
    )
    _boost(terms, x, labels, log_odds, settings)
    return AdditiveModel(intercept, terms)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _quantile_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each at the midpoint of two adjacent distinct values."""
    distinct = np.unique(column).astype(float)
    quantiles = np.quantile(column, np.arange(1, num_bins) / num_bins, method="lower")
    lower_idx = np.unique(
        np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
    )
    return (
        (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
        if len(distinct) > 1
        else np.empty(0)
    )


def _boost(
    terms: Sequence[Term],
    x: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    settings: AdditiveSettings,
) -> None:
    """Run cyclic boosting, updating the term tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(x) for term in terms]
    for _ in range(settings.cycles):
        for term, cells in zip(terms, cells_by_term):
            sums = _histogram(term, cells, labels, _sigmoid(log_odds))
            tree = (
                _fit_interaction_tree(sums)
                if len(term.features) == 2
                else _fit_single_feature_tree(sums, settings.tree_depth)
            )
            update = settings.learning_rate * tree
            term.table[...] += update
            log_odds += update.ravel()[cells]


def _histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Return the residual and Hessian sums per cell, stacked along the first axis."""
    sums = [
        np.bincount(cells, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _newton_gain(sums: np.ndarray) -> np.ndarray:
    """Return twice the loss reduction of a Newton step, given residual and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + _L2)


def _leaf_values(sums: np.ndarray) -> np.ndarray:
    return np.full(sums.shape[1:], sums[0].sum() / (sums[1].sum() + _L2))


def _fit_single_feature_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree to one feature's histogram and return the leaf value for each bin."""
    if not depth or sums.shape[1] == 1:
        return _leaf_values(sums)
    left_sums = sums.cumsum(axis=1)
    split_idx = (_newton_gain(left_sums) + _newton_gain(left_sums[:, -1:] - left_sums))[
        :-1
    ].argmax() + 1
    return np.concatenate(
        [
            _fit_single_feature_tree(child, depth - 1)
            for child in np.split(sums, [split_idx], 1)
        ]
    )


def _quadrant_gains(sums: np.ndarray) -> np.ndarray:
    """Return the gain from splitting a feature pair's histogram into four quadrants after each cell."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return sum(
        map(
            _newton_gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )


def _fit_interaction_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best four-quadrant tree. Splits are chosen jointly, as neither has gain alone in a pure interaction."""
    row, column = np.unravel_index(_quadrant_gains(sums).argmax(), sums.shape[1:])
    halves = np.split(sums, [row + 1], 1)
    return np.block(
        [
            [_leaf_values(quadrant) for quadrant in np.split(half, [column + 1], 2)]
            for half in halves
        ]
    )
