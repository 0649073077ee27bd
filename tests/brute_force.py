"""Brute-force reference implementations used to verify distributed tree fitting and prediction."""

from __future__ import annotations

import math

import numpy as np

from roadpulse.models.ensemble import LEAF
from roadpulse.models.settings import BoostingSettings


def soft_threshold_sum(residuals: np.ndarray, settings: BoostingSettings) -> float:
    total = math.fsum(residuals)
    return math.copysign(max(abs(total) - settings.l1, 0), total)


def leaf_weight(residuals: np.ndarray, settings: BoostingSettings) -> float:
    return (
        settings.learning_rate
        * soft_threshold_sum(residuals, settings)
        / (len(residuals) + settings.l2)
    )


def greedy_leaves(
    x: np.ndarray,
    residuals: np.ndarray,
    rows: np.ndarray,
    depth: int,
    settings: BoostingSettings,
):
    """Return the row indices in each leaf of a tree grown by evaluating every "feature <= value" split."""

    def score(indices: np.ndarray) -> float:
        return soft_threshold_sum(residuals[indices], settings) ** 2 / (
            len(indices) + settings.l2
        )

    best_gain, best_split, parent_score = 1e-6, None, score(rows)
    for column in x[rows].T if depth else ():
        for value in np.unique(column)[:-1]:
            split = rows[column <= value], rows[column > value]
            if (gain := sum(map(score, split)) - parent_score) > best_gain:
                best_gain, best_split = gain, split
    if best_split is None:
        return [rows]
    return [
        leaf
        for child_rows in best_split
        for leaf in greedy_leaves(x, residuals, child_rows, depth - 1, settings)
    ]


def greedy_curve(
    x: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> tuple[list[int], list[float]]:
    """Return the leaf count and RMSE at baseline and after each round of exact greedy boosting."""
    residuals = labels - labels.mean()
    leaf_counts, rmse_history = [0], [residuals.std()]
    for _ in range(settings.trees):
        leaves = greedy_leaves(
            x, residuals, np.arange(len(x)), settings.max_depth, settings
        )
        for leaf in leaves:
            residuals[leaf] -= leaf_weight(residuals[leaf], settings)
        leaf_counts.append(len(leaves))
        rmse_history.append(math.sqrt(np.mean(residuals**2)))
    return leaf_counts, rmse_history


def find_leaf(tree, row) -> int:
    """Traverse the tree for one row of feature values and return the leaf's node ID."""
    node_id = 0
    while (node := tree[node_id]).feature != LEAF:
        value = row[node.feature]
        node_id = (
            node.missing
            if math.isnan(value)
            else node.left if value < node.threshold else node.right
        )
    return node_id
