"""Exact Shapley values of a tree model's features against a single baseline row (Lundberg et al., 2020).

A coalition takes some features from the input row and the rest from the baseline. A leaf is reached by exactly those
coalitions that take one set of features from the row and another from the baseline, which gives each feature's
contribution a closed form. Each tree is therefore traversed once, branching only where the row and baseline diverge.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.models.ensemble import TreeModel
from roadpulse.models.kernels import LEAF, TupleTree, feature_columns
from roadpulse.session import register_module_by_value

register_module_by_value(__name__)


def shapley_values(model: TreeModel, baseline: Mapping[str, float | None]) -> Column:
    """Return an array of feature contributions that sum to the row's prediction minus the ``baseline`` prediction."""
    trees = model.plain_trees()
    label_span = model.label_span
    n_features = len(model.inputs)

    @F.arrow_udf("array<double>")
    def contributions(*features: pa.Array) -> pa.Array:
        columns, baselines = np.split(feature_columns(features), 2)
        shap_values = np.zeros(columns.shape)
        for tree in trees:
            _add_tree_contributions(tree, columns, baselines[:, 0], shap_values)
        return pa.ListArray.from_arrays(
            np.arange(0, shap_values.size + 1, n_features, np.int32),
            label_span * shap_values.T.ravel(),
        )

    baseline_inputs = (
        feature.prepared(F.lit(baseline[feature.name])) for feature in model.inputs
    )
    return contributions(*model.prepared_inputs(), *baseline_inputs)


def _add_tree_contributions(
    tree: TupleTree, columns: np.ndarray, baseline: np.ndarray, shap_values: np.ndarray
) -> None:
    """Add one tree's contributions to ``shap_values`` in place.

    Each stack entry holds a node, the rows that reach it, and the features taken from the row and from the baseline.
    """
    stack = [(0, np.arange(columns.shape[1]), (), ())]
    while stack:
        node, rows, row_features, baseline_features = stack.pop()
        feature, threshold, left, right, missing, value = tree[node]
        if feature == LEAF:
            n_combinations = comb(
                len(row_features) + len(baseline_features), len(row_features)
            )
            for feature_ids, signed_value in (
                (row_features, value),
                (baseline_features, -value),
            ):
                for feature_id in feature_ids:
                    shap_values[feature_id, rows] += signed_value / (
                        len(feature_ids) * n_combinations
                    )
            continue
        values = np.append(columns[feature, rows], baseline[feature])
        branches = np.where(
            np.isnan(values), missing, np.where(values < threshold, left, right)
        )
        baseline_branch = branches[-1]
        if feature in baseline_features:
            stack.append((baseline_branch, rows, row_features, baseline_features))
            continue
        for branch in {left, right, missing}:
            if not len(branch_rows := rows[branches[:-1] == branch]):
                continue
            if branch == baseline_branch or feature in row_features:
                stack.append((branch, branch_rows, row_features, baseline_features))
            else:
                stack.append(
                    (branch, branch_rows, (*row_features, feature), baseline_features)
                )
                stack.append(
                    (
                        baseline_branch,
                        branch_rows,
                        row_features,
                        (*baseline_features, feature),
                    )
                )
