"""Histogram-based split finding. No row data is read here, so memory use depends only on depth and bin count."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

import numpy as np

from roadpulse.models.ensemble import LEAF, Node, tree_to_tuples
from roadpulse.models.kernels import TreeRequest
from roadpulse.models.settings import BoostingSettings

MIN_GAIN = 1e-6
# Gains within this tolerance, relative to their split scores, are ties, so floating-point summation order
# cannot affect which split is chosen. Ties are broken by lowest feature index, then lowest threshold.
TIE_TOLERANCE = 1e-11


def soft_threshold(residual_sum, settings: BoostingSettings):
    """Apply L1 soft thresholding to the residual sum."""
    return (
        residual_sum - np.clip(residual_sum, -settings.l1, settings.l1)
        if settings.l1
        else residual_sum
    )


def leaf_value(sums: complex, settings: BoostingSettings) -> float:
    """Compute a leaf's output from its residual sum (real part) and row count (imaginary part)."""
    if not sums.imag:
        return 0.0
    return float(
        settings.learning_rate
        * soft_threshold(sums.real, settings)
        / (sums.imag + settings.l2)
    )


def squared_error_reduction(
    leaf_sums: Iterable[complex], settings: BoostingSettings
) -> float:
    """Return how much a tree with these leaves reduces the sum of squared errors on its training rows."""
    leaves = ((leaf_value(sums, settings), sums) for sums in leaf_sums)
    return float(
        sum(value * (2 * sums.real - value * sums.imag) for value, sums in leaves)
    )


def _node_scores(sums: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    """Score each candidate node. Empty nodes score negative infinity, which excludes their splits."""
    scores = np.full(sums.shape, -np.inf)
    return np.divide(
        soft_threshold(sums.real, settings) ** 2,
        sums.imag + settings.l2,
        out=scores,
        where=sums.imag > 0,
    )


class GrowingTree:
    """A tree grown level by level from histograms of its frontier leaves. Thresholds are bin codes.

    Uses histogram subtraction: only the smaller child is aggregated, and its sibling is the parent minus that child.
    """

    def __init__(
        self, number: int, cuts: Sequence[np.ndarray], settings: BoostingSettings
    ):
        self.settings = settings
        self.nodes = [Node()]
        self.leaf_sums = {0: 0j}
        self._levels = 0
        self._summed = [0]
        self._siblings = []
        self._parent_cells = []

        rng = np.random.default_rng([settings.seed, number])
        self._multiplier = int(rng.integers(2**32)) | 1
        n_features = max(1, int(settings.feature_share * len(cuts)))
        self._features = sorted(
            rng.choice(len(cuts), n_features, replace=False).tolist()
        )
        # Each feature has one histogram cell for missing values, followed by one per bin.
        self._starts = [
            0,
            *accumulate(len(cuts[feature]) + 2 for feature in self._features),
        ]

    @property
    def is_grown(self) -> bool:
        return self._levels == self.settings.max_depth or not self._summed

    @property
    def histogram_size(self) -> int:
        return len(self._summed) * self._starts[-1]

    def histogram_request(self) -> TreeRequest:
        """Build the request that tasks use to compute this tree's histogram."""
        return {
            "tree": tree_to_tuples(self.nodes),
            "leaves": self._summed,
            "widths": dict(zip(self._features, np.diff(self._starts).tolist())),
            "multiplier": self._multiplier,
            "last_draw": int(self.settings.row_share * (2**32 - 1)),
        }

    def grow(self, histogram: np.ndarray) -> None:
        """Split each frontier leaf whose best gain exceeds ``MIN_GAIN``."""
        cells = histogram.reshape(len(self._summed), -1)
        if self._siblings:
            sibling_cells = np.array(self._parent_cells) - cells
            cells = np.vstack(
                [cells, np.where(sibling_cells.imag > 0, sibling_cells, 0)]
            )
        totals = cells[:, : self._starts[1]].sum(axis=1)
        left_sums, splits = self._candidates(cells)
        scores = _node_scores(left_sums, self.settings) + _node_scores(
            totals[:, None] - left_sums, self.settings
        )
        best = np.argmax(
            scores >= scores.max(axis=1, keepdims=True) * (1 - TIE_TOLERANCE), axis=1
        )

        leaves = self._summed + self._siblings
        parent_scores = _node_scores(totals, self.settings)
        self._summed, self._siblings, self._parent_cells = [], [], []
        for leaf, row in sorted(zip(leaves, range(len(leaves)))):
            gain = (
                float(scores[row, best[row]] - parent_scores[row])
                if totals[row].imag
                else 0.0
            )
            self.leaf_sums[leaf] = totals[row]
            if gain > MIN_GAIN:
                self._split(
                    leaf,
                    *splits[:, best[row]].tolist(),
                    gain,
                    left_sums[row, best[row]],
                )
                self._parent_cells.append(cells[row])
        for leaf, sums in self.leaf_sums.items():
            self.nodes[leaf] = Node(value=leaf_value(sums, self.settings))
        self._levels += 1
        if self.is_grown:
            self._parent_cells = []

    def _split(
        self,
        leaf: int,
        feature: int,
        code: int,
        missing_goes_right: int,
        gain: float,
        sums: complex,
    ) -> None:
        left, right = len(self.nodes), len(self.nodes) + 1
        self.nodes[leaf] = Node(
            feature, code, left, right, left + missing_goes_right, gain=gain
        )
        self.nodes += [Node(), Node()]
        self.leaf_sums |= {left: sums, right: self.leaf_sums.pop(leaf) - sums}
        smaller, larger = sorted(
            (left, right), key=lambda child: self.leaf_sums[child].imag
        )
        self._summed.append(smaller)
        self._siblings.append(larger)

    def _candidates(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate split's left-child sums per leaf, and its feature, bin code and direction for nulls."""
        left_sums, splits = [], []
        for feature, start, end in zip(self._features, self._starts, self._starts[1:]):
            missing_directions = [(start, False)] + (
                [(start + 1, True)] if cells[:, start].imag.any() else []
            )
            for first_cell, missing_goes_right in missing_directions:
                left_sums.append(np.cumsum(cells[:, first_cell : end - 1], axis=1))
                splits.append(
                    np.broadcast_arrays(
                        feature,
                        np.arange(first_cell + 1, end) - start,
                        missing_goes_right,
                    )
                )
        return np.hstack(left_sums), np.hstack(splits)


def with_value_thresholds(
    tree: Sequence[Node], cuts: Sequence[np.ndarray]
) -> tuple[Node, ...]:
    """Return the tree with each bin-code threshold replaced by that bin's lower edge."""

    def lower_edge(node: Node) -> float:
        return (
            float(cuts[node.feature][node.threshold - 2])
            if node.threshold > 1
            else -np.inf
        )

    return tuple(
        node if node.feature == LEAF else node._replace(threshold=lower_edge(node))
        for node in tree
    )
