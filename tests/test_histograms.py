from __future__ import annotations

import numpy as np
import pytest

from roadpulse.models import kernels
from roadpulse.models.ensemble import Node, tree_to_tuples

BIN_COUNTS = {0: 256, 1: 3, 2: 25, 3: 100, 4: 6}


@pytest.mark.parametrize(("max_cells", "n_bundles"), [(0, 5), (800, 3), (65_535, 2)])
@pytest.mark.parametrize("leaves", [[1], [4, 3]])
def test_bundled_histograms_match_per_feature_histograms(max_cells, n_bundles, leaves):
    rng, n = np.random.default_rng(0), 500
    bin_ids = np.array(
        [rng.integers(0, n_bins, n) for n_bins in BIN_COUNTS.values()], np.uint8
    )
    block = {
        "codes": bin_ids,
        "residuals": rng.normal(size=n),
        "weights": rng.integers(1, 256, n, np.uint8),
    }
    tree = tree_to_tuples(
        [Node(0, 40, 1, 2, 1), Node(), Node(1, 2, 3, 4, 4), Node(), Node()]
    )
    request = {"tree": tree, "leaves": leaves, "widths": BIN_COUNTS, "finished": []}
    (actual,) = kernels.sum_histograms({0: request}, max_cells, [(0, block)])

    leaf_ids = np.where(bin_ids[0] < 40, 1, np.where(bin_ids[1] == 1, 3, 4))
    weighted_stats = block["weights"] * (block["residuals"] + 1j)
    cells = [
        (leaf, feature, bin_id)
        for leaf in leaves
        for feature, n_bins in BIN_COUNTS.items()
        for bin_id in range(n_bins)
    ]
    expected = [
        weighted_stats[(leaf_ids == leaf) & (bin_ids[feature] == bin_id)].sum()
        for leaf, feature, bin_id in cells
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-9)
    assert len(kernels.feature_bundles(BIN_COUNTS, max_cells)) == n_bundles
