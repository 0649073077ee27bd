"""Tests that training limits storage, shuffle and recomputation costs without changing the fitted trees."""

from __future__ import annotations

import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from roadpulse.models import blocks, boosting, kernels
from roadpulse.models.boosting import FitPlan, fit_together
from roadpulse.models.ensemble import Node, tree_to_tuples
from roadpulse.models.settings import BoostingSettings
from tests.support import get_executed_plan

STUMP_SETTINGS = BoostingSettings(trees=20, max_depth=1)


def fit_tree_nodes(spark, settings: BoostingSettings) -> np.ndarray:
    df = spark.range(300).selectExpr(
        "id % 17 AS a", "id % 5 AS b", "sin(id % 17) + id % 5 + sin(id) AS y"
    )
    (fit,) = fit_together(df, ["a", "b"], "y", [FitPlan(settings)], F.lit(0))
    return np.array([node for tree in fit.model.trees for node in tree])


def test_parquet_write_count_does_not_grow_with_tree_count(spark, monkeypatch):
    write, paths = DataFrameWriter.parquet, []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (paths.append(path), write(writer, path)),
    )
    fit_tree_nodes(spark, replace(STUMP_SETTINGS, trees=1))
    single_tree_write_count = len(paths)
    fit_tree_nodes(spark, STUMP_SETTINGS)
    assert len(paths) == 2 * single_tree_write_count


def test_evicted_residuals_are_recomputed_from_bounded_lineage(spark, monkeypatch):
    sampled_settings = replace(STUMP_SETTINGS, trees=7, row_share=0.5)
    expected = fit_tree_nodes(spark, sampled_settings)
    original_histograms = blocks.TrainingBlocks.histograms
    lineage_depths = []

    def compute_histograms_after_eviction(self, *args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            lineage_depths.append(cached_rdd.toDebugString().count("PythonRDD["))
            cached_rdd.unpersist(True)
        return original_histograms(self, *args)

    monkeypatch.setattr(blocks, "MAX_CHAINED_CACHES", 2)
    monkeypatch.setattr(blocks.TrainingBlocks, "trees_per_rewrite", 1)
    monkeypatch.setattr(
        blocks.TrainingBlocks, "histograms", compute_histograms_after_eviction
    )
    np.testing.assert_allclose(
        fit_tree_nodes(spark, sampled_settings), expected, rtol=1e-9
    )
    assert max(lineage_depths) == lineage_depths[0] + 2


def test_rows_are_shuffled_once_and_aggregated_by_bin_per_fit():
    fits = [
        {
            "groups": [1, 2],
            "cuts": [np.array([2.0])],
            "start": 1.0,
            "is_sampled": False,
        },
        {
            "groups": [2],
            "cuts": [np.array([1.0, 3.0])],
            "start": 0.0,
            "is_sampled": False,
        },
    ]
    columns = {
        "x": [0.0, 1.0, 1.5, 2.0, 3.0, None, 0.0],
        "y": [1.0, 2.0, 6.0, 7.0, 9.0, 5.0, 99.0],
    }
    batch = pa.record_batch(
        columns
        | {"weight": [1.0] * 7, "draw": range(7), "group": [1, 2, 2, 2, 2, 2, 3]}
    )
    encoded = pa.Table.from_batches(kernels.code_rows(fits, 3, [batch])).to_pylist()
    assert sum(len(np.frombuffer(chunk["weights"])) for chunk in encoded) == 5
    rows_by_fit = {
        fit_id: sorted(zip(block["codes"][0], block["weights"], block["residuals"]))
        for fit_id, block in kernels.pack_blocks(fits, encoded)
    }
    assert rows_by_fit == {
        0: [(0, 1, 4.0), (1, 3, 2.0), (2, 2, 7.0)],
        1: [(0, 1, 5.0), (2, 3, 5.0), (3, 1, 9.0)],
    }


def test_rows_are_hashed_only_when_subsampling(spark, monkeypatch):
    monkeypatch.setattr(
        boosting,
        "boost",
        lambda training_df, _: "xxhash64" in get_executed_plan(training_df),
    )
    df = spark.range(30).selectExpr("id % 7 AS a", "sin(id) AS y")
    plans = [
        FitPlan(replace(STUMP_SETTINGS, row_share=fraction)) for fraction in (1.0, 0.5)
    ]
    assert [
        fit_together(df, ["a"], "y", subset, F.lit(0)) for subset in (plans[:1], plans)
    ] == [False, True]


def test_missing_values_are_checked_only_for_splits_that_default_right(monkeypatch):
    checked_sizes = []
    monkeypatch.setattr(
        kernels,
        "_is_missing",
        lambda values: checked_sizes.append(values.size) or np.isnan(values),
    )
    tree = tree_to_tuples(
        [
            Node(0, 1, 1, 2, 1),
            Node(value=1),
            Node(1, 1, 3, 4, 4),
            Node(value=2),
            Node(value=3),
        ]
    )
    columns = np.array([[np.nan, 2, 2], [np.nan, 0, np.nan], [np.nan] * 3])
    assert kernels.leaf_sum([tree], columns).tolist() == [
        1,
        2,
        3,
    ] and checked_sizes == [3]


def test_subsampled_folds_cache_shared_data_once():
    rng = np.random.default_rng(0)
    n = 4_000
    folds = range(1, 6)
    cuts = {fold: [np.array([fold / 6]), *[np.array([0.3, 0.6])] * 9] for fold in folds}
    fits = [
        {
            "groups": list({*folds} - {k}),
            "cuts": cuts[k],
            "start": k / 10,
            "is_sampled": True,
        }
        for k in folds
    ]
    columns = [*rng.random((11, n)), np.ones(n), np.arange(n), np.arange(n) % 4 + 1]
    batch = pa.record_batch(columns, names=list(map(str, range(len(columns)))))
    encoded = pa.Table.from_batches(
        kernels.code_rows(fits, 1, [batch, batch[:50]])
    ).to_pylist()
    shared, per_fit = list(kernels.pack_families(fits, encoded)), [
        [b] for b in kernels.pack_blocks(fits, encoded)
    ]
    stumps = dict.fromkeys(
        range(5), [tree_to_tuples([Node(0, 2, 1, 2, 1), Node(value=1), Node(value=2)])]
    )
    shared, per_fit = (
        list(kernels.absorb_trees(stumps, block_groups))
        for block_groups in (shared, per_fit)
    )

    def get_sorted_rows(block_groups):
        unpacked = (
            block for group in block_groups for block in kernels.blocks_of(group)
        )
        keys = "draws", "weights", "residuals"
        return sorted(
            (fit_id, *row)
            for fit_id, block in unpacked
            for row in zip(*map(block.get, keys), *block["codes"])
        )

    assert get_sorted_rows(shared) == get_sorted_rows(per_fit)
    assert len(pickle.dumps(shared)) < 0.6 * len(pickle.dumps(per_fit))


def test_features_with_few_bins_shuffle_less_than_one_byte_per_value():
    rng, n = np.random.default_rng(0), 5_000
    fits = [
        {
            "groups": [0],
            "cuts": [np.array([1.0, 2.0, 3.0])] * 4,
            "start": 0.0,
            "is_sampled": True,
        }
    ]
    values = rng.integers(0, 4, (5, n)).astype(float)
    batch = pa.record_batch(
        [*values, np.ones(n), np.arange(n), np.zeros(n, int)], names=list("abcdywrg")
    )
    (chunk,) = pa.Table.from_batches(kernels.code_rows(fits, 1, [batch])).to_pylist()
    assert len(chunk["codes"]) < 2 * n and len(chunk["totals"]) < 2 * n
    ((_, block),) = kernels.pack_blocks(fits, [chunk])
    np.testing.assert_array_equal(
        [*block["codes"] - 1, block["residuals"]], values[:, block["draws"]]
    )
