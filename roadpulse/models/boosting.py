"""Gradient boosting as a sequence of Spark aggregations.

Rows are binned once and stay on the executors. Trees are grown sequentially, one level per pass: each pass sums the
residuals by leaf, feature and bin, and only those histograms are collected to choose the next splits. Spark's own
``GBTRegressor`` is not used because it lacks leaf regularisation, per-tree feature sampling and missing value
handling.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.draws import shuffle_key
from roadpulse.models.binning import Cuts, quantile_cuts
from roadpulse.models.blocks import TrainingBlocks
from roadpulse.models.ensemble import ModelInput, TreeModel, tree_to_tuples
from roadpulse.models.growth import (
    GrowingTree,
    squared_error_reduction,
    with_value_thresholds,
)
from roadpulse.models.kernels import FitRequest, FitRows, TupleTree
from roadpulse.models.settings import BoostingSettings
from roadpulse.operators.columns import select_features_and_label
from roadpulse.sources.scratch import materialize, scratch_scope

# Limits task result size, since every task returns the histograms of all fits in the same pass.
MAX_JOINT_FITS = 64


class LabelSummary(NamedTuple):
    n: int
    mean: float
    variance: float

    @classmethod
    def pooled(cls, summaries: Sequence[LabelSummary]) -> LabelSummary:
        n = sum(s.n for s in summaries)
        if not n:
            raise ValueError("There are no labelled rows to fit a model on")
        mean = math.fsum(s.n * s.mean for s in summaries) / n
        return cls(
            n,
            mean,
            math.fsum(s.n * (s.variance + (s.mean - mean) ** 2) for s in summaries) / n,
        )

    def rmse_curve(self, error_reductions: Iterable[float]) -> list[float]:
        """Return the RMSE before the first tree and after each one, given each tree's squared error reduction."""
        mse_values = accumulate(
            (-reduction / self.n for reduction in error_reductions),
            initial=self.variance,
        )
        return [math.sqrt(max(mse, 0.0)) for mse in mse_values]


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its training RMSE before the first tree and after each one.

    ``training_rmse`` is None when rows are subsampled, since computing it would require an extra pass.
    """

    model: TreeModel
    training_rmse: list[float] | None


class FitPlan(NamedTuple):
    """The boosting settings and training groups for one of several jointly trained models."""

    settings: BoostingSettings
    groups: Sequence[int] = (0,)


def fit_boosted(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingSettings,
    keys: Sequence[str] = (),
) -> FitResult:
    """Fit boosted trees to the labelled rows. Each split routes null feature values to the best-fitting branch.

    ``keys`` identify a row for subsampling and default to the features and label.
    """
    keys = keys if settings.row_share < 1 else ()
    with scratch_scope():
        materialized_df = materialize(
            select_features_and_label(rows, label, keys, features), "training-rows"
        )
        return fit_boosted_from_table(materialized_df, features, label, settings, keys)


def fit_boosted_from_table(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingSettings,
    keys: Sequence[str] = (),
) -> FitResult:
    """Like :func:`fit_boosted`, but skip materializing ``rows``. Use for rows read from a table without a shuffle."""
    keys = keys if settings.row_share < 1 else ()
    return fit_together(rows, features, label, [FitPlan(settings)], F.lit(0), keys)[0]


def fit_cv_models(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingSettings,
    k: int,
    keys: Sequence[str] = (),
) -> dict[int, TreeModel]:
    """For each ``fold`` from 1 to ``k`` of the materialized ``rows``, fit a separate model on the other folds."""
    if k < 2:
        raise ValueError("Cross-validation needs at least two folds")
    folds = range(1, k + 1)
    plans = [
        FitPlan(settings, [other for other in folds if other != fold]) for fold in folds
    ]
    results = fit_together(rows, features, label, plans, F.col("fold"), keys)
    return {fold: result.model for fold, result in zip(folds, results)}


@scratch_scope()
def fit_together(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    plans: Sequence[FitPlan],
    group: Column,
    keys: Sequence[str] = (),
) -> list[FitResult]:
    """Fit one model per plan on the rows whose ``group`` is in the plan's groups.

    ``rows`` is scanned three times, so it should be materialized. The fits share only their passes over the data:
    each produces the same bins and trees as it would if trained separately.
    """
    if len(plans) > MAX_JOINT_FITS:
        batches = plans[:MAX_JOINT_FITS], plans[MAX_JOINT_FITS:]
        return [
            result
            for batch in batches
            for result in fit_together(rows, features, label, batch, group, keys)
        ]
    if not plans:
        return []
    selected_df = select_features_and_label(
        rows.withColumn("_group", group), label, [*keys, "_group"], features
    )
    is_sampled = any(plan.settings.row_share < 1 for plan in plans)
    train_df = selected_df.dropna(subset=label).select(
        *(F.col(name).cast("double") for name in [*features, label]),
        F.lit(1.0).alias("_weight"),
        (
            shuffle_key(keys or [*features, label], "sample")
            if is_sampled
            else F.lit(0)
        ).alias("_draw"),
        "_group",
    )
    group_stats = (
        train_df.groupBy("_group")
        .agg(F.count("*"), F.avg(label), F.var_pop(label))
        .collect()
    )
    label_summaries = [
        LabelSummary.pooled(
            [
                LabelSummary(*stats)
                for group_id, *stats in group_stats
                if group_id in plan.groups
            ]
        )
        for plan in plans
    ]
    cuts = quantile_cuts(
        train_df,
        features,
        F.col("_group"),
        [(plan.groups, plan.settings.max_bins) for plan in plans],
    )
    return boost(train_df, list(map(Booster, plans, label_summaries, cuts)))


def boost(training: DataFrame, boosters: Sequence[Booster]) -> list[FitResult]:
    """Train the boosters to completion on rows of (features..., label, weight, draw, group)."""
    n_rows = sum(booster.labels.n for booster in boosters)
    with closing(
        TrainingBlocks(training, [booster.rows() for booster in boosters], n_rows)
    ) as blocks:
        while active_boosters := {
            fit_id: booster
            for fit_id, booster in enumerate(boosters)
            if not booster.is_done
        }:
            _grow_one_level(active_boosters, blocks)
    return [
        booster.result(training.columns[: len(booster.cuts)]) for booster in boosters
    ]


class Booster:
    """Training state for one model: its finished trees and the tree currently being fitted to their residuals."""

    def __init__(self, plan: FitPlan, labels: LabelSummary, cuts: Cuts):
        self.settings = plan.settings
        self.groups = plan.groups
        self.labels = labels
        self.cuts = cuts
        self.finished: list[GrowingTree] = []
        self.unabsorbed: list[TupleTree] = []
        self.growing = GrowingTree(0, cuts, self.settings)

    @property
    def is_done(self) -> bool:
        return len(self.finished) == self.settings.trees

    def rows(self) -> FitRows:
        is_sampled = self.settings.row_share < 1
        return {
            "groups": list(self.groups),
            "cuts": self.cuts,
            "start": self.labels.mean,
            "is_sampled": is_sampled,
        }

    def request(self) -> FitRequest:
        return {**self.growing.histogram_request(), "finished": self.unabsorbed}

    def grow(self, histogram: np.ndarray) -> None:
        self.growing.grow(histogram)
        if self.growing.is_grown:
            self.finished.append(self.growing)
            self.unabsorbed.append(tree_to_tuples(self.growing.nodes))
            self.growing = GrowingTree(len(self.finished), self.cuts, self.settings)

    def result(self, features: Sequence[str]) -> FitResult:
        trees = tuple(
            with_value_thresholds(tree.nodes, self.cuts) for tree in self.finished
        )
        error_reductions = (
            squared_error_reduction(tree.leaf_sums.values(), self.settings)
            for tree in self.finished
        )
        training_rmse = (
            self.labels.rmse_curve(error_reductions)
            if self.settings.row_share == 1
            else None
        )
        return FitResult(
            TreeModel(tuple(map(ModelInput, features)), trees, self.labels.mean),
            training_rmse,
        )


def _grow_one_level(boosters: dict[int, Booster], blocks: TrainingBlocks) -> None:
    """Grow each booster's current tree by one level in a single pass over the blocks."""
    if any(
        len(booster.unabsorbed) >= blocks.trees_per_rewrite
        for booster in boosters.values()
    ):
        blocks.absorb(
            {fit_id: booster.unabsorbed for fit_id, booster in boosters.items()}
        )
        for booster in boosters.values():
            booster.unabsorbed = []

    offsets = list(
        accumulate(
            (booster.growing.histogram_size for booster in boosters.values()), initial=0
        )
    )
    requests = {fit_id: booster.request() for fit_id, booster in boosters.items()}
    for booster, histogram in zip(
        boosters.values(),
        np.split(blocks.histograms(requests, offsets[-1]), offsets[1:-1]),
    ):
        booster.grow(histogram)
