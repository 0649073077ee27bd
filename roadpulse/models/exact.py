"""Exact greedy boosting: every distinct value is a candidate threshold, with no row or feature subsampling.

The result depends only on the training data and settings, so it serves as the reference for the faster trainer
and gives a reproducible training error curve.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from roadpulse.models.binning import distinct_value_cuts
from roadpulse.models.boosting import Booster, FitResult, FitPlan, LabelSummary, boost
from roadpulse.models.ensemble import LEAF, ModelInput, Node, TreeModel
from roadpulse.models.growth import (
    MIN_GAIN,
    TIE_TOLERANCE,
    squared_error_reduction,
    leaf_value,
    soft_threshold,
)
from roadpulse.models.settings import BoostingSettings
from roadpulse.operators.columns import select_features_and_label
from roadpulse.operators.pieces import SeriesSpec
from roadpulse.operators.series import with_series_columns, running_sum, series_sum
from roadpulse.sources.scratch import materialize, scratch_scope

MAX_HISTOGRAM_VALUES = 2**16


@scratch_scope()
def fit_exact(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingSettings,
    max_histogram_values: int = MAX_HISTOGRAM_VALUES,
) -> FitResult:
    """Fit exact greedy trees, dropping rows with a missing label or feature.

    Rows with identical features always share a leaf, so they are first aggregated into one weighted row. If the
    features have at most ``max_histogram_values`` distinct values in total, splits come from histograms with one
    bin per value. Otherwise, each level runs a distributed sort. Both paths produce the same trees.
    """
    if settings.row_share < 1 or settings.feature_share < 1:
        raise ValueError("Exact boosting does not sample rows or features")
    weighted_df = (
        select_features_and_label(rows, label, (), features)
        .dropna()
        .groupBy(*(F.col(name).cast("double").alias(name) for name in features))
        .agg(
            F.avg(label).alias("_label"),
            F.count("*").cast("double").alias("_weight"),
            F.var_pop(label).alias("_variance"),
        )
    )
    weighted_df = materialize(weighted_df, "merged-rows")
    label_stats = _summarize_labels(weighted_df)
    cuts = distinct_value_cuts(weighted_df, features, max_histogram_values)
    if cuts is None:
        return _fit_exact_greedy(weighted_df, features, label_stats, settings)
    train_df = weighted_df.drop("_variance").withColumns(
        {"_draw": F.lit(0), "_group": F.lit(0)}
    )
    return boost(train_df, [Booster(FitPlan(settings), label_stats, cuts)])[0]


def _summarize_labels(weighted_df: DataFrame) -> LabelSummary:
    weight, label = F.col("_weight"), F.col("_label")
    n, total = weighted_df.agg(F.sum(weight), F.sum(weight * label)).first()
    if not n:
        return LabelSummary.pooled([])
    sum_of_squares = weighted_df.agg(
        F.sum(weight * (F.col("_variance") + (label - total / n) ** 2))
    ).first()[0]
    return LabelSummary(int(n), total / n, sum_of_squares / n)


def _fit_exact_greedy(
    weighted_df: DataFrame,
    features: Sequence[str],
    label_stats: LabelSummary,
    settings: BoostingSettings,
) -> FitResult:
    """Run the boosting rounds, materializing each round's residual sums before deleting the previous round's."""
    weight = F.col("_weight")
    trees = []
    sse_reductions = []
    df = weighted_df.select(
        *features,
        (weight * (F.col("_label") - label_stats.mean)).alias("_g"),
        weight.alias("_h"),
    )
    with ExitStack() as previous_scope:
        for _ in range(settings.trees):
            with scratch_scope() as current_scope:
                df = materialize(df, "residuals")
                previous_scope.close()
                previous_scope.push(current_scope.pop_all())
            tree, leaf_sums = _grow_exact_tree(df, features, settings)
            tree_output = F.get(
                F.lit([node.value for node in tree]), _leaf_index(tree, features)
            )
            df = df.withColumn("_g", F.col("_g") - F.col("_h") * tree_output)
            trees.append(tree)
            sse_reductions.append(squared_error_reduction(leaf_sums, settings))
    return FitResult(
        TreeModel(tuple(map(ModelInput, features)), tuple(trees), label_stats.mean),
        label_stats.rmse_curve(sse_reductions),
    )


def _grow_exact_tree(
    rows: DataFrame, features: Sequence[str], settings: BoostingSettings
) -> tuple[tuple[Node, ...], list[complex]]:
    """Grow one tree and return it with each leaf's residual sum (real part) and row count (imaginary part)."""
    nodes = [Node()]
    leaf_sums = {0: complex(*rows.agg(F.sum("_g"), F.sum("_h")).first())}
    for _ in range(settings.max_depth):
        for split in _best_splits(rows, features, nodes, settings):
            total, left = leaf_sums[split.leaf], len(nodes)
            gain = float(
                split.score
                - soft_threshold(total.real, settings) ** 2 / (total.imag + settings.l2)
            )
            if gain > MIN_GAIN:
                nodes[split.leaf] = Node(
                    split.feature, split.value, left, left + 1, left, gain=gain
                )
                nodes += [Node(), Node()]
                leaf_sums[left] = complex(split.left_g, split.left_h)
                leaf_sums[left + 1] = leaf_sums.pop(split.leaf) - leaf_sums[left]
    for leaf, sums in leaf_sums.items():
        nodes[leaf] = Node(value=leaf_value(sums, settings))
    return tuple(nodes), list(leaf_sums.values())


@scratch_scope()
def _best_splits(
    rows: DataFrame,
    features: Sequence[str],
    nodes: Sequence[Node],
    settings: BoostingSettings,
) -> list[Row]:
    """Find the best "feature < value" split for each splittable leaf, using cumulative sums over sorted values."""

    def node_score(g: Column, h: Column) -> Column:
        return F.greatest(F.abs(g) - settings.l1, F.lit(0.0)) ** 2 / (h + settings.l2)

    feature_values = F.posexplode(F.array(*features)).alias("feature", "value")
    value_sums_df = (
        rows.select(
            _leaf_index(nodes, features).alias("leaf"), feature_values, "_g", "_h"
        )
        .groupBy("leaf", "feature", "value")
        .agg(F.sum("_g").alias("g"), F.sum("_h").alias("h"))
    )
    g, h, left_g, left_h = map(F.col, ("g", "h", "left_g", "left_h"))
    aggregates = {
        "left_g": running_sum(g),
        "left_h": running_sum(h),
        "all_g": series_sum(g),
        "all_h": series_sum(h),
    }
    value_sums_df = materialize(value_sums_df, "sums-by-value")
    candidates_df = (
        with_series_columns(
            value_sums_df, SeriesSpec(("leaf", "feature"), ("value",)), folds=aggregates
        )
        .withColumns({"left_g": left_g - g, "left_h": left_h - h})
        .filter(left_h > 0)
        .withColumn(
            "score",
            node_score(left_g, left_h)
            + node_score(F.col("all_g") - left_g, F.col("all_h") - left_h),
        )
    )
    best_scores = dict(candidates_df.groupBy("leaf").max("score").collect())
    tie_thresholds = F.lit(
        [best_scores.get(leaf, 0.0) * (1 - TIE_TOLERANCE) for leaf in range(len(nodes))]
    )
    first_split = F.min(
        F.struct("feature", "value", "score", "left_g", "left_h")
    ).alias("split")
    splits_df = (
        candidates_df.filter(F.col("score") >= F.get(tie_thresholds, "leaf"))
        .groupBy("leaf")
        .agg(first_split)
    )
    return sorted(splits_df.select("leaf", "split.*").collect())


def _leaf_index(
    nodes: Sequence[Node], features: Sequence[str], node_id: int = 0
) -> Column:
    node = nodes[node_id]
    if node.feature == LEAF:
        return F.lit(node_id)
    goes_left = F.col(features[node.feature]) < node.threshold
    return F.when(goes_left, _leaf_index(nodes, features, node.left)).otherwise(
        _leaf_index(nodes, features, node.right)
    )
