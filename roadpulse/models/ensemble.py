"""A fitted regression tree ensemble, including the preprocessing needed to score raw columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.models import kernels
from roadpulse.models.kernels import LEAF
from roadpulse.operators.transforms import MedianImputer, MinMaxScaler, scale


class Node(NamedTuple):
    """A tree node. Splits route values below ``threshold`` left, nulls to ``missing`` and all other values right."""

    feature: int = LEAF
    threshold: float = 0.0
    left: int = -1
    right: int = -1
    missing: int = -1
    value: float = 0.0
    gain: float = 0.0


def tree_to_tuples(tree: Sequence[Node]) -> kernels.TupleTree:
    """Convert a tree to the plain tuples that are sent to tasks."""
    return [node[:-1] for node in tree]


class ModelInput(NamedTuple):
    """A feature's source column, scaling range and optional median for imputing nulls."""

    name: str
    lo: float = 0.0
    hi: float = 1.0
    median: float | None = None

    def prepared(self, raw_col: Column | None = None) -> Column:
        """Impute and scale ``raw_col``, which defaults to the feature's source column."""
        raw_col = F.col(self.name) if raw_col is None else raw_col
        imputed_col = F.coalesce(
            F.nanvl(raw_col.cast("double"), F.lit(None)), F.lit(self.median)
        )
        return scale(imputed_col, self.lo, self.hi)


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble that predicts ``label_min + (label_max - label_min) * (base_score + sum of leaf values)``."""

    inputs: tuple[ModelInput, ...]
    trees: tuple[tuple[Node, ...], ...]
    base_score: float
    label_min: float = 0.0
    label_max: float = 1.0

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.inputs]

    @property
    def label_span(self) -> float:
        return self.label_max - self.label_min

    def plain_trees(self) -> list[kernels.TupleTree]:
        return [tree_to_tuples(tree) for tree in self.trees]

    def prepared_inputs(self) -> list[Column]:
        return [feature.prepared().alias(feature.name) for feature in self.inputs]

    def prediction(self) -> Column:
        """Return the unclipped prediction, computed by an Arrow UDF over only the feature columns."""
        trees = self.plain_trees()
        sum_leaves = kernels.leaf_sum
        to_columns = kernels.feature_columns

        @F.arrow_udf("double")
        def leaf_sum(*features: pa.Array) -> pa.Array:
            return pa.array(sum_leaves(trees, to_columns(features)))

        return self.label_min + self.label_span * (
            self.base_score + leaf_sum(*self.prepared_inputs())
        )

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column to a batch or streaming DataFrame that contains all of the model's features."""
        missing_features = [
            feature for feature in self.feature_names if feature not in df.columns
        ]
        if missing_features:
            raise ValueError(
                f"The rows do not supply the model's features {missing_features}"
            )
        return df.withColumn(output_col, self.prediction())

    def for_raw_inputs(
        self, imputer: MedianImputer, scaler: MinMaxScaler, label: str
    ) -> TreeModel:
        """Return a copy of the model with the training data's imputation and scaling built in.

        The copy accepts unscaled features and returns predictions on the original scale of ``label``.
        """

        def get_range(name: str) -> tuple[float, float]:
            lo, hi = scaler.ranges.get(name, (None, None))
            return (0.0, 1.0) if lo is None else (lo, hi)

        inputs = tuple(
            ModelInput(name, *get_range(name), imputer.medians.get(name))
            for name in self.feature_names
        )
        label_min, label_max = get_range(label)
        return replace(self, inputs=inputs, label_min=label_min, label_max=label_max)
