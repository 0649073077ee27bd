"""Recursive multi-step forecasting for models that use lagged labels as features."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.models.ensemble import ModelInput, TreeModel
from roadpulse.models.kernels import leaf_sum


def recursive_forecast(
    model: TreeModel,
    future_inputs: Column,
    recent_labels: Column,
    lags: Mapping[str, int],
) -> Column:
    """Return an array column with one prediction per step, computed in a single Arrow UDF without a shuffle.

    ``future_inputs`` is an array with one struct of exogenous features per step, the same length on every row.
    ``lags`` maps each remaining feature to its lag in steps. Lagged values come from earlier predictions or
    from ``recent_labels``, the label history ordered newest first. The model must not scale or impute its inputs.
    """
    if any(feature != ModelInput(feature.name) for feature in model.inputs):
        raise ValueError(
            "A model that scales or fills its inputs cannot be rolled forward"
        )
    trees = model.plain_trees()
    names = model.feature_names
    max_lag = max(lags.values())
    label_min = model.label_min
    span = model.label_span
    base_score = model.base_score
    exogenous = [name for name in names if name not in lags]

    @F.arrow_udf("array<double>")
    def forecast(*arrays: pa.Array) -> pa.Array:
        past, *future = (
            array.flatten().to_numpy(zero_copy_only=False).reshape(len(array), -1).T
            for array in arrays
        )
        labels = list(past)
        for step_values in zip(*future):
            inputs = dict(zip(exogenous, step_values)) | {
                name: labels[-lag] for name, lag in lags.items()
            }
            labels.append(
                label_min
                + span
                * (
                    base_score
                    + leaf_sum(trees, np.stack([inputs[name] for name in names]))
                )
            )
        preds = np.column_stack(labels[max_lag:])
        return pa.ListArray.from_arrays(
            np.arange(0, preds.size + 1, preds.shape[1], np.int32), preds.ravel()
        )

    label_history = F.array(
        *(F.get(recent_labels, offset) for offset in reversed(range(max_lag)))
    )
    return forecast(
        label_history,
        *(future_inputs[name].cast("array<double>") for name in exogenous),
    )
