"""Test Shapley values against a brute-force Python reference, and training jobs on empty input."""

from __future__ import annotations

from dataclasses import replace
from itertools import product
from math import comb

import numpy as np
import pandas as pd
import pytest

from roadpulse.models.attribution import shapley_values
from roadpulse.models.settings import BoostingSettings
from roadpulse.models.store import is_published
from roadpulse.plans import scoring, training
from roadpulse.plans.requests import COUNT_COLUMNS, stored_model
from roadpulse.sources.tables import create_small_df
from tests import brute_force

SMALL_MODEL_SETTINGS = BoostingSettings(trees=6, learning_rate=0.5, max_depth=4)


def predict(model, row) -> float:
    scaled = [(row[name] - lo) / (hi - lo) for name, lo, hi, _ in model.inputs]
    leaf_sum = sum(
        tree[brute_force.find_leaf(tree, scaled)].value for tree in model.trees
    )
    return model.label_min + model.label_span * (model.base_score + leaf_sum)


def shapley_by_subsets(model, row, baseline) -> list[float]:
    names = model.feature_names
    coalition_values = {
        mask: predict(
            model,
            {
                name: (row if included else baseline)[name]
                for name, included in zip(names, mask)
            },
        )
        for mask in product((0, 1), repeat=len(names))
    }
    return [
        sum(
            (coalition_values[(*mask[:i], 1, *mask[i + 1 :])] - value)
            / (len(names) * comb(len(names) - 1, sum(mask)))
            for mask, value in coalition_values.items()
            if not mask[i]
        )
        for i in range(len(names))
    ]


def test_explanations_match_brute_force_shapley_values(spark, sample_dir):
    model = stored_model(spark, sample_dir)
    explanations_pdf = scoring.explain_request_scores(spark, sample_dir).toPandas()
    baseline = dict.fromkeys(COUNT_COLUMNS, 50) | {
        "junction": 1,
        "hour": 12,
        "is_weekend": 0,
        "time_slot": 4,
    }
    baseline["vehicles_timeslot"] = 200
    by_request = explanations_pdf.groupby("request_id")
    assert set(by_request.size()) == {11}
    assert explanations_pdf["base_density"].to_numpy() == pytest.approx(
        predict(model, baseline)
    )
    prediction_deltas = by_request["density"].first() - predict(model, baseline)
    assert by_request["contribution"].sum().to_numpy() == pytest.approx(
        prediction_deltas.to_numpy(), abs=1e-8
    )
    for _, request_pdf in list(by_request)[:3]:
        request_pdf = request_pdf.set_index("feature").loc[model.feature_names]
        expected = shapley_by_subsets(model, request_pdf["value"].to_dict(), baseline)
        assert request_pdf["contribution"].tolist() == pytest.approx(expected, abs=1e-9)


def test_shapley_values_follow_missing_value_branches(spark, awkward_dir):
    model = stored_model(spark, awkward_dir)
    row = {
        name: None if i % 3 == 0 else 3.0 * i
        for i, name in enumerate(model.feature_names)
    }
    baseline = {
        name: None if i % 4 == 1 else 400.0
        for i, name in enumerate(model.feature_names)
    }
    df = create_small_df(
        spark, [row.values()], ", ".join(f"{name} double" for name in row)
    )
    expected = shapley_by_subsets(
        model, *(pd.Series(values, dtype=float).to_dict() for values in (row, baseline))
    )
    assert df.select(shapley_values(model, baseline)).first()[0] == pytest.approx(
        expected, abs=1e-12
    )


@pytest.mark.parametrize(
    ("job", "n_rows", "last_column"),
    [
        (training.train_first_model, 0, "prediction"),
        (training.train_plain_model, 0, "prediction"),
        (training.train_regularized_model, 0, "prediction"),
        (training.train_final_model, 0, "grade"),
        (training.cross_validate_regularized, 0, "mean_r2"),
        (training.cross_validate_final, 0, "std_score"),
        (training.holdout_error_curve, 0, "is_best"),
    ],
)
def test_training_jobs_handle_empty_input(spark, empty_dir, job, n_rows, last_column):
    result_df = job(spark, empty_dir)
    assert result_df.columns[-1] == last_column
    assert [bool(row[-1]) for row in result_df.collect()] == [False] * n_rows


@pytest.mark.parametrize(
    ("job", "n_features"),
    [(training.screen_features_by_splits, 16), (training.final_model_importance, 8)],
)
def test_empty_input_yields_zero_splits_and_ranks_features_by_name(
    spark, empty_dir, job, n_features
):
    importances = job(spark, empty_dir).orderBy("feature").collect()
    assert [(row.splits, row.rank) for row in importances] == [
        (0, rank) for rank in range(1, n_features + 1)
    ]


def test_no_model_is_saved_for_empty_input(spark, empty_dir, tmp_path):
    training.train_final_model(spark, empty_dir, str(tmp_path))
    assert not is_published(spark, str(tmp_path / "model"))
