"""Tests for the holdout accuracy and outputs of the training jobs, using production settings."""

from __future__ import annotations

import math
import re
from pathlib import Path

import pandas as pd
import pytest

from roadpulse.models.store import load_model
from roadpulse.plans import features_sql, requests_sql, training
from roadpulse.plans.features import FINAL_FEATURES, FULL_FEATURES
from roadpulse.plans.splitting_sql import split_label_sql
from roadpulse.sources.outputs import read_output
from tests import brute_force
from tests.support import assert_same_rows, run_sql


def r2(pdf: pd.DataFrame) -> float:
    return 1 - ((pdf["prediction"] - pdf["label"]) ** 2).mean(skipna=False) / pdf[
        "label"
    ].var(ddof=0)


def get_expected_fold_sizes(sample_dir: str) -> list[int]:
    n = run_sql(
        f"FROM readings WHERE {split_label_sql(0.2)} = 'train'", sample_dir
    ).num_rows
    return [n // 5 + (fold < n % 5) for fold in range(5)]


@pytest.mark.parametrize(
    ("job", "table", "test_share", "least_r2"),
    [
        pytest.param(
            training.train_first_model,
            features_sql.FEATURE_TABLE_BASE,
            0.3,
            0.5,
            id="first",
        ),
        pytest.param(
            training.train_plain_model,
            features_sql.FEATURE_TABLE_FULL,
            0.2,
            0.65,
            id="plain",
        ),
        pytest.param(
            training.train_regularized_model,
            features_sql.FEATURE_TABLE_FULL,
            0.2,
            0.65,
            id="regularized",
        ),
    ],
)
def test_models_predict_every_labelled_row(
    spark, sample_dir, tmp_path, job, table, test_share, least_r2
):
    scored_df = job(spark, sample_dir, str(tmp_path))
    labelled_sql = f"""
    SELECT reading_id, {split_label_sql(test_share)} AS split, density AS label FROM ({table}) WHERE density IS NOT NULL
    """
    assert_same_rows(scored_df.drop("prediction"), run_sql(labelled_sql, sample_dir))
    r2_by_split = {
        split: r2(pdf) for split, pdf in scored_df.toPandas().groupby("split")
    }
    assert min(r2_by_split.values()) >= least_r2
    saved_metrics = read_output(spark, str(tmp_path), "metrics").collect()
    assert {row.split: row.r2 for row in saved_metrics} == pytest.approx(r2_by_split)


def test_final_model_is_saved_with_preprocessing_params(spark, sample_dir, tmp_path):
    metrics = (
        training.train_final_model(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("split")
    )
    for split, pdf in (
        read_output(spark, str(tmp_path), "predictions").toPandas().groupby("split")
    ):
        expected = [len(pdf), pdf["label"].var(ddof=0), r2(pdf)]
        assert metrics.loc[
            split, ["n_rows", "label_variance", "r2"]
        ].tolist() == pytest.approx(expected)
        assert r2(pdf) >= 0.65
    model = load_model(spark, str(tmp_path / "model"))
    assert (len(model.trees), tuple(model.feature_names)) == (100, FINAL_FEATURES)
    lag_input = model.inputs[FINAL_FEATURES.index("lag_vehicles_3h")]
    assert lag_input.lo < lag_input.median < lag_input.hi and lag_input.hi > 1


def test_rmse_curve_starts_at_label_stddev_and_decreases(spark, sample_dir):
    curve = (
        training.holdout_error_curve(spark, sample_dir).orderBy("n_trees").toPandas()
    )
    train = run_sql(
        f"FROM ({features_sql.FEATURE_TABLE_FINAL}) WHERE split = 'train'", sample_dir
    )
    labels = train["density"].to_numpy()
    assert curve["n_trees"].tolist() == list(range(101)) and set(curve["train_n"]) == {
        len(labels)
    }
    assert (
        curve["train_rmse"][0] == pytest.approx(labels.std())
        and curve["train_rmse"].is_monotonic_decreasing
    )
    assert curve["test_rmse"][100] <= 0.6 * curve["test_rmse"][0]
    assert curve.index[curve["is_best"]].tolist() == [curve["test_rmse"].idxmin()]


def test_feature_screening_ranks_vehicle_count_above_noise_features(spark, sample_dir):
    ranked = (
        training.screen_features_by_splits(spark, sample_dir)
        .orderBy("rank")
        .toPandas()
        .set_index("feature")
    )
    assert set(ranked.index) == set(FULL_FEATURES)
    assert ranked["splits"].is_monotonic_decreasing and ranked["splits"].sum() <= 6_300
    assert (
        ranked["splits"]["vehicles"]
        > ranked["splits"][["weather_rainy", "weather_sunny"]].max()
    )


def test_final_importances_sum_to_one(spark, sample_dir):
    ranked = (
        training.final_model_importance(spark, sample_dir).orderBy("rank").toPandas()
    )
    assert set(ranked["feature"]) == set(FINAL_FEATURES)
    assert ranked["importance"].is_monotonic_decreasing
    assert ranked["importance"].tolist() == pytest.approx(
        (ranked["mean_gain"] / ranked["mean_gain"].sum()).tolist()
    )


def test_regularized_model_cross_validation(spark, sample_dir):
    folds = (
        training.cross_validate_regularized(spark, sample_dir)
        .orderBy("fold")
        .toPandas()
    )
    assert folds["n_held_out"].tolist() == get_expected_fold_sizes(sample_dir)
    assert set(folds["n_fit"] + folds["n_held_out"]) == {
        sum(get_expected_fold_sizes(sample_dir))
    }
    assert folds["r2"].between(0.65, 1).all()
    assert folds["mean_r2"].tolist() == pytest.approx([folds["r2"].mean()] * 5)


def test_final_model_cross_validation(spark, sample_dir, tmp_path):
    scores = (
        training.cross_validate_final(spark, sample_dir, str(tmp_path))
        .orderBy("fold")
        .toPandas()
    )
    reports = {
        row.metric: row.report
        for row in read_output(spark, str(tmp_path), "summary").collect()
    }
    assert set(reports) == set(scores["metric"]) == {"mae", "rmse", "r2"}
    assert scores.query("metric == 'r2'")["score"].between(0.65, 1).all()
    for metric, folds in scores.groupby("metric"):
        mean = folds["score"].mean()
        std = folds["score"].std(ddof=0)
        assert folds["n_held_out"].tolist() == get_expected_fold_sizes(sample_dir)
        assert folds[["mean_score", "std_score"]].iloc[0].tolist() == pytest.approx(
            [mean, std]
        )
        assert reports[metric] == f"{mean:.5f} ± {std:.5f}"


def test_boosting_curve_matches_brute_force(spark, awkward_dir):
    pdf = (
        run_sql(features_sql.FEATURE_TABLE_BASE, awkward_dir)
        .to_pandas()
        .dropna(subset=["density", "hour"])
    )
    x = pdf[["vehicles", "hour", "day_of_week", "month"]].to_numpy()
    labels = pdf["density"].to_numpy()
    expected_leaves, expected_rmse = brute_force.greedy_curve(
        x, labels, training.EXACT_CURVE_PRESET.settings
    )
    curve = (
        training.exact_boosting_curve(spark, awkward_dir).orderBy("round").toPandas()
    )
    assert (curve["round"].tolist(), curve["leaves"].tolist()) == (
        list(range(101)),
        expected_leaves,
    )
    assert curve["rmse"].tolist() == pytest.approx(expected_rmse, rel=1e-9)


def test_published_model_predictions_match_in_memory_model(spark, sample_dir):
    scored_df = training.train_publish_and_score(spark, sample_dir)
    scaled_sql = f"""
    SELECT request_id, (vehicles - (SELECT min(vehicles) FROM readings))
                       / (SELECT max(vehicles) - min(vehicles) FROM readings) AS scaled_vehicles
    FROM ({requests_sql.VALIDATE_REQUESTS}) WHERE is_valid
    """
    assert_same_rows(
        scored_df.select("request_id", "scaled_vehicles"),
        run_sql(scaled_sql, sample_dir),
    )
    predictions = scored_df.toPandas()
    assert predictions["density"].equals(predictions["density_before_save"])
    assert predictions["density"].between(0, 1.1).mean() >= 0.95
    assert predictions["density"].corr(predictions["scaled_vehicles"]) > 0
