"""Check that training jobs avoid redundant intermediate writes and shuffles."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from roadpulse.models import boosting
from roadpulse.models.settings import BoostingSettings
from roadpulse.plans import training
from roadpulse.session import BROADCAST_BYTES
from tests.support import get_executed_plan, settings

STUMP_SETTINGS = BoostingSettings(trees=1, max_depth=1)


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Record the name prefix, which identifies the purpose, of each scratch table written."""
    original_parquet = DataFrameWriter.parquet
    table_prefixes = []

    def record_write(writer, path):
        table_prefixes.append(Path(path).name.rpartition("-")[0])
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return table_prefixes


@pytest.fixture
def fitted_plans(monkeypatch) -> list[str]:
    """Record the physical plan of the training DataFrame for each fit."""
    original_boost, plans = boosting.boost, []
    monkeypatch.setattr(
        boosting,
        "boost",
        lambda df, boosters: plans.append(get_executed_plan(df))
        or original_boost(df, boosters),
    )
    return plans


def test_preset_fits_on_materialized_series_without_copying(
    spark, sample_dir, monkeypatch, written
):
    monkeypatch.setitem(
        training.PRESETS,
        "plain",
        replace(training.PRESETS["plain"], settings=STUMP_SETTINGS),
    )
    assert (
        training.train_plain_model(spark, sample_dir)
        .select("prediction")
        .distinct()
        .count()
        == 2
    )
    assert written.count("series") == 1 and "training-rows" not in written


def test_first_model_joins_peaks_once_for_fitting_and_scoring(
    spark, sample_dir, monkeypatch, fitted_plans
):
    monkeypatch.setitem(
        training.PRESETS,
        "first",
        replace(training.PRESETS["first"], settings=STUMP_SETTINGS),
    )
    monkeypatch.setattr(
        training, "evaluate", lambda model, df, _: (model.predict(df), None)
    )
    with settings(spark, {BROADCAST_BYTES.key: -1}):
        scored_df = training.train_first_model(spark, sample_dir)
    assert "Join" not in fitted_plans[0] + get_executed_plan(scored_df)
