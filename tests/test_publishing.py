"""Tests for model publishing when there is no training data."""

from __future__ import annotations

import shutil
from dataclasses import replace

import pytest

from roadpulse.models.settings import BoostingSettings
from roadpulse.models.store import load_model
from roadpulse.plans.training import PRESETS, train_publish_and_score
from roadpulse.sources.tables import read_table, table_path


def test_empty_input_returns_no_predictions_and_keeps_saved_model(
    spark, sample_dir, empty_dir, tmp_path, monkeypatch
):
    monkeypatch.setitem(
        PRESETS, "plain", replace(PRESETS["plain"], settings=BoostingSettings(trees=2))
    )
    scored_df = train_publish_and_score(spark, sample_dir, str(tmp_path))
    assert (
        not scored_df.isEmpty()
        and scored_df.filter("NOT density <=> density_before_save").isEmpty()
    )

    empty_scored_df = train_publish_and_score(spark, empty_dir, str(tmp_path))
    assert empty_scored_df.isEmpty() and empty_scored_df.dtypes == scored_df.dtypes
    assert len(load_model(spark, str(tmp_path / "model")).trees) == 2


def test_valid_requests_without_readings_raise_error(
    spark, sample_dir, empty_dir, tmp_path
):
    read_table(spark, empty_dir, "readings").write.parquet(
        table_path(tmp_path, "readings")
    )
    for name in ("requests", "junction_locations"):
        shutil.copyfile(table_path(sample_dir, name), table_path(tmp_path, name))
    with pytest.raises(ValueError, match="no labelled rows"):
        train_publish_and_score(spark, str(tmp_path))
