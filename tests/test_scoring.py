"""Tests for scoring job parameters and side outputs. Results are compared with the reference SQL elsewhere."""

from __future__ import annotations

from datetime import time

import pytest

from roadpulse.models.ensemble import ModelInput, Node, TreeModel
from roadpulse.models.store import ModelLoadError, save_model
from roadpulse.plans.requests import validate_requests
from roadpulse.plans.routes import request_map_markers
from roadpulse.plans.scoring import score_requests
from roadpulse.sources.outputs import read_output
from roadpulse.sources.tables import read_table
from tests.support import assert_same_rows, collect_tuples


def make_stump_model(feature: str) -> TreeModel:
    return TreeModel(
        (ModelInput(feature),),
        ((Node(0, 5.0, 1, 2, 1), Node(value=0.9), Node(value=0.1)),),
        0.0,
    )


def test_valid_and_invalid_requests_are_written_separately(
    spark, awkward_dir, tmp_path
):
    validated = validate_requests(spark, awkward_dir, str(tmp_path))
    for name, condition in (("accepted", "is_valid"), ("refused", "NOT is_valid")):
        assert_same_rows(
            read_output(spark, str(tmp_path), name).select(validated.columns),
            validated.filter(condition),
        )
    assert {row.reason for row in validated.collect()} == {
        None,
        "unknown_junction",
        "unknown_slot",
        "out_of_range",
    }


def test_scoring_uses_given_model_dir_clock_and_fallback_delay(
    spark, awkward_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    save_model(spark, make_stump_model("hour"), model_dir)
    scored = score_requests(
        spark,
        awkward_dir,
        str(tmp_path),
        model_dir=model_dir,
        clock=time(3),
        fallback_delay=99.5,
    )
    null_ts_df = scored.join(
        read_table(spark, awkward_dir, "requests").filter("request_ts IS NULL"),
        "request_id",
    )
    assert collect_tuples(
        null_ts_df.filter("is_valid").select("density", "band").distinct()
    ) == [(0.9, "High")]
    assert collect_tuples(
        scored.filter("request_id >= 1000").select("delay").distinct()
    ) == [(99.5,)]

    rejected = read_output(spark, str(tmp_path), "refused").filter("reason IS NOT NULL")
    assert_same_rows(
        rejected.select("request_id"),
        scored.filter("NOT is_valid").select("request_id"),
    )


def test_invalid_model_fails_before_writing_output(spark, awkward_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    output_dir = tmp_path / "output"
    save_model(spark, make_stump_model("weather_rainy"), model_dir)
    with pytest.raises(ValueError, match="weather_rainy"):
        score_requests(spark, awkward_dir, str(output_dir), model_dir=model_dir)
    with pytest.raises(ModelLoadError, match="unheard-of"):
        score_requests(spark, awkward_dir, str(output_dir), model_name="unheard-of")
    assert not output_dir.exists()


def test_map_marker_shows_given_fallback_delay(spark, awkward_dir, tmp_path):
    request_map_markers(spark, awkward_dir, str(tmp_path), fallback_delay=0.25)
    marker = (
        read_output(spark, str(tmp_path), "markers").filter("request_id = 1000").first()
    )
    assert (marker.is_fallback, marker.caption) == (
        True,
        "Traffic at J1\nDelay: 0.3 min",
    )
