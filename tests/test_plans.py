"""Tests that physical plans avoid operations that scale poorly on large inputs."""

from __future__ import annotations

import re

import pytest

from roadpulse.plans import (
    density,
    evaluation,
    features,
    history,
    requests,
    routes,
    scoring,
    splitting,
)
from roadpulse.sources.tables import read_readings, read_table
from tests.support import get_executed_plan

ROW_LEVEL_QUERIES = [
    density.junction_count_summary,
    density.density_curve,
    density.median_fill_approx,
    history.backward_fill_counts,
    history.requests_with_recorded_history,
    features.feature_null_counts,
    splitting.folds_contiguous,
    splitting.train_test_split_exact,
    requests.one_hot_time_slots,
    routes.junction_delay_summary,
    scoring.saved_model_band_confusion,
    evaluation.slot_mean_baseline,
]


@pytest.mark.parametrize("query", ROW_LEVEL_QUERIES, ids=lambda query: query.__name__)
def test_plan_avoids_cross_joins_row_udfs_and_single_partition_row_shuffles(
    stressed, awkward_dir, query
):
    plan = get_executed_plan(query(stressed, awkward_dir))
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    for exchange_input in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "Aggregate(keys=[], functions=[partial_" in exchange_input


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    assert "ReadSchema: struct<junction:bigint,vehicles:bigint>" in get_executed_plan(
        density.junction_peaks(spark, sample_dir)
    )
    assert "EqualTo(split,test)" in get_executed_plan(
        evaluation.regression_metrics_by_run(spark, sample_dir)
    )


def test_base_features_and_request_scoring_do_not_shuffle(spark, sample_dir):
    validated = requests.validate(
        *(
            read_table(spark, sample_dir, name)
            for name in ("requests", "junction_locations")
        )
    )
    scored = scoring.predict_requests(
        validated, requests.stored_model(spark, sample_dir)
    )
    for df in (features.base_features(read_readings(spark, sample_dir)), scored):
        assert "Exchange hashpartitioning" not in get_executed_plan(df)


def test_stored_models_share_one_arrow_eval_node(spark, sample_dir):
    assert (
        get_executed_plan(scoring.saved_model_band_confusion(spark, sample_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )
