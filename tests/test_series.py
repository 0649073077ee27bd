"""Tests that series operators match pandas and keep chunk sizes balanced under data skew."""

from __future__ import annotations

import re

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse.operators.asof import asof_join
from roadpulse.operators.pieces import OVERLAP, CHUNK, SeriesSpec, split_into_chunks
from roadpulse.operators.series import (
    with_series_columns,
    earlier,
    last_non_null,
    get_last_n_rows,
    next_non_null,
    running_sum,
    series_max,
    series_sum,
    trailing_mean,
)
from roadpulse.plans.features import full_features
from roadpulse.plans.history import (
    junction_series,
    requests_with_recorded_history,
    with_history,
)
from roadpulse.session import MIN_CHUNK_ROWS
from roadpulse.sources.scratch import materialize
from roadpulse.sources.tables import read_readings, create_small_df
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    list_scratch_tables,
    settings,
    collect_tuples,
)

SERIES = SeriesSpec(("key",), ("time", "id"))

# Generate runs of identical rows so that null gaps and ties are often longer than a chunk.
reading_run_strategy = st.tuples(
    st.sampled_from([1, 1, 1, 2, 3, None]),
    st.none() | st.integers(0, 9),
    st.none() | st.integers(-5, 50),
    st.integers(1, 12),
)


@hypothesis_settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(reading_run_strategy, min_size=4, max_size=40), st.integers(1, 12))
def test_chunked_series_match_pandas(spark, runs, chunk_size):
    records = [run[:3] for run in runs for _ in range(run[3])]
    df = create_small_df(
        spark,
        [(n, *row) for n, row in enumerate(records)],
        "id int, key int, time int, x int",
    )
    trailing = {"lag": earlier("x", 3), "mean": trailing_mean("x", 2)}
    aggregates = {
        "lag_filled": next_non_null("lag"),
        "mean_filled": last_non_null("mean"),
        "peak": series_max(F.col("x")),
        "position": running_sum(F.lit(1)),
        "length": series_sum(F.lit(1)),
    }
    with settings(spark, {MIN_CHUNK_ROWS.key: chunk_size}):
        actual = (
            with_series_columns(df, SERIES, trailing, aggregates)
            .toPandas()
            .set_index("id")
            .sort_index()
        )

    expected = df.toPandas().astype(float).sort_values(["time", "id"])
    groups = expected.groupby("key")
    expected["lag"] = groups["x"].shift(3)
    expected["mean"] = (expected["x"] + groups["x"].shift(1)) / 2
    expected["lag_filled"] = groups["lag"].bfill()
    expected["mean_filled"] = groups["mean"].ffill()
    expected["peak"] = groups["x"].transform("max")
    expected["position"] = groups.cumcount() + 1
    expected["length"] = groups["id"].transform("count")
    expected = expected.astype({"id": "int32"}).set_index("id").sort_index()
    pd.testing.assert_frame_equal(actual.astype(float), expected.astype(float))


HOT_KEY_CASES = {
    "junction": ("id", "time", "1"),
    "junction at one instant": ("id", "timestamp_ntz'2024-01-01'", "1"),
    "junction without times": ("id", "NULL", "1"),
    "copies of one row": ("0", "timestamp_ntz'2024-01-01'", "1"),
    "no junction": ("id", "time", "NULL"),
}


@pytest.mark.parametrize("hot", HOT_KEY_CASES.values(), ids=HOT_KEY_CASES)
def test_hot_key_is_split_across_chunks(spark, tmp_path, hot):
    total = 60_000
    spark.range(total).selectExpr(
        "id", "timestampadd(MINUTE, id, timestamp_ntz'2024-01-01') AS time"
    ).selectExpr(
        f"if(id % 3 = 0, {hot[0]}, id) AS reading_id",
        f"if(id % 3 = 0, {hot[1]}, time) AS date_time",
        f"if(id % 3 = 0, {hot[2]}, 2 + id % 500) AS junction",
        "5L AS vehicles",
    ).write.parquet(
        str(tmp_path / "readings.parquet")
    )
    readings = read_readings(spark, str(tmp_path))
    with settings(spark, {MIN_CHUNK_ROWS.key: 100}):
        chunked_df = split_into_chunks(
            readings, junction_series(readings), reach=6
        ).rows
    assert (
        chunked_df.groupBy("junction", CHUNK).count().agg(F.max("count")).first()[0]
        < total / 20
    )
    assert chunked_df.where(~F.col(OVERLAP)).count() == total
    assert chunked_df.count() < total * 1.03


def test_chunked_history_shuffles_once(stressed, awkward_dir):
    plan = get_executed_plan(with_history(read_readings(stressed, awkward_dir)))
    assert "_bounds" in plan and plan.count("Exchange hashpartitioning") == 1


def row_shuffles(plan: str) -> int:
    """Count the hash exchanges whose input is not pre-aggregated or limited per group."""
    inputs = re.findall(r"Exchange hashpartitioning.*\n(?:.*Project .*\n)?(.*)", plan)
    return sum(
        not re.search("Aggregate|WindowGroupLimit|_age", child_node)
        for child_node in inputs
    )


def test_chunked_recorded_history_shuffles_rows_once(stressed, awkward_dir):
    tables_before = list_scratch_tables(stressed)
    plan = get_executed_plan(requests_with_recorded_history(stressed, awkward_dir))
    assert (
        "_bounds" in plan
        and row_shuffles(plan) == 1
        and list_scratch_tables(stressed) == tables_before
    )


def test_chunked_filled_features_shuffle_rows_once(stressed, awkward_dir, monkeypatch):
    plans = []

    def materialize_spy(df, purpose):
        plans.append(get_executed_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr("roadpulse.operators.series.materialize", materialize_spy)
    final_plan = get_executed_plan(
        full_features(read_readings(stressed, awkward_dir)).rows
    )
    assert "_bounds" in plans[0] and list(map(row_shuffles, [*plans, final_plan])) == [
        1,
        0,
    ]


def test_series_with_composite_key(stressed):
    df = stressed.range(400).selectExpr(
        "id", "if(id % 2 = 0, 'a', 'b') AS x", "if(id % 4 < 3, 0, id) AS y"
    )
    actual = with_series_columns(
        df, SeriesSpec(("x", "y"), ("id",)), folds={"n": running_sum(F.lit(1))}
    )
    assert_same_rows(
        actual, df.selectExpr("*", "sum(1) OVER (PARTITION BY x, y ORDER BY id) AS n")
    )


def test_get_last_n_rows_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr(
        "id", "nullif(id % 3, 2) AS key", "nullif(id, 0) AS time"
    )
    latest_df = get_last_n_rows(df, SERIES, 2)
    assert collect_tuples(latest_df.select("key", "id"), "key", "id") == [
        (0, 0),
        (0, 99),
        (1, 94),
        (1, 97),
    ]
    assert "Partial" in get_executed_plan(latest_df).split("Exchange")[1]


def test_asof_join_matches_latest_event_at_or_before_each_probe(stressed):
    events = [
        (key, time, 100 * time + tie)
        for key in (1, 2)
        for time in range(10, 50, 10)
        for tie in range(3)
    ]
    probes = [
        (key, time) for key in (1, 3, None) for time in (None, *range(5, 60, 5))
    ] + [(1, 20)] * 40
    matched_df = asof_join(
        create_small_df(
            stressed,
            [(i, *probe) for i, probe in enumerate(probes)],
            "id int, key int, time int",
        ),
        create_small_df(
            stressed,
            [*events, (1, None, -1), (None, 10, -2)],
            "key int, time int, event int",
        ),
        "key",
        "time",
        "id",
        ("event",),
    )
    expected = [
        max((e for k, t, e in events if k == key and time and t <= time), default=None)
        for key, time in probes
    ]
    assert collect_tuples(matched_df.select("id", "match.event"), "id") == list(
        enumerate(expected)
    )
