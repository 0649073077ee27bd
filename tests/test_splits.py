from __future__ import annotations

import math

import pandas as pd
import pytest

from roadpulse.operators import splits
from roadpulse.operators.splits import (
    exact_split,
    kfold_contiguous,
    kfold_shuffled,
    number_duplicates,
    materialize_folds,
)
from roadpulse.plans import splitting
from roadpulse.session import GROUPED_ROWS, MIN_CHUNK_ROWS, RANKED_ROWS
from roadpulse.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    list_scratch_tables,
    settings,
    collect_tuples,
)


@pytest.mark.parametrize("n", [0, 3, 12, 203])
def test_remainder_rows_go_to_first_folds(stressed, n):
    sizes = [n // 5 + (fold < n % 5) for fold in range(5)]
    expected = [fold for fold, size in enumerate(sizes, 1) for _ in range(size)]
    assert collect_tuples(kfold_contiguous(stressed.range(n), ["id"]), "id") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("n", [1, 10, 101])
def test_holdout_sizes_round_up_without_floating_point_error(stressed, n):
    split_pdf = exact_split(
        stressed.range(n), {"a": 0.3, "b": 0.2, "c": 0.7, "d": 1}, ["id"]
    ).toPandas()
    assert (split_pdf[list("abcd")] == "test").sum().tolist() == [
        -(-tenths * n // 10) for tenths in (3, 2, 7, 10)
    ]


def test_duplicates_are_numbered_from_zero(stressed):
    df = stressed.range(50).selectExpr(
        "CASE WHEN id < 47 THEN NULL WHEN id < 49 THEN 1 ELSE 2 END AS x"
    )
    assert collect_tuples(number_duplicates(df, "copy"), "x", "copy") == [
        *((None, i) for i in range(47)),
        (1, 0),
        (1, 1),
        (2, 0),
    ]


def test_duplicates_are_distributed_evenly_across_folds(stressed):
    folds_df = kfold_shuffled(
        stressed.range(3_000).selectExpr("greatest(id, 1000) AS x")
    )
    fractions = (
        folds_df.where("x = 1000").toPandas()["fold"].value_counts(normalize=True)
    )
    assert fractions.tolist() == pytest.approx([0.2] * 5, abs=0.05)


def test_fold_assignment_depends_on_seed_but_not_data_layout(
    spark, awkward_dir, request
):
    readings = read_table(spark, awkward_dir, "readings")
    baseline = kfold_shuffled(readings).toArrow()
    request.getfixturevalue("stressed")
    assert_same_rows(
        kfold_shuffled(readings.orderBy("vehicles").repartition(7)), baseline
    )
    with pytest.raises(AssertionError):
        assert_same_rows(kfold_shuffled(readings, seed=1), baseline)


def large_groups(pdf: pd.DataFrame):
    months = pdf["date_time"].dt.to_period("M")
    id_ranges = pd.qcut(pdf["reading_id"], 8, labels=False)
    for group_key in (pdf["junction"], months, id_ranges):
        yield from (group for _, group in pdf.groupby(group_key) if len(group) >= 500)


def test_exact_splits_of_readings_have_expected_sizes_and_are_unbiased(
    spark, larger_sample_dir
):
    split_df = splitting.train_test_split_exact(spark, larger_sample_dir)
    readings = read_table(spark, larger_sample_dir, "readings")
    assert_same_rows(split_df.drop("split_20", "split_30"), readings.drop("vehicles"))
    pdf = split_df.toPandas()
    for name, tenths in (("split_20", 2), ("split_30", 3)):
        assert (pdf[name] == "test").sum() == math.ceil(tenths * len(pdf) / 10)
        assert all(
            abs((group[name] == "test").mean() - tenths / 10) < 0.08
            for group in large_groups(pdf)
        )


def test_shuffled_folds_of_readings_have_expected_sizes_and_are_unbiased(
    spark, larger_sample_dir
):
    pdf = splitting.folds_shuffled(spark, larger_sample_dir).toPandas()
    assert pdf["fold"].value_counts().sort_index().tolist() == [
        len(pdf) // 5 + (i < len(pdf) % 5) for i in range(5)
    ]
    holdout_pdf = (
        splitting.train_test_split_exact(spark, larger_sample_dir)
        .where("split_20 = 'test'")
        .toPandas()
    )
    for group in (
        *large_groups(pdf),
        pdf[pdf["reading_id"].isin(holdout_pdf["reading_id"])],
    ):
        assert group["fold"].value_counts(normalize=True).tolist() == pytest.approx(
            [0.2] * 5, abs=0.08
        )


@pytest.mark.parametrize("n", [0, 3, 203])
def test_materialized_folds_are_exact_deterministic_and_written_once(stressed, n):
    df = stressed.range(n).selectExpr("if(id % 3 = 0, 0, id) AS x")
    n_tables_before = len(list_scratch_tables(stressed))
    folds_df = materialize_folds(df)
    assert len(
        list_scratch_tables(stressed)
    ) == n_tables_before + 1 and "Exchange" not in get_executed_plan(folds_df)
    sizes = [(fold + 1, n // 5 + (fold < n % 5)) for fold in range(min(n, 5))]
    assert collect_tuples(folds_df.groupBy("fold").count(), "fold") == sizes
    assert_same_rows(folds_df, materialize_folds(df.repartition(3)))


def test_reading_materialized_folds_avoids_per_row_arrays(spark):
    folds_df = materialize_folds(spark.range(23).selectExpr("id % 2 AS x"))
    assert "array(" not in get_executed_plan(folds_df)
    assert collect_tuples(folds_df.groupBy("fold").count(), "fold") == [
        (1, 5),
        (2, 5),
        (3, 5),
        (4, 4),
        (5, 4),
    ]


def test_duplicate_counting_uses_small_partitions_without_changing_folds(spark):
    df = spark.range(0, 2_000, numPartitions=1).selectExpr("nullif(id % 1500, 7) AS x")
    expected = kfold_shuffled(df).toArrow()
    with settings(spark, {GROUPED_ROWS.key: 100}):
        assert number_duplicates(df, "copy").rdd.glom().map(len).max() < 150
        assert_same_rows(kfold_shuffled(df), expected)


def test_exact_split_is_unchanged_by_partitioned_duplicate_counting(stressed):
    df = stressed.range(1_000).selectExpr("nullif(least(id div 2, 300), 7) AS x")
    expected = exact_split(df, {"a": 0.2, "b": 0.3}).toArrow()
    with settings(stressed, {GROUPED_ROWS.key: 100}):
        assert_same_rows(exact_split(df, {"a": 0.2, "b": 0.3}), expected)


@pytest.mark.parametrize("n", [4_000, 8_000])
def test_exact_split_ranked_row_count_is_independent_of_table_size(spark, n):
    df = spark.range(n)
    expected = exact_split(df, {"a": 0.2}, ["id"]).toArrow()
    with settings(spark, {MIN_CHUNK_ROWS.key: 8, RANKED_ROWS.key: 50}):
        _, ranked_df, _ = splits._rank_boundary_chunks(
            df, ["id"], lambda total: [total // 5]
        )
        assert ranked_df.count() == 50
        assert_same_rows(exact_split(df, {"a": 0.2}, ["id"]), expected)
