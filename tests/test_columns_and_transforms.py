from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import columns, transforms
from roadpulse.operators.profile import head, null_counts
from roadpulse.operators.transforms import MedianImputer, MinMaxScaler
from roadpulse.plans import features
from roadpulse.plans.history import HISTORY_FEATURES
from roadpulse.sources.outputs import read_output
from roadpulse.sources.tables import SCHEMAS, read_readings, create_small_df
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def rows(spark):
    values = [
        (1, 1.0, 7, None),
        (2, 2.0, 7, None),
        (3, 3.0, None, None),
        (4, 10.0, 7, None),
        (5, math.nan, 7, None),
    ]
    return create_small_df(spark, values, "id int, x double, flat int, void int")


def test_unknown_columns_raise_unless_optional(rows):
    for operator in (columns.select_columns, columns.drop_columns):
        with pytest.raises(ValueError, match="typo"):
            operator(rows, ["x", "typo"])
    assert columns.drop_if_present(rows, ["id", "typo"]).columns == [
        "x",
        "flat",
        "void",
    ]


def test_label_cannot_be_selected_as_feature(rows):
    assert columns.select_features_and_label(rows, "x", ["id"]).columns == [
        "id",
        "flat",
        "void",
        "x",
    ]
    with pytest.raises(ValueError, match="label"):
        columns.select_features_and_label(rows, "x", features=["flat", "X"])


def test_cyclic_encode_is_idempotent(rows):
    encoded_df = columns.cyclic_encode(rows.select("id"), "id", 4)
    assert collect_tuples(columns.cyclic_encode(encoded_df, "id", 4))[:2] == [
        (1.0, 0.0),
        (0.0, -1.0),
    ]


def test_nan_counts_as_missing(rows):
    assert collect_tuples(null_counts(rows)) == [
        ("id", 0, 5),
        ("x", 1, 4),
        ("flat", 1, 4),
        ("void", 5, 0),
    ]


def test_head_returns_first_rows_with_row_numbers(rows):
    assert collect_tuples(
        head(rows.select("flat", "id").repartition(3), ["id"], 3)
    ) == [(1, 7, 1), (2, 7, 2), (3, None, 3)]


def test_median_imputer_round_trips_through_dataframe(spark, rows):
    imputer = MedianImputer.from_frame(
        MedianImputer.fit(rows, ["x", "flat", "void"]).to_frame(spark)
    )
    assert imputer.medians == {"x": 2.5, "flat": 7.0, "void": None}
    assert collect_tuples(imputer.transform(rows).filter("id IN (3, 5)"), "id") == [
        (3, 3.0, 7.0, None),
        (5, 2.5, 7.0, None),
    ]


def test_scaler_does_not_clip_and_maps_constant_column_to_zero(spark, rows):
    scaler = MinMaxScaler.from_frame(
        MinMaxScaler.fit(rows.filter("id <> 4"), ["x", "flat", "void"]).to_frame(spark)
    )
    assert collect_tuples(scaler.transform(rows).filter("id IN (2, 4)"), "id") == [
        (2, 0.5, 0.0, None),
        (4, 4.5, 0.0, None),
    ]


def test_one_hot_drops_first_category(spark):
    categories_df = create_small_df(
        spark, [(1, "b"), (2, "B"), (3, None), (4, "c")], "id int, kind string"
    )
    encoded_df = transforms.one_hot_encode(categories_df, "kind")
    assert encoded_df.columns == ["id", "kind_b", "kind_c"]
    assert collect_tuples(encoded_df, "id") == [
        (1, 1, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 1),
    ]
    assert (
        transforms.one_hot_long(categories_df.filter("id > 2"), "kind", ["id"]).count()
        == 0
    )


def test_high_cardinality_one_hot_requires_long_format(spark):
    categories_df = spark.range(1_500).withColumn("kind", F.col("id").cast("string"))
    with pytest.raises(ValueError, match="one_hot_long"):
        transforms.one_hot_encode(categories_df, "kind")
    totals_df = transforms.one_hot_long(categories_df, "kind", ["id"]).agg(
        F.count("*"), F.sum("indicator")
    )
    assert collect_tuples(totals_df) == [(1_500 * 1_499, 1_499)]


def test_feature_table_matches_hand_computed_values(spark):
    friday = datetime(2024, 1, 5, 20)
    monday = datetime(2024, 1, 8)
    readings = [
        (friday + timedelta(hours=step), 1, 10 * (step + 1)) for step in range(8)
    ]
    readings += [
        (monday.replace(hour=hour), 2, vehicles)
        for hour, vehicles in ((5, 4), (6, 8), (9, 2))
    ]
    table = features.full_features(
        create_small_df(
            spark, [(i, *row) for i, row in enumerate(readings)], SCHEMAS["readings"]
        )
    )
    assert [table.fill.medians[name] for name in HISTORY_FEATURES] == [
        20,
        15,
        10,
        35,
        45,
    ]

    ranges = table.scaling.ranges
    unscaled_cols = (
        F.col(name) * (ranges[name][1] - ranges[name][0]) + ranges[name][0]
        for name in ("density", *HISTORY_FEATURES)
    )
    actual = collect_tuples(
        table.rows.select("reading_id", "is_weekend", "time_slot", *unscaled_cols),
        "reading_id",
    )
    assert actual[0] == pytest.approx((0, 0, 6, 0.125, 10, 10, 10, 35, 45))
    assert actual[7] == pytest.approx((7, 1, 1, 1.0, 70, 50, 20, 75, 55))
    assert actual[10] == pytest.approx((10, 0, 3, 0.25, 8, 15, 10, 5, 45))


def test_full_feature_table_is_written_with_fitted_statistics(
    spark, awkward_dir, tmp_path
):
    written_df = features.feature_table_full(spark, awkward_dir, str(tmp_path))
    stored = features.FeatureTable.read(spark, str(tmp_path))
    recomputed = features.full_features(read_readings(spark, awkward_dir))
    assert (stored.fill, stored.scaling) == (recomputed.fill, recomputed.scaling)
    assert_same_rows(stored.rows, written_df)
    assert {
        row.nulls for row in read_output(spark, str(tmp_path), "nulls_left").collect()
    } == {0}


def test_train_and_test_sets_share_columns_and_reject_label_as_feature(
    spark, awkward_dir, tmp_path
):
    features.feature_table_final(spark, awkward_dir, str(tmp_path))
    train_df, test_df = (
        read_output(spark, str(tmp_path), split) for split in ("train", "test")
    )
    assert (
        train_df.columns
        == test_df.columns
        == ["reading_id", "split", *features.FINAL_FEATURES, "density"]
    )
    with pytest.raises(ValueError, match="label"):
        features.write_final_sets(
            read_readings(spark, awkward_dir),
            str(tmp_path),
            [*features.FINAL_FEATURES, "density"],
        )
