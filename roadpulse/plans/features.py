"""Feature engineering pipeline that builds training tables from readings.

Each step depends on the previous one, so the order is fixed: derive features, fill nulls within each junction,
impute with global medians, then scale. Peaks, medians and ranges are computed on all rows before any split, and
the features include the current vehicle count. Because of this leakage, errors on these tables measure fit
rather than forecast accuracy. For forecasting, see :mod:`roadpulse.plans.forecast`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.calendar import HOURS_PER_DAY
from roadpulse.functions.draws import assign_category
from roadpulse.operators.columns import (
    cyclic_encode,
    drop_columns,
    select_features_and_label,
    add_interactions,
)
from roadpulse.operators.profile import aggregate_to_rows, null_counts
from roadpulse.operators.quantiles import describe
from roadpulse.operators.series import (
    SeriesAggregate,
    with_series_columns,
    last_non_null,
    next_non_null,
    series_max,
)
from roadpulse.operators.splits import TEST, TRAIN, stable_split
from roadpulse.operators.transforms import (
    MedianImputer,
    MinMaxScaler,
    fit_imputer_and_scaler,
    one_hot_encode,
)
from roadpulse.plans.density import (
    LABEL,
    PEAK,
    density_ratio,
    with_calendar,
    with_density,
)
from roadpulse.plans.history import (
    HISTORY_FEATURES,
    LAGS,
    MOVING_AVERAGES,
    READING_KEYS,
    history_columns,
    junction_series,
)
from roadpulse.sources.outputs import read_output, write_output
from roadpulse.sources.scratch import materialized, scratch_path, scratch_scope
from roadpulse.sources.tables import READING_COLUMNS, read_readings, read_table

# Weather is not recorded. It is assigned at random, which gives a noise baseline for feature importance.
WEATHER_CATEGORIES = ("Sunny", "Rainy", "Cloudy")
INTERACTION_FEATURES = {
    "vehicles_timeslot": ("vehicles", "time_slot"),
    "vehicles_weekend": ("vehicles", "is_weekend"),
}
CYCLIC_HOUR_FEATURES = ("hour_sin", "hour_cos")


def _exclude_features(features: Sequence[str], *excluded: str) -> tuple[str, ...]:
    return tuple(name for name in features if name not in excluded)


# Feature sets, from the widest to the final selection. Each lists its columns in model input order.
BASE_FEATURES = (
    "junction",
    "vehicles",
    "hour",
    "day_of_week",
    "month",
    "is_weekend",
    "time_slot",
    "weather_rainy",
    "weather_sunny",
)
FULL_FEATURES = (*BASE_FEATURES, *HISTORY_FEATURES, *INTERACTION_FEATURES)
NON_SERVING_FEATURES = (
    "day_of_week",
    "month",
    "weather_rainy",
    "weather_sunny",
    "vehicles_weekend",
)
SERVING_FEATURES = _exclude_features(FULL_FEATURES, *NON_SERVING_FEATURES)
PRUNED_FEATURES = _exclude_features(
    SERVING_FEATURES, "vehicles", "lag_vehicles_1h", "moving_avg_2h"
)
CYCLIC_FEATURES = (*_exclude_features(PRUNED_FEATURES, "hour"), *CYCLIC_HOUR_FEATURES)
FINAL_FEATURES = _exclude_features(CYCLIC_FEATURES, "moving_avg_6h")

SCALED_COLUMNS = ("vehicles", *HISTORY_FEATURES, *INTERACTION_FEATURES, LABEL)
NULLABLE_COLUMNS = ("junction", "hour", "day_of_week", "month", *SCALED_COLUMNS)

# Test set fractions for the base model and for all later models, respectively.
BASE_TEST_SHARE = 0.3
TEST_SHARE = 0.2


@dataclass(frozen=True)
class FeatureTable:
    """Imputed and scaled ``FULL_FEATURES`` and label, with the fitted statistics that scoring must reuse.

    ``keys`` identify a row and are never used as features.
    """

    rows: DataFrame
    keys: Sequence[str]
    fill: MedianImputer
    scaling: MinMaxScaler

    def with_split(self) -> DataFrame:
        return stable_split(self.rows, self.keys, TEST_SHARE)

    def write(self, output_dir: str, rows: DataFrame | None = None) -> DataFrame:
        """Write ``medians``, ``ranges`` and ``features``. Pass ``rows`` to write a derived table as ``features``."""
        spark = self.rows.sparkSession
        write_output(self.fill.to_frame(spark), output_dir, "medians")
        write_output(self.scaling.to_frame(spark), output_dir, "ranges")
        return write_output(self.rows if rows is None else rows, output_dir, "features")

    @classmethod
    def read(
        cls, spark: SparkSession, output_dir: str, keys: Sequence[str] = READING_KEYS
    ) -> FeatureTable:
        df, medians, ranges = (
            read_output(spark, output_dir, name)
            for name in ("features", "medians", "ranges")
        )
        return cls(
            df, keys, MedianImputer.from_frame(medians), MinMaxScaler.from_frame(ranges)
        )


def with_weather(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    categories = [category.lower() for category in WEATHER_CATEGORIES]
    return one_hot_encode(
        rows.withColumn("weather", assign_category(keys, categories, "weather")),
        "weather",
        categories,
    )


def encode_hour(rows: DataFrame) -> DataFrame:
    """Replace ``hour`` with ``hour_sin`` and ``hour_cos``, unless it is already encoded."""
    return cyclic_encode(rows, "hour", HOURS_PER_DAY)


def with_cyclic_hour(rows: DataFrame) -> DataFrame:
    """Add ``hour_sin`` and ``hour_cos`` but keep ``hour``, for tables shared by several feature sets."""
    return encode_hour(rows.withColumn("_hour", F.col("hour"))).withColumnRenamed(
        "_hour", "hour"
    )


def base_features(readings: DataFrame, keys: Sequence[str] = READING_KEYS) -> DataFrame:
    """Return ``keys``, ``BASE_FEATURES`` and the label, without imputing, scaling or sorting."""
    return select_features_and_label(
        with_weather(with_calendar(with_density(readings)), keys),
        LABEL,
        keys,
        BASE_FEATURES,
    )


def build_raw_features(
    readings: DataFrame, keys: Sequence[str] = READING_KEYS
) -> DataFrame:
    """Add ``FULL_FEATURES`` and the label to the readings, without imputation."""
    return _with_derived_features(_with_history_and_peak(readings, keys, {}), keys)


def full_features(
    readings: DataFrame, keys: Sequence[str] = READING_KEYS
) -> FeatureTable:
    """Build the full feature table with one shuffle of the readings and one pass to fit its statistics."""
    stored_cols = [*keys, "date_time", "junction", "vehicles", PEAK, *HISTORY_FEATURES]
    history = _with_history_and_peak(
        readings, keys, _history_fill_aggregates(), stored_cols
    )
    unscaled_df = select_features_and_label(
        _with_derived_features(history, keys), LABEL, keys, FULL_FEATURES
    )
    imputer, scaler = fit_imputer_and_scaler(
        unscaled_df, NULLABLE_COLUMNS, SCALED_COLUMNS
    )
    return FeatureTable(
        scaler.transform(imputer.transform(unscaled_df)), keys, imputer, scaler
    )


def final_features(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str] = FINAL_FEATURES
) -> DataFrame:
    """Cyclically encode the hour and select ``features`` from a full feature table that has a ``split`` column."""
    return select_features_and_label(
        encode_hour(drop_columns(rows, NON_SERVING_FEATURES)),
        LABEL,
        [*keys, "split"],
        features,
    )


def _history_fill_aggregates() -> dict[str, SeriesAggregate]:
    return {name: next_non_null(name) for name in LAGS} | {
        name: last_non_null(name) for name in MOVING_AVERAGES
    }


def _with_history_and_peak(
    readings: DataFrame,
    keys: Sequence[str],
    fill_aggs: dict[str, SeriesAggregate],
    stored: Sequence[str] = (),
) -> DataFrame:
    aggregates = {PEAK: series_max(F.col("vehicles")), **fill_aggs}
    return with_series_columns(
        readings, junction_series(readings, keys), history_columns(), aggregates, stored
    )


def _with_derived_features(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the row-level features. They are computed after the shuffle to keep the shuffled rows narrow."""
    return add_interactions(
        with_weather(with_calendar(history), keys), INTERACTION_FEATURES
    ).withColumn(LABEL, density_ratio())


@scratch_scope()
def write_full_features(readings: DataFrame, output_dir: str) -> DataFrame:
    """Write the full feature table, its medians and ranges, and ``nulls_left`` (null counts after imputation)."""
    features_df = full_features(readings).write(output_dir)
    write_output(null_counts(features_df), output_dir, "nulls_left")
    return features_df


@scratch_scope()
def write_final_sets(
    readings: DataFrame, output_dir: str, features: Sequence[str] = FINAL_FEATURES
) -> DataFrame:
    """Write the ``train`` and ``test`` tables with the same schema and return their union."""
    df = final_features(full_features(readings).with_split(), READING_KEYS, features)
    train, test = (
        write_output(df.filter(F.col("split") == split), output_dir, split)
        for split in (TRAIN, TEST)
    )
    return train.union(test)


def feature_table_base(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the base training table: calendar features, weather indicators and the label."""
    features_df = base_features(read_table(spark, data_dir, "readings"))
    return write_output(
        features_df, output_dir or scratch_path(spark, "base-features"), "features"
    )


def feature_table_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the imputed and scaled sixteen-feature training table and the statistics needed for scoring."""
    return write_full_features(
        read_readings(spark, data_dir),
        output_dir or scratch_path(spark, "full-features"),
    )


def feature_table_final(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the final model's training and test sets: eight features and the label."""
    return write_final_sets(
        read_readings(spark, data_dir),
        output_dir or scratch_path(spark, "final-features"),
    )


@materialized
def feature_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per feature before filling, after filling within junctions and after median imputation.

    The first two stages are counted in one pass. The third is derived from the second, because median
    imputation fills every null in a column that has at least one value.
    """
    filled_names = {name: f"{name}_filled" for name in HISTORY_FEATURES}
    fill_aggs = {
        filled_names[name]: agg for name, agg in _history_fill_aggregates().items()
    }
    stored_cols = [*READING_COLUMNS, PEAK, *HISTORY_FEATURES, *fill_aggs]
    df = _with_derived_features(
        _with_history_and_peak(
            read_readings(spark, data_dir), READING_KEYS, fill_aggs, stored_cols
        ),
        READING_KEYS,
    )
    total, count_exprs = F.count("*"), []
    for name in (*FULL_FEATURES, LABEL):
        series_filled_count = F.count(filled_names.get(name, name))
        stage_counts = {
            "raw": F.count(name),
            "series_filled": series_filled_count,
            "median_filled": F.when(series_filled_count > 0, total).otherwise(0),
        }
        count_exprs.append({"column_name": F.lit(name), "total": total, **stage_counts})
    counts = aggregate_to_rows(df, count_exprs).unpivot(
        ["column_name", "total"], None, "stage", "non_nulls"
    )
    return counts.selectExpr(
        "stage", "column_name", "total - non_nulls AS nulls", "non_nulls"
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of each feature and the label before imputation.

    Use this to inspect the input to imputation and scaling, e.g. to spot a sensor fault value that inflates a range.
    """
    return describe(
        build_raw_features(read_readings(spark, data_dir)), [*FULL_FEATURES, LABEL]
    )


def minmax_scale_on_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a min-max scaler on the training rows only, save its ranges, and apply the saved ranges to all rows."""
    df = stable_split(
        with_density(read_table(spark, data_dir, "readings")), READING_KEYS, TEST_SHARE
    )
    scaler = MinMaxScaler.fit(df.filter(F.col("split") == TRAIN), ["vehicles", LABEL])
    ranges_df = write_output(
        scaler.to_frame(spark), output_dir or scratch_path(spark, "scaling"), "ranges"
    )
    scaled_df = MinMaxScaler.from_frame(ranges_df).transform(df)
    return scaled_df.selectExpr(
        "reading_id",
        "split",
        "vehicles AS scaled_vehicles",
        "density AS scaled_density",
    )
