"""Train, validate and publish the density models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.grading import mae_grade
from roadpulse.models.boosting import fit_boosted_from_table
from roadpulse.models.ensemble import LEAF, ModelInput, TreeModel
from roadpulse.models.exact import fit_exact
from roadpulse.models.importance import importance_by_gain, importance_by_splits
from roadpulse.models.settings import BoostingSettings
from roadpulse.models.store import load_model, save_model
from roadpulse.models.validation import cross_validate, staged_errors
from roadpulse.operators.metrics import (
    METRICS,
    cv_summary,
    fold_scores,
    regression_metrics,
)
from roadpulse.operators.splits import TEST, TRAIN, stable_split, materialize_folds
from roadpulse.plans.density import LABEL
from roadpulse.plans.features import (
    BASE_FEATURES,
    BASE_TEST_SHARE,
    FINAL_FEATURES,
    FULL_FEATURES,
    SERVING_FEATURES,
    base_features,
    final_features,
    full_features,
)
from roadpulse.plans.history import READING_KEYS
from roadpulse.plans.requests import validate
from roadpulse.plans.scoring import predict_requests
from roadpulse.session import NUMERIC_PARQUET_CONF, session_defaults
from roadpulse.sources.folders import join_path
from roadpulse.sources.outputs import write_output
from roadpulse.sources.scratch import materialize, scratch_path, scratch_scope
from roadpulse.sources.tables import read_readings, read_table, create_small_df

NUM_FOLDS = 5

_CURVE_SCHEMA = (
    "n_trees int, train_n bigint, test_n bigint, train_mae double, test_mae double, train_rmse double, "
    "test_rmse double, is_best boolean"
)
_SCORED_SCHEMA = "request_id bigint, scaled_vehicles double, density_before_save double, density double, band string"


@dataclass(frozen=True)
class ModelPreset:
    """The feature set and boosting hyperparameters for a density model."""

    features: tuple[str, ...]
    settings: BoostingSettings

    def fit(self, rows: DataFrame, keys: Sequence[str] = READING_KEYS) -> TreeModel:
        """Fit on the training split. ``rows`` is scanned three times, so it should be materialized."""
        return fit_boosted_from_table(
            rows.filter(F.col("split") == TRAIN),
            self.features,
            LABEL,
            self.settings,
            keys,
        ).model

    def unfitted(self) -> TreeModel:
        """Return a model with no trees, used to give empty results the correct schema."""
        return TreeModel(tuple(map(ModelInput, self.features)), (), 0.0)

    def fit_unless_empty(self, rows: DataFrame) -> TreeModel:
        """Call :meth:`fit`, or fall back to :meth:`unfitted` if ``rows`` is empty."""
        return self.unfitted() if rows.isEmpty() else self.fit(rows)

    def cross_validate(
        self, rows: DataFrame, keys: Sequence[str] = READING_KEYS
    ) -> DataFrame:
        """Run shuffled five-fold cross-validation on the training split and return per-fold metrics."""
        train_df = rows.filter(F.col("split") == TRAIN).select(
            *keys, *self.features, LABEL
        )
        folds = materialize_folds(train_df, NUM_FOLDS, self.settings.seed)
        return cross_validate(
            folds, self.features, LABEL, self.settings, NUM_FOLDS, keys
        )


# Presets in experiment order. Only non-default hyperparameters are specified.
PRESETS = {
    "first": ModelPreset(
        BASE_FEATURES,
        BoostingSettings(
            trees=50, learning_rate=0.05, max_depth=4, row_share=0.8, feature_share=0.8
        ),
    ),
    "screening": ModelPreset(FULL_FEATURES, BoostingSettings()),
    "plain": ModelPreset(SERVING_FEATURES, BoostingSettings(learning_rate=0.1)),
    "regularized": ModelPreset(
        SERVING_FEATURES,
        BoostingSettings(
            learning_rate=0.1,
            max_depth=4,
            row_share=0.8,
            feature_share=0.8,
            l1=0.1,
            l2=0.1,
        ),
    ),
    "final": ModelPreset(FINAL_FEATURES, BoostingSettings(learning_rate=0.1)),
}

# The regularized model without subsampling or approximation, so that its error curve is reproducible.
EXACT_CURVE_PRESET = ModelPreset(
    ("vehicles", "hour", "day_of_week", "month"),
    replace(PRESETS["regularized"].settings, row_share=1.0, feature_share=1.0),
)


def evaluate(
    model: TreeModel,
    rows: DataFrame,
    output_dir: str,
    keys: Sequence[str] = READING_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Write and return ``predictions`` for all rows and graded ``metrics`` for each ``split``."""
    scored_df = model.predict(rows).select(
        *keys, "split", F.col(LABEL).alias("label"), "prediction"
    )
    predictions_df = write_output(scored_df, output_dir, "predictions")
    metrics_df = regression_metrics(predictions_df, ["split"]).select(
        "split",
        F.col("n").alias("n_rows"),
        "label_variance",
        *METRICS,
        mae_grade(F.col("mae")).alias("grade"),
    )
    return predictions_df, write_output(metrics_df, output_dir, "metrics")


def screen_features(features_df: DataFrame) -> DataFrame:
    """Fit the screening model on all rows, with no holdout set, and rank the features by split count."""
    model = PRESETS["screening"].fit_unless_empty(
        features_df.withColumn("split", F.lit(TRAIN))
    )
    return importance_by_splits(features_df.sparkSession, model)


def r2_by_fold(fold_metrics_df: DataFrame) -> DataFrame:
    """Return each fold's row counts and R2, with the unweighted mean R2 across folds."""
    n_rows, mean_r2 = fold_metrics_df.agg(F.sum("n"), F.avg("r2")).first()
    return fold_metrics_df.select(
        "fold",
        (n_rows - F.col("n")).alias("n_fit"),
        F.col("n").alias("n_held_out"),
        "r2",
        F.lit(mean_r2).cast("double").alias("mean_r2"),
    )


def scores_by_fold(fold_metrics_df: DataFrame) -> DataFrame:
    """Unpivot each fold's MAE, RMSE and R2, and join each metric's mean, spread and ``report`` text."""
    scores_df = fold_scores(
        fold_metrics_df.withColumnRenamed("n", "n_held_out"), ["fold", "n_held_out"]
    )
    return scores_df.join(cv_summary(fold_metrics_df).drop("folds"), "metric")


def train_and_predict(
    preset: ModelPreset, rows: DataFrame, output_dir: str | None
) -> DataFrame:
    """Fit and :func:`evaluate` a model, and return its predictions. Empty input writes two empty tables."""
    model = preset.fit_unless_empty(rows)
    predictions_df, _ = evaluate(
        model, rows, output_dir or scratch_path(rows.sparkSession, "model")
    )
    return predictions_df


def _load_full_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_features(read_readings(spark, data_dir)).with_split()


@scratch_scope()
def train_first_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the small, subsampled model on the base features and write its predictions and metrics."""
    labelled_df = base_features(read_table(spark, data_dir, "readings")).dropna(
        subset=LABEL
    )
    with session_defaults(spark, NUMERIC_PARQUET_CONF):
        features_df = materialize(
            stable_split(labelled_df, READING_KEYS, BASE_TEST_SHARE), "base-rows"
        )
    return train_and_predict(PRESETS["first"], features_df, output_dir)


@scratch_scope()
def train_plain_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the plain model on the serving features and write its predictions and metrics."""
    return train_and_predict(
        PRESETS["plain"], _load_full_features(spark, data_dir), output_dir
    )


@scratch_scope()
def train_regularized_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the serving features with L1/L2 regularization and subsampling, and write predictions and metrics."""
    return train_and_predict(
        PRESETS["regularized"], _load_full_features(spark, data_dir), output_dir
    )


@scratch_scope()
def train_final_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the final eight-feature model, and return its graded training and test metrics.

    For empty input, the result is empty and no model is saved, so any existing model is preserved.
    """
    output_dir = output_dir or scratch_path(spark, "final-model")
    feature_table = full_features(read_readings(spark, data_dir))
    features_df = final_features(feature_table.with_split(), READING_KEYS)
    model = PRESETS["final"].fit_unless_empty(features_df)
    if model.trees:
        save_model(
            spark,
            model.for_raw_inputs(feature_table.fill, feature_table.scaling, LABEL),
            join_path(output_dir, "model"),
        )
    _, metrics_df = evaluate(model, features_df, output_dir)
    return metrics_df


@scratch_scope()
def screen_features_by_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sixteen features by split count in a model fitted on all rows with default hyperparameters."""
    return screen_features(full_features(read_readings(spark, data_dir)).rows)


@scratch_scope()
def final_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the final model's eight features by their mean gain per split."""
    features_df = final_features(_load_full_features(spark, data_dir), READING_KEYS)
    return importance_by_gain(spark, PRESETS["final"].fit_unless_empty(features_df))


@scratch_scope()
def cross_validate_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the regularized model on five folds of the training split and return R2 per fold."""
    return r2_by_fold(
        PRESETS["regularized"].cross_validate(_load_full_features(spark, data_dir))
    )


@scratch_scope()
def cross_validate_final(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate the final model on five folds and return MAE, RMSE and R2 with their means and spreads."""
    fold_metrics_df = PRESETS["final"].cross_validate(
        final_features(_load_full_features(spark, data_dir), READING_KEYS)
    )
    write_output(
        cv_summary(fold_metrics_df),
        output_dir or scratch_path(spark, "validation"),
        "summary",
    )
    return scores_by_fold(fold_metrics_df).drop("report")


@scratch_scope()
def holdout_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's training and test error per boosting round, for tuning the number of trees.

    ``is_best`` marks the earliest round with the lowest test RMSE. The result is empty without training rows.
    """
    features_df = final_features(_load_full_features(spark, data_dir), READING_KEYS)
    has_training_rows = (
        not features_df.filter(F.col("split") == TRAIN).dropna(subset=LABEL).isEmpty()
    )
    stages = (
        staged_errors(PRESETS["final"].fit(features_df), features_df, LABEL).collect()
        if has_training_rows
        else []
    )
    train_metrics, test_metrics = (
        {stage.n_trees: stage for stage in stages if stage.split == split}
        for split in (TRAIN, TEST)
    )
    best_n_trees = min(
        sorted(test_metrics),
        key=lambda n_trees: test_metrics[n_trees].rmse,
        default=None,
    )
    empty_metrics = {"n": 0, "mae": None, "rmse": None}
    curve = [
        (
            n_trees,
            *(
                metrics[name]
                for name in empty_metrics
                for metrics in (
                    train_metrics[n_trees],
                    test_metrics.get(n_trees, empty_metrics),
                )
            ),
            n_trees == best_n_trees,
        )
        for n_trees in sorted(train_metrics)
    ]
    return create_small_df(spark, curve, _CURVE_SCHEMA)


@scratch_scope()
def exact_boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training error per round of exact greedy boosting, for tuning the number of trees."""
    features_df = base_features(read_table(spark, data_dir, "readings")).dropna(
        subset="hour"
    )
    fit_result = fit_exact(
        features_df, EXACT_CURVE_PRESET.features, LABEL, EXACT_CURVE_PRESET.settings
    )
    leaf_counts = [
        0,
        *(
            sum(node.feature == LEAF for node in tree)
            for tree in fit_result.model.trees
        ),
    ]
    return create_small_df(
        spark,
        zip(range(len(leaf_counts)), leaf_counts, fit_result.training_rmse),
        "round int, leaves int, rmse double",
    )


@scratch_scope()
def train_publish_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, publish and reload the plain model, then use it to score the valid requests.

    ``density_before_save`` comes from the in-memory model, to verify that the save/load round trip is lossless.
    With no training rows and no valid requests, the result is empty and any existing model is preserved. Raises
    an error if there are valid requests but no training rows, since no model can be fitted to score them.
    """
    output_dir = output_dir or scratch_path(spark, "published")
    feature_table = full_features(read_readings(spark, data_dir))
    validated_df = validate(
        read_table(spark, data_dir, "requests"),
        read_table(spark, data_dir, "junction_locations"),
    )
    valid_df = validated_df.filter("is_valid")
    if feature_table.rows.isEmpty() and valid_df.isEmpty():
        return write_output(
            create_small_df(spark, [], _SCORED_SCHEMA), output_dir, "scored"
        )

    trained_model = (
        PRESETS["plain"]
        .fit(feature_table.with_split())
        .for_raw_inputs(feature_table.fill, feature_table.scaling, LABEL)
    )
    save_model(spark, trained_model, join_path(output_dir, "model"))

    loaded_model = load_model(spark, join_path(output_dir, "model"))
    scored_df = predict_requests(valid_df, loaded_model).select(
        "request_id",
        loaded_model.inputs[loaded_model.feature_names.index("vehicles")]
        .prepared()
        .alias("scaled_vehicles"),
        trained_model.prediction().alias("density_before_save"),
        LABEL,
        "band",
    )
    return write_output(scored_df, output_dir, "scored")
