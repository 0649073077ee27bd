"""Error metrics for past training runs, computed from the score log, and a baseline to compare them against.

Rows with a non-finite label or prediction are excluded. Rows are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.grading import format_report, mae_grade
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.metrics import (
    METRICS,
    METRICS_REPORT,
    cv_summary,
    filter_finite_scores,
    regression_metrics,
)
from roadpulse.operators.splits import TEST, TRAIN, stable_split
from roadpulse.plans.density import LABEL, with_calendar, with_density
from roadpulse.plans.features import TEST_SHARE
from roadpulse.plans.history import READING_KEYS
from roadpulse.sources.scratch import materialize
from roadpulse.sources.tables import read_table

CROSS_VALIDATION = "cv"


def _read_logged_scores(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    return filter_finite_scores(read_table(spark, data_dir, "score_log")).filter(
        F.col("split").isin(*splits)
    )


def regression_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's test metrics with a grade and a formatted report line."""
    return regression_metrics(
        _read_logged_scores(spark, data_dir, TEST), ["run_name"]
    ).select(
        "run_name",
        "n",
        *METRICS,
        mae_grade(F.col("mae")).alias("grade"),
        format_report(METRICS_REPORT).alias("report"),
    )


def train_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's training and test metrics side by side to help detect overfitting."""
    split_metrics = regression_metrics(
        _read_logged_scores(spark, data_dir, TRAIN, TEST), ["run_name", "split"]
    )
    pivoted_metrics = split_metrics.groupBy("run_name").agg(
        *(
            F.max(F.when(F.col("split") == split, F.col(name))).alias(f"{split}_{name}")
            for name in ("n", *METRICS)
            for split in (TRAIN, TEST)
        )
    )
    runs = read_table(spark, data_dir, "score_log").select("run_name").distinct()
    return runs.join(pivoted_metrics, "run_name", "left").fillna(
        0, ["train_n", "test_n"]
    )


def cv_fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each run's metrics across cross-validation folds."""
    cv_scores = _read_logged_scores(spark, data_dir, CROSS_VALIDATION).dropna(
        subset="fold"
    )
    return cv_summary(regression_metrics(cv_scores, ["run_name", "fold"]), ["run_name"])


def junction_error_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each run's holdout error per junction to show where a model performs poorly."""
    holdout_scores = _read_logged_scores(
        spark, data_dir, TEST, CROSS_VALIDATION
    ).dropna(subset="junction")
    metrics = regression_metrics(holdout_scores, ["run_name", "junction"])
    return metrics.select(
        "run_name",
        "junction",
        "n",
        "mae",
        "rmse",
        mae_grade(F.col("mae")).alias("grade"),
    )


def slot_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train/test metrics for a baseline that predicts the mean training density per junction and time slot.

    Groups with no training rows fall back to the global training mean.
    """
    labelled_df = with_calendar(
        with_density(read_table(spark, data_dir, "readings"))
    ).dropna(subset=LABEL)
    df = stable_split(labelled_df, READING_KEYS, TEST_SHARE)
    slot_keys = ["junction", "time_slot"]
    train_stats = (
        df.filter(F.col("split") == TRAIN)
        .groupBy(slot_keys)
        .agg(F.avg(LABEL).alias("mean"), F.count("*").alias("n"))
    )
    slot_means = materialize(train_stats, "slot-means")
    global_mean = slot_means.agg(
        F.sum(F.col("mean") * F.col("n")) / F.sum("n")
    ).first()[0]
    predictions = lookup_join(df, slot_means.drop("n"), slot_keys).withColumn(
        "prediction", F.coalesce("mean", F.lit(global_mean))
    )
    return regression_metrics(predictions, ["split"], LABEL).select(
        "split", "n", *METRICS
    )
