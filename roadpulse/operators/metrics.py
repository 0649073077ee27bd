"""Regression metrics. All aggregates are mergeable, so they work on skewed groups and in streaming queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.grading import format_report

METRICS = ("mae", "mse", "rmse", "r2")
FOLD_METRICS = ("mae", "rmse", "r2")

METRICS_REPORT = "MAE: {mae:4}, MSE: {mse:4}, RMSE: {rmse:4}, R2: {r2:4}"
FOLDS_REPORT = "{mean_score:5} ± {std_score:5}"


def filter_finite_scores(
    df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Keep rows whose label and prediction are both finite (not null, NaN or infinite)."""
    return df.filter((F.abs(label) < float("inf")) & (F.abs(prediction) < float("inf")))


def regression_metrics(
    df: DataFrame,
    group_by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute ``n``, ``label_variance``, ``mae``, ``mse``, ``rmse`` and ``r2`` per group in a single aggregation.

    R2 is 1 - mse / the population variance of the label. For a constant label it is 1 for a perfect fit and
    0 otherwise.
    """
    error = F.col(prediction) - F.col(label)
    mse = F.avg(error * error)
    is_constant = F.min(label) == F.max(label)
    variance = F.when(is_constant, 0.0).otherwise(F.var_pop(label))
    return (
        df.filter(error.isNotNull())
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("n"),
            variance.alias("label_variance"),
            F.avg(F.abs(error)).alias("mae"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            F.when(is_constant, (mse == 0).cast("double"))
            .otherwise(1 - F.try_divide(mse, variance))
            .alias("r2"),
        )
    )


def fold_scores(fold_metrics_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot per-fold metrics to one row per fold and ``metric``, with its ``score`` and the ``id_columns``."""
    return fold_metrics_df.unpivot(
        list(id_columns), list(FOLD_METRICS), "metric", "score"
    )


def cv_summary(fold_metrics_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Summarize fold scores per group and metric: mean, population standard deviation and a formatted report."""
    summary_df = (
        fold_scores(fold_metrics_df, group_by)
        .groupBy(*group_by, "metric")
        .agg(
            F.count("*").alias("folds"),
            F.avg("score").alias("mean_score"),
            F.stddev_pop("score").alias("std_score"),
        )
    )
    return summary_df.withColumn("report", format_report(FOLDS_REPORT))
