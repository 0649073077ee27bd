"""Exact quantiles and summary statistics without collecting a group's values in a single task.

Spark's ``percentile`` buffers every distinct value of a group in one task's memory. This module first
aggregates rows to value counts, then finds the values at the target ranks with a running sum over the sorted
values, which is distributed across tasks like any other series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.pieces import SeriesSpec
from roadpulse.operators.series import with_series_columns, running_sum, series_sum
from roadpulse.sources.scratch import materialize

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count occurrences of each value per key, including nulls. Return ``keys``, ``value`` and ``weight``."""
    counts_df = df.groupBy(*keys, F.col(column).alias("value")).agg(
        F.count("*").alias("weight")
    )
    return materialize(counts_df, "value-counts")


def column_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` and ``weight`` for numeric ``columns`` in a single pass. NaN counts as null."""
    values = F.array(*(F.col(name).cast("double") for name in columns))
    counts_df = (
        df.select(F.posexplode(values))
        .groupBy("pos", F.nanvl("col", F.lit(None)).alias("value"))
        .agg(F.count("*").alias("weight"))
        .select(
            F.get(F.lit(list(columns)), "pos").alias("column_name"), "value", "weight"
        )
    )
    return materialize(counts_df, "value-counts")


def exact_quantiles(
    counts_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles from value counts, with one row per non-null key and one column per named quantile.

    Quantile p is the value at position p * (n - 1) in sorted order, linearly interpolated between adjacent values.
    """
    return (
        _rank_value_counts(counts_df, keys)
        .groupBy(*keys)
        .agg(*(_interpolate_quantile(p).alias(name) for name, p in quantiles.items()))
    )


def summarize_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute n, missing, mean, sample std, min, exact quartiles and max per non-null key from value counts."""
    value = F.col("value").cast("double")
    weight = F.col("weight")
    ranked_df = _rank_value_counts(counts_df, keys, _sum=series_sum(value * weight))
    n = F.max("_total")
    mean = F.try_divide("_sum", "_total")
    sum_of_squares = F.sum(weight * (value - mean) * (value - mean))
    std = F.when(F.min("value") == F.max("value"), 0.0).otherwise(
        F.sqrt(sum_of_squares / (n - 1))
    )
    return ranked_df.groupBy(*keys).agg(
        n.alias("n"),
        (F.sum(weight) - n).alias("missing"),
        F.max(mean).alias("mean"),
        F.when(n > 1, std).alias("std"),
        F.min("value").alias("min"),
        *(_interpolate_quantile(p).alias(name) for name, p in QUARTILES.items()),
        F.max("value").alias("max"),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of exact summary statistics for each of the numeric ``columns`` of a non-empty DataFrame."""
    return summarize_counts(column_value_counts(df, columns), ["column_name"])


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float],
    relative_error: float = 0.0005,
) -> DataFrame:
    """Return ``column_name``, ``quantile``, ``n`` and ``estimate``, computed in a single pass with mergeable sketches.

    Each estimate is an actual value from the column, with a rank error of at most ``relative_error * n``.
    """
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n"),
            F.percentile_approx(
                F.col(name).cast("double"), list(quantiles), round(1 / relative_error)
            ).alias("values"),
        )
        for name in columns
    ]
    return (
        df.agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .select("*", F.posexplode(F.lit(list(quantiles))).alias("pos", "quantile"))
        .select(
            "column_name", "quantile", "n", F.get("values", "pos").alias("estimate")
        )
    )


def _rank_value_counts(
    counts_df: DataFrame, keys: Sequence[str], **extra_aggregates
) -> DataFrame:
    series = SeriesSpec(tuple(keys), ("value",))
    non_null_weight = F.when(F.col("value").isNotNull(), F.col("weight")).otherwise(0)
    aggregates = {
        "_upto": running_sum(non_null_weight),
        "_total": series_sum(non_null_weight),
        **extra_aggregates,
    }
    return with_series_columns(
        counts_df.filter(series.has_key()), series, folds=aggregates
    )


def _interpolate_quantile(p: float) -> Column:
    position = (F.col("_total") - 1) * float(p)
    lower, upper = (
        F.min(F.when(F.col("_upto") > index, F.col("value"))).cast("double")
        for index in (F.floor(position), F.ceil(position))
    )
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )
