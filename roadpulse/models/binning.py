"""Compute the bin edges used as candidate split thresholds for each feature."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.pieces import SeriesSpec
from roadpulse.operators.quantiles import column_value_counts
from roadpulse.operators.series import with_series_columns, running_sum, series_sum
from roadpulse.sources.scratch import materialize

# For each feature, the lower edges of all bins except the first, in ascending order.
Cuts = list[np.ndarray]


def quantile_cuts(
    df: DataFrame,
    features: Sequence[str],
    group: Column,
    fits: Sequence[tuple[Sequence[int], int]],
) -> list[Cuts]:
    """Return the bin edges for each fit, where ``fits`` holds (training groups, max bins) pairs.

    A feature whose distinct values fit within the bin limit gets one bin per value; others get equal-frequency bins.
    A single scan counts the values of all groups. Each fit's quantiles are exact and depend only on its own groups.
    """
    values = F.posexplode(
        F.array(*(F.col(name).cast("double") for name in features))
    ).alias("feature", "value")
    by_group = (
        df.select(group.alias("group"), values)
        .dropna(subset="value")
        .groupBy("group", "feature", "value")
    )
    fit_ids = F.array(
        *(
            F.when(F.col("group").isin(*groups), fit_id)
            for fit_id, (groups, _) in enumerate(fits)
        )
    )
    by_fit = (
        by_group.count()
        .withColumn("fit", F.explode(F.array_compact(fit_ids)))
        .groupBy("fit", "feature", "value")
    )
    counts_df = materialize(by_fit.agg(F.sum("count").alias("weight")), "value-counts")
    weight = F.col("weight")

    aggregates = {
        "upto": running_sum(weight),
        "total": series_sum(weight),
        "values": series_sum(F.lit(1)),
    }
    ranked_df = with_series_columns(
        counts_df, SeriesSpec(("fit", "feature"), ("value",)), folds=aggregates
    )
    rank = F.col("upto") - weight
    max_bins = F.get(F.lit([n_bins for _, n_bins in fits]), "fit")
    bin_id = F.when(F.col("values") <= max_bins, rank).otherwise(
        F.floor(rank * max_bins / F.col("total"))
    )
    bin_starts = (
        ranked_df.groupBy("fit", "feature", bin_id)
        .agg(F.min("value").alias("value"))
        .collect()
    )
    return [
        _as_cuts(
            [
                (features[row.feature], row.value)
                for row in bin_starts
                if row.fit == fit_id
            ],
            features,
        )
        for fit_id in range(len(fits))
    ]


def distinct_value_cuts(
    df: DataFrame, features: Sequence[str], max_values: int
) -> Cuts | None:
    """Return edges with one bin per distinct feature value, or None if the total would exceed ``max_values`` bins."""
    values_df = (
        column_value_counts(df, features)
        .dropna(subset="value")
        .select("column_name", "value")
    )
    return (
        _as_cuts(values_df.collect(), features)
        if values_df.count() <= max_values
        else None
    )


def _as_cuts(bin_starts: Iterable[tuple[str, float]], features: Sequence[str]) -> Cuts:
    return [
        np.sort([value for name, value in bin_starts if name == feature])[1:]
        for feature in features
    ]
