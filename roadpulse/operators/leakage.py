"""Detect label leakage in feature sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.columns import label_in_features
from roadpulse.sources.scratch import materialize
from roadpulse.sources.tables import create_small_df


def audit_label_leakage(
    df: DataFrame, feature_sets: Sequence[Sequence[str]], label: str
) -> DataFrame:
    """Return one row per feature set, identified by its columns, measuring how well it determines the label.

    ``n_groups`` counts distinct value combinations, and ``determined_rows`` counts rows whose combination maps to
    a single label value. ``determines_label`` is true if that holds for every row. ``explained`` is the
    between-group share of the label variance, i.e. the R2 of a model that memorises the combinations.

    Rows with a missing label are ignored. The rest are pre-aggregated to counts per distinct combination of all
    the columns involved before being expanded into grouping sets.
    """
    columns = list(
        dict.fromkeys(name for features in feature_sets for name in features)
    )
    labelled_df = df.dropna(subset=label).withColumn(
        "_label", F.col(label).cast("double")
    )
    counts_df = materialize(
        labelled_df.groupBy(*columns, "_label").agg(F.count("*").alias("_rows")),
        "combinations",
    )
    weight = F.col("_rows")
    label_mean = counts_df.agg(
        F.try_divide(F.sum(F.col("_label") * weight), F.sum(weight))
    ).first()[0]
    deviation = F.col("_label") - (label_mean or 0.0)

    def get_grouping_id(features: Sequence[str]) -> int:
        return int("".join("0" if name in features else "1" for name in columns), 2)

    distinct_sets = {
        get_grouping_id(features): list(features) for features in feature_sets
    }
    group_stats_df = counts_df.groupingSets(list(distinct_sets.values()), *columns).agg(
        F.grouping_id().alias("_set"),
        F.sum(weight).alias("_n"),
        F.sum(weight * deviation).alias("_sum"),
        F.sum(weight * deviation * deviation).alias("_squares"),
        F.min("_label").alias("_least"),
        F.max("_label").alias("_greatest"),
    )
    is_determined = F.col("_least") == F.col("_greatest")
    within_group_sse = F.when(is_determined, 0.0).otherwise(
        F.col("_squares") - F.col("_sum") * F.col("_sum") / F.col("_n")
    )
    label_varies = F.min("_least") < F.max("_greatest")
    leakage_df = group_stats_df.groupBy("_set").agg(
        F.count("*").alias("n_groups"),
        F.sum(F.when(is_determined, F.col("_n"))).alias("determined_rows"),
        F.bool_and(is_determined).alias("determines_label"),
        F.when(
            label_varies, 1 - F.try_divide(F.sum(within_group_sse), F.sum("_squares"))
        ).alias("explained"),
    )
    feature_set_rows = [
        (get_grouping_id(names), ",".join(names), label_in_features(names, label))
        for names in feature_sets
    ]
    return (
        create_small_df(
            df.sparkSession,
            feature_set_rows,
            "_set bigint, feature_set string, names_label boolean",
        )
        .join(leakage_df, "_set", "left")
        .fillna({"n_groups": 0, "determined_rows": 0, "determines_label": True})
        .drop("_set")
    )
