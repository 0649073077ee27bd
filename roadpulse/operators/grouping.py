"""Aggregation over high-cardinality keys, where most keys are unique but a few may be heavily skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from roadpulse.operators.joins import hot_keys, with_salt_count
from roadpulse.session import GROUPED_ROWS, shuffle_partitions


def aggregate_in_parts(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which must group by at least ``keys``, with a bounded number of groups per task.

    With high-cardinality keys, Spark's map-side aggregation holds a whole input split in memory for no benefit.
    This repartitions first instead, with a partition count based on the row count. Only hot keys are still
    aggregated before the shuffle, to avoid skewed partitions. ``df`` is counted and sampled beforehand.
    """
    spark, total_rows = df.sparkSession, df.count()
    num_partitions = -(-total_rows // GROUPED_ROWS.of(spark))
    if num_partitions < 2:
        return aggregate(df)

    def repartition_and_aggregate(subset_df: DataFrame) -> DataFrame:
        return aggregate(
            subset_df.repartition(max(num_partitions, shuffle_partitions(spark)), *keys)
        )

    hot_keys_df = hot_keys(df, list(keys), total_rows)
    if hot_keys_df.isEmpty():
        return repartition_and_aggregate(df)
    flagged_df = with_salt_count(df, hot_keys_df, list(keys))
    non_skewed_df, skewed_df = (
        flagged_df.filter(condition).drop("_salts")
        for condition in ("_salts = 1", "_salts > 1")
    )
    return repartition_and_aggregate(non_skewed_df).unionByName(aggregate(skewed_df))
