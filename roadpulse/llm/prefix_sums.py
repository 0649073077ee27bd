"""Global running totals that avoid a single-partition window over the whole table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.sources.scratch import materialize


def prefix_sums(
    df: DataFrame, order_by: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each entry in ``amounts`` with its sum over all preceding rows, sorted by ``order_by``.

    Rows are range-partitioned and materialized with their partition id, so a task retry cannot reassign a row.
    The per-partition totals, one row each, give every partition its starting offset.
    ``order_by`` should uniquely identify rows, since tied rows go to the same partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    preceding_partitions = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    totals = partitioned.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offset = F.struct(
        *(
            F.zeroifnull(F.sum(name).over(preceding_partitions)).alias(name)
            for name in amounts
        )
    )
    partition_offsets = totals.select("_range", offset.alias("_start"))
    sums = (
        (
            F.col("_start")[name] + F.zeroifnull(F.sum(amount).over(preceding_rows))
        ).alias(name)
        for name, amount in amounts.items()
    )
    return partitioned.join(F.broadcast(partition_offsets), "_range").select(
        *df.columns, *sums
    )
