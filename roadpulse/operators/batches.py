"""Split a stored table into batches to simulate incremental arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BATCHES = 3


def split_into_batches(
    df: DataFrame, arrival: Column, num_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` disjoint DataFrames by equal-width ranges of the integer ``arrival``.

    Boundaries depend only on the data, so a rerun produces the same batches. Rows with a null arrival
    go in the last batch.
    """
    min_arrival, max_arrival = (
        bound or 0 for bound in df.agg(F.min(arrival), F.max(arrival)).first()
    )
    batches, remaining_df = [], df
    for batch_number in range(1, num_batches):
        upper_bound = (
            min_arrival + (max_arrival - min_arrival) * batch_number // num_batches
        )
        batches.append(remaining_df.filter(arrival <= upper_bound))
        remaining_df = df.filter((arrival > upper_bound) | arrival.isNull())
    return [*batches, remaining_df]
