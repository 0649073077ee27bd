"""Split long ordered series into consecutive chunks to avoid skewed window partitions.

A window partitioned by the series key processes each series in one task, and one series may be a third of the
table. This module samples the rows to find boundaries for every series larger than an average shuffle
partition, then assigns each row to a chunk using the boundaries for its key. Shorter series are not split.

Trailing windows need the last rows of the previous chunk. Because the sample is a subset of the data, the
range from the n-th sampled row before a boundary up to that boundary contains at least n rows. This range, the
overlap, is included in both chunks. Sampling affects only the chunk boundaries, never the results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadpulse.session import (
    MAX_CHUNK_ROWS,
    MAX_CHUNKS,
    CHUNKS_PER_PARTITION,
    SAMPLES_PER_CHUNK,
    Setting,
    compute_chunk_size,
)

CHUNK = "_piece"
OVERLAP = "_lead_in"

_SAMPLES_PER_OVERLAP_ROW = 16


@dataclass(frozen=True)
class SeriesSpec:
    """Defines a series: rows with the same ``keys``, sorted by ``order`` ascending with nulls last.

    A row with a null key belongs to no series. Rows that tie on all ``order`` columns stay in the same chunk, so
    ``order`` should end with a unique tiebreaker column.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def has_key(self) -> Column:
        return reduce(Column.__and__, (F.col(key).isNotNull() for key in self.keys))

    def sort_key(self) -> Column:
        """Return a struct whose sort order matches the row order within a series."""
        fields = [
            field
            for name in self.order
            for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
        ]
        return F.struct(*fields)

    def piece_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, CHUNK).orderBy(
            *map(F.asc_nulls_last, self.order)
        )


@dataclass(frozen=True)
class ChunkedSeries:
    """Series ``rows`` with a ``CHUNK`` index, ascending within each series, and an ``OVERLAP`` flag on copied rows.

    ``is_cut`` is a predicate matching series with multiple chunks, or None if there are none. It references only key
    columns, so Spark pushes it below windows and into the scan. These series have at most about ``2 * MAX_CHUNKS``
    chunks in total, regardless of table size. ``total`` is the row count excluding overlap copies.
    """

    rows: DataFrame
    is_cut: Column | None
    total: int


def split_into_chunks(
    df: DataFrame,
    series: SeriesSpec,
    reach: int = 0,
    most_rows: Setting = MAX_CHUNK_ROWS,
) -> ChunkedSeries:
    """Assign rows to chunks, each overlapping the previous chunk of its series by at least ``reach`` rows."""
    # Null-key rows need no adjacent rows but can be just as skewed, so distribute them by hash.
    null_key_chunk = F.when(
        ~series.has_key(), F.pmod(F.hash(*series.order), MAX_CHUNKS)
    )
    total_rows = df.count()
    bounds = _find_chunk_bounds(df, series, reach, total_rows, most_rows)
    if not bounds:
        return ChunkedSeries(
            df.withColumns({OVERLAP: F.lit(False), CHUNK: null_key_chunk.otherwise(0)}),
            None,
            total_rows,
        )

    # Bounds alternate between overlap starts and chunk starts, so an odd count means the row is in an overlap.
    chunk_id = null_key_chunk.otherwise(F.shiftright("_passed", 1))
    target_chunks = F.when(
        F.col("_passed") % 2 == 1, F.array(chunk_id, chunk_id + 1)
    ).otherwise(F.array(chunk_id))
    # posexplode also blocks pushdown of chunk filters into the binary search, where they would double in size per step.
    chunked_df = _bucketize_by_bounds(df, series, bounds).select(
        *df.columns, F.posexplode(target_chunks).alias(OVERLAP, CHUNK)
    )
    return ChunkedSeries(
        chunked_df.withColumn(OVERLAP, F.col(OVERLAP) > 0),
        _is_key_in(bounds.select(series.keys)),
        total_rows,
    )


def _find_chunk_bounds(
    df: DataFrame, series: SeriesSpec, reach: int, total_rows: int, most_rows: Setting
) -> pa.Table | None:
    """Return the keys and sorted ``_bounds`` of each hot series, or None if the table is too small to have any.

    The number of samples per chunk is fixed, so the cap on chunks also bounds the sample size.
    """
    chunk_size = max(compute_chunk_size(df.sparkSession, total_rows, most_rows), reach)
    if total_rows <= chunk_size * CHUNKS_PER_PARTITION:
        return None
    samples_per_chunk = min(
        chunk_size, max(SAMPLES_PER_CHUNK, _SAMPLES_PER_OVERLAP_ROW * reach)
    )
    sample_df = (
        df.select(*series.keys, *series.order)
        .sample(fraction=samples_per_chunk / chunk_size, seed=0)
        .filter(series.has_key())
        .distinct()
        .select(*series.keys, series.sort_key().alias("_at"))
    )
    window = Window.partitionBy(*series.keys).orderBy("_at")
    return (
        sample_df.withColumns(
            {
                "_index": F.row_number().over(window) - 1,
                "_from": F.lag("_at", reach).over(window),
            }
        )
        .filter((F.col("_index") > 0) & (F.col("_index") % samples_per_chunk == 0))
        .groupBy(*series.keys)
        .agg(
            F.sort_array(F.flatten(F.collect_list(F.array("_from", "_at")))).alias(
                "_bounds"
            )
        )
        .filter(F.size("_bounds") >= 2 * CHUNKS_PER_PARTITION)
        .toArrow()
    )


def _bucketize_by_bounds(
    df: DataFrame, series: SeriesSpec, bounds: pa.Table
) -> DataFrame:
    """Add ``_passed``, the number of bounds at or before each row in its series, using binary search.

    Each step is a plain projection, so it compiles into the join's codegen stage and reads the bounds in place.
    Whole-stage codegen only applies to rows of up to ``spark.sql.codegen.maxFields`` fields; raise it if needed.
    """
    bucketed_df = df.withColumn("_at", series.sort_key())
    bounds_df = df.sparkSession.createDataFrame(
        bounds, bucketed_df.select(*series.keys, F.array("_at").alias("_bounds")).schema
    )
    bucketed_df = bucketed_df.join(
        F.broadcast(bounds_df), list(series.keys), "left"
    ).withColumn("_passed", F.lit(0))
    for power in reversed(range(max(map(len, bounds["_bounds"])).bit_length())):
        index_sql = f"_passed + {2**power}"
        bucketed_df = bucketed_df.withColumn(
            "_passed",
            F.expr(
                f"if(try_element_at(_bounds, {index_sql}) <= _at, {index_sql}, _passed)"
            ),
        )
    return bucketed_df


def _is_key_in(keys: pa.Table) -> Column:
    if keys.num_columns == 1:
        return F.col(keys.column_names[0]).isin(keys[0].to_pylist())
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in key.items()))
        for key in keys.to_pylist()
    ]
    return F.struct(*keys.column_names).isin(structs)
