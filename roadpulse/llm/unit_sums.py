"""Count the units in a corpus, such as words or byte sequences, and sum their values per document.

The unit table grows with the corpus, so it cannot be broadcast. Joining every occurrence to it would shuffle many
times the corpus size and skew the join on the most frequent units. Instead, a bounded number of frequent units is
broadcast and summed map-side, and only the remaining rare units are joined. Both paths are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.arrays import (
    to_list_array,
    map_texts,
    matrix_rows,
    slice_text_batches,
)
from roadpulse.llm.rows import KEY, KEY_TYPE, keyed_texts, text_or_empty
from roadpulse.sources.scratch import materialize

# Maps a batch of texts to a flat array of 64-bit units and per-text offsets. Every text must have at least one unit.
UnitExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Keep slices small, since each byte of text can expand to several eight-byte values.
_SLICE_BYTES = 1 << 17
_UNITS_PER_SORT = 1 << 22
_BATCH_ROWS = 1 << 16


def count_units(
    docs: DataFrame, extractor: UnitExtractor, is_train: Column
) -> DataFrame:
    """Count each ``unit`` across all rows (``seen``) and across rows where ``is_train`` is true (``trained``)."""
    texts_df = docs.select(text_or_empty(), is_train.eqNullSafe(True).alias("train"))
    counts_df = map_texts(
        texts_df,
        lambda batches: _count_batch_units(batches, extractor),
        "unit bigint, seen bigint, trained bigint",
    )
    totals = (F.sum(name).alias(name) for name in ("seen", "trained"))
    return materialize(counts_df.groupBy("unit").agg(*totals), "unit-counts")


def sum_by_document(
    docs: DataFrame,
    extractor: UnitExtractor,
    units_df: DataFrame,
    value_cols: Sequence[str],
    broadcast_units: int,
) -> DataFrame:
    """Return each row's ``row_key``, ``n_units`` and the sum of each double column in ``value_cols`` over its units.

    ``units_df`` must have a row for every ``unit`` in ``docs``, with its ``seen`` count. At most ``broadcast_units``
    of those rows are broadcast.
    """
    is_frequent = _is_frequent_unit(units_df, broadcast_units)
    hash_table = _build_hash_table(
        units_df.filter(is_frequent).select("unit", "seen", *value_cols).toArrow()
    )
    broadcast_table = docs.sparkSession.sparkContext.broadcast(hash_table)
    schema = f"{KEY} {KEY_TYPE}, n_units bigint, sums array<double>, rare array<bigint>"
    partial_df = map_texts(
        keyed_texts(docs),
        lambda batches: _sum_frequent_units(batches, extractor, *broadcast_table.value),
        schema,
    )
    partial_df = materialize(
        partial_df.withColumn("row", F.monotonically_increasing_id()), "partial-sums"
    )
    broadcast_table.destroy()

    rare_df = partial_df.select("row", F.explode("rare").alias("unit")).join(
        units_df.filter(~is_frequent), "unit"
    )
    rare_sums_df = rare_df.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    totals = (
        (F.col("sums")[i] + F.zeroifnull(name)).alias(name)
        for i, name in enumerate(value_cols)
    )
    return partial_df.join(rare_sums_df, "row", "left").select(KEY, "n_units", *totals)


def _count_batch_units(
    batches: Iterable[pa.RecordBatch], extractor: UnitExtractor
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by sorting a few million units at a time, buffering training and other rows separately."""
    buffers: dict[bool, list[np.ndarray]] = {True: [], False: []}

    def flush_buffer(is_train: bool) -> list[pa.RecordBatch]:
        units, buffers[is_train] = np.concatenate(buffers[is_train]), []
        units.sort()
        run_ends = np.flatnonzero(np.append(units[1:] != units[:-1], len(units) > 0))
        counts = np.diff(run_ends, prepend=-1)
        return pa.table(
            {"unit": units[run_ends], "seen": counts, "trained": counts * is_train}
        ).to_batches(_BATCH_ROWS)

    for batch in slice_text_batches(batches, _SLICE_BYTES):
        batch_units, offsets = extractor(batch["text"])
        train_mask = np.repeat(
            batch["train"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        for is_train in buffers:
            buffers[is_train].append(batch_units[train_mask == is_train])
            if sum(map(len, buffers[is_train])) >= _UNITS_PER_SORT:
                yield from flush_buffer(is_train)
    for is_train in filter(buffers.get, buffers):
        yield from flush_buffer(is_train)


def _is_frequent_unit(units_df: DataFrame, limit: int) -> Column:
    """Return a predicate matching at most ``limit`` of the most frequent units.

    The cutoff comes from a log-scale histogram of the counts, which has at most about 500 bins.
    """
    frequency_bin = F.floor(8 * F.log2("seen"))
    for bin_id, n_units in sorted(
        units_df.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        limit -= n_units
        if limit < 0:
            return frequency_bin > bin_id
    return F.lit(True)


def _build_hash_table(
    frequent_units: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the bucket offsets, and the units and their values sorted by bucket, then by descending frequency.

    A trailing sentinel entry has zero values, so units missing from the table add nothing to a sum.
    """
    units, counts, *values = (column.to_numpy() for column in frequent_units.columns)
    n_buckets = 2 << len(units).bit_length()
    buckets = _bucket(units, n_buckets)
    order = np.lexsort((-counts, buckets))
    starts = np.zeros(n_buckets + 1, np.int32)
    np.add.at(starts, buckets + 1, np.int32(1))
    return (
        starts.cumsum(out=starts),
        np.append(units[order], 0),
        [np.append(column[order], 0.0) for column in values],
    )


def _bucket(units: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign buckets by Fibonacci hashing (multiplier 2**64 / golden ratio). ``n_buckets`` must be a power of two."""
    return (
        units.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        >> 65 - n_buckets.bit_length()
    ).view(np.int64)


def _probe_hash_table(
    units: np.ndarray, starts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return each unit's position in the hash table, or -1 if it is not found."""
    buckets = _bucket(units, len(starts) - 1)
    positions = starts[buckets].astype(np.intp)
    pending = np.flatnonzero((keys[positions] != units) | (positions == len(keys) - 1))
    while len(pending):
        positions[pending] += 1
        is_exhausted = positions[pending] >= starts[buckets[pending] + 1]
        positions[pending[is_exhausted]] = -1
        pending = pending[~is_exhausted & (keys[positions[pending]] != units[pending])]
    return positions


def _sum_frequent_units(
    batches: Iterable[pa.RecordBatch],
    extractor: UnitExtractor,
    starts: np.ndarray,
    keys: np.ndarray,
    values: list[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        batch_units, offsets = extractor(batch["text"])
        positions = _probe_hash_table(batch_units, starts, keys)
        sums = np.column_stack(
            [np.add.reduceat(column[positions], offsets[:-1]) for column in values]
        )
        miss_indices = np.flatnonzero(positions < 0)
        rare = to_list_array(
            batch_units[miss_indices], np.searchsorted(miss_indices, offsets)
        )
        yield pa.record_batch(
            {
                KEY: batch[KEY],
                "n_units": np.diff(offsets),
                "sums": matrix_rows(sums),
                "rare": rare,
            }
        )
