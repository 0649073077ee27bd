"""Deterministic train/test splits and cross-validation folds, independent of partitioning and row order."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.draws import DEFAULT_SEED, shuffle_key, hash_uniform
from roadpulse.operators.grouping import aggregate_in_parts
from roadpulse.operators.pieces import CHUNK, SeriesSpec, split_into_chunks
from roadpulse.session import MIN_CHUNK_ROWS, RANKED_ROWS, shuffle_partitions
from roadpulse.sources.scratch import materialize

TRAIN, TEST = "train", "test"


def split_random_value(keys: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    return hash_uniform(keys, "split", seed)


def split_label(is_test: Column) -> Column:
    return F.when(is_test, TEST).otherwise(TRAIN)


def stable_split(
    df: DataFrame, keys: Sequence[str], test_fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column that assigns about ``test_fraction`` of the keys to the test set.

    A key's assignment does not change as the table grows.
    """
    return df.withColumn(
        "split", split_label(split_random_value(keys, seed) < test_fraction)
    )


def exact_split(
    df: DataFrame,
    test_fractions: Mapping[str, float],
    keys: Sequence[str] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a split column per named fraction, assigning exactly ceil(fraction * n) random rows to the test set.

    ``keys`` must uniquely identify a row. If omitted, all columns are used and duplicates are assigned separately.
    """
    fractions = sorted(set(test_fractions.values()))
    blocks = _assign_random_blocks(
        df,
        keys,
        "split",
        seed,
        lambda n: [math.ceil(Fraction(str(f)) * n) for f in fractions],
    )
    split_cols = {
        name: split_label(F.col("_block") <= fractions.index(f))
        for name, f in test_fractions.items()
    }
    return blocks.withColumns(split_cols).drop("_block")


def kfold_contiguous(df: DataFrame, order_by: Sequence[str], k: int = 5) -> DataFrame:
    """Add a ``fold`` column (1 to ``k``) of contiguous blocks sorted by ``order_by``.

    The first n mod k folds have one extra row.
    """
    return _blocks_to_folds(
        _assign_blocks(df, order_by, lambda n: _fold_boundaries(n, k))
    )


def kfold_shuffled(
    df: DataFrame,
    k: int = 5,
    keys: Sequence[str] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``fold`` column that randomly assigns rows to folds sized as in :func:`kfold_contiguous`.

    ``keys`` must uniquely identify a row. If omitted, all columns are used and duplicates are assigned separately.
    """
    return _blocks_to_folds(
        _assign_random_blocks(df, keys, "fold", seed, lambda n: _fold_boundaries(n, k))
    )


def materialize_folds(df: DataFrame, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign random folds, sized as in :func:`kfold_contiguous`, to a wide table that will be read repeatedly.

    The table is materialized once without a shuffle. Only the random sort keys are ranked to find the fold
    boundaries, and ``fold`` is computed by comparing against them. Duplicate rows get the same random keys but
    may still span a fold boundary.
    """
    random_cols = {
        name: shuffle_key(df.columns, f"fold{name}", seed)
        for name in ("_draw", "_redraw")
    }
    keyed_df = materialize(
        df.withColumns(random_cols | {"_serial": F.monotonically_increasing_id()}),
        "folds",
    )
    order_by = [*random_cols, "_serial"]
    _, ranked_df, boundaries = _rank_boundary_chunks(
        keyed_df.select(order_by), order_by, lambda n: _fold_boundaries(n, k)
    )
    is_boundary = reduce(
        Column.__or__,
        (
            (F.col(CHUNK) == chunk) & (F.col("_rank") == rank)
            for chunk, rank in boundaries
        ),
    )
    past_boundary_flags = (
        _sorts_after(order_by, row).cast("int")
        for row in ranked_df.filter(is_boundary).select(order_by).collect()
    )
    return keyed_df.select(
        *df.columns, sum(past_boundary_flags, F.lit(1)).alias("fold")
    )


def _sorts_after(order_by: Sequence[str], values: Sequence[int]) -> Column:
    first_col, value = F.col(order_by[0]), values[0]
    if len(order_by) == 1:
        return first_col > value
    return F.when(first_col != value, first_col > value).otherwise(
        _sorts_after(order_by[1:], values[1:])
    )


def block_index(position: Column, n_rows: Column, n_blocks: int) -> Column:
    """Return the 0-based block index of a 1-based ``position``.

    The first ``n_rows % n_blocks`` blocks have one extra row.
    """
    size = F.floor(n_rows / n_blocks)
    remainder = n_rows % n_blocks
    offset = position - 1
    in_larger_block = offset < remainder * (size + 1)
    return F.floor(
        F.when(in_larger_block, offset / (size + 1)).otherwise(
            (offset - remainder) / size
        )
    ).cast("int")


def number_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Number the duplicates of each distinct row from 0 without moving them all to one partition.

    Duplicates are counted, which collapses heavily repeated rows before the shuffle, and then exploded back
    into rows. Large duplicate groups are expanded in chunks distributed across the cluster.
    """
    spark = df.sparkSession
    chunk_size = MIN_CHUNK_ROWS.of(spark)
    last_index = (F.count("*") - 1).alias("_last")
    counts = aggregate_in_parts(
        df, df.columns, lambda part: part.groupBy(*df.columns).agg(last_index)
    )
    chunks = counts.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), "_last", F.lit(chunk_size)))
    )
    is_large_group = F.col("_last") >= chunk_size
    repartitioned_df = chunks.filter(is_large_group).repartition(
        shuffle_partitions(spark), *df.columns, "_first"
    )
    indices = F.sequence("_first", F.least(F.col("_first") + chunk_size - 1, "_last"))
    return (
        chunks.filter(~is_large_group)
        .unionByName(repartitioned_df)
        .select(*df.columns, F.explode(indices).alias(output_col))
    )


def _fold_boundaries(n: int, k: int) -> list[int]:
    if k < 2:
        raise ValueError("Cross-validation needs at least two folds")
    return [fold * (n // k) + min(fold, n % k) for fold in range(1, k)]


def _blocks_to_folds(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("fold", F.col("_block") + 1).drop("_block")


def _assign_random_blocks(
    df: DataFrame,
    keys: Sequence[str] | None,
    salt: str,
    seed: int,
    get_boundaries: Callable[[int], list[int]],
) -> DataFrame:
    if keys is None:
        df = materialize(number_duplicates(df, "_copy"), "numbered")
        keys = df.columns
    random_cols = {
        name: shuffle_key(keys, salt + name, seed) for name in ("_draw", "_redraw")
    }
    return _assign_blocks(
        df.withColumns(random_cols), list(random_cols), get_boundaries
    ).drop("_copy", *random_cols)


def _assign_blocks(
    df: DataFrame, order_by: Sequence[str], get_boundaries: Callable[[int], list[int]]
) -> DataFrame:
    """Add ``_block``, the number of ``get_boundaries(n)`` positions that precede the row in ``order_by`` order.

    To avoid a global sort, the table is split into chunks whose sizes determine which chunk contains each
    boundary. Only those few chunks are shuffled and ranked; all other rows are labelled without a shuffle.
    """
    unranked_df, ranked_df, boundaries = _rank_boundary_chunks(
        df, order_by, get_boundaries
    )
    combined_df = ranked_df.unionByName(unranked_df.withColumn("_rank", F.lit(0)))
    past_boundary_flags = (
        (
            (F.col(CHUNK) > chunk) | ((F.col(CHUNK) == chunk) & (F.col("_rank") > rank))
        ).cast("int")
        for chunk, rank in boundaries
    )
    return combined_df.select(
        *df.columns, sum(past_boundary_flags, F.lit(0)).alias("_block")
    )


def _rank_boundary_chunks(
    df: DataFrame, order_by: Sequence[str], get_boundaries: Callable[[int], list[int]]
) -> tuple[DataFrame, DataFrame, list[tuple[int, int]]]:
    """Return the rows of non-boundary chunks, the rows of boundary chunks with ``_rank``, and the boundaries."""
    # Treat all rows as one series. The key is always 0, but is computed so that the optimizer cannot
    # constant-fold it out of the joins.
    series = SeriesSpec(("_all",), tuple(order_by))
    chunked_df = split_into_chunks(
        df.withColumn("_all", F.pmod(F.hash(order_by[0]), 1)),
        series,
        most_rows=RANKED_ROWS,
    ).rows
    chunk_sizes = dict(chunked_df.groupBy(CHUNK).count().collect())
    offsets = [0, *accumulate(chunk_sizes[chunk] for chunk in range(len(chunk_sizes)))]

    # Locate each block's last row as (chunk, rank within the chunk).
    boundaries = [
        (chunk := bisect_left(offsets, end, lo=1) - 1, end - offsets[chunk])
        for end in get_boundaries(offsets[-1])
    ]
    is_boundary_chunk = F.col(CHUNK).isin([chunk for chunk, _ in boundaries])
    ranked_df = chunked_df.filter(is_boundary_chunk).withColumn(
        "_rank", F.row_number().over(series.piece_window())
    )
    return chunked_df.filter(~is_boundary_chunk), ranked_df, boundaries
