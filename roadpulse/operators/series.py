"""Lags, rolling means, fills and running totals over keyed series of any length.

Rows are shuffled once, regardless of how many columns are requested. Long series are split into chunks (see
:mod:`roadpulse.operators.pieces`), on which two kinds of column are computed exactly:

* a :class:`TrailingWindow` looks back a fixed number of rows, which each chunk's overlap covers;
* a :class:`SeriesAggregate` has an unbounded frame. It is computed within each chunk and then combined with the
  aggregate of the other chunks in the series, which is joined from a table with one row per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import compress

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadpulse.operators.pieces import OVERLAP, CHUNK, SeriesSpec, split_into_chunks
from roadpulse.session import (
    NUMERIC_PARQUET_CONF,
    SORTED_ROWS,
    session_defaults,
    shuffle_partitions,
)
from roadpulse.sources.scratch import materialize


@dataclass(frozen=True)
class TrailingWindow:
    """A window expression over the current row and the ``reach`` preceding rows."""

    reach: int
    over: Callable[[WindowSpec], Column]


@dataclass(frozen=True)
class SeriesAggregate:
    """An aggregate over all preceding rows of a series, all following rows, or both.

    ``over`` computes it within the row's chunk, and ``combine`` merges that with the result for the other chunks,
    which may be null. To get that result, ``summarize`` reduces each chunk to a partial aggregate given the sort key,
    and ``accumulate`` merges the partial aggregates in order, with the nearest chunk last.
    """

    over: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    accumulate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_back: bool = True
    looks_ahead: bool = True


def earlier(column: str, offset: int) -> TrailingWindow:
    """Lag ``column`` by ``offset``. The offset is in rows, not hours, and nulls are not skipped."""
    return TrailingWindow(offset, lambda window: F.lag(column, offset).over(window))


def trailing_mean(column: str, window_size: int) -> TrailingWindow:
    """Average the current row and the ``window_size - 1`` preceding rows. The result is null if any is absent or null."""

    def compute_mean(window: WindowSpec) -> Column:
        lags = (F.lag(column, offset).over(window) for offset in range(1, window_size))
        return sum(lags, F.col(column).cast("double")) / window_size

    return TrailingWindow(window_size - 1, compute_mean)


def last_non_null(column: str) -> SeriesAggregate:
    """Build an aggregate for the last non-null value at or before the current row."""
    return SeriesAggregate(
        over=lambda window: _last_value(F.col(column)).over(_cumulative_frame(window)),
        summarize=lambda sort_key: F.max_by(
            column, F.when(F.isnotnull(column), sort_key)
        ),
        accumulate=_last_value,
        combine=F.coalesce,
        looks_ahead=False,
    )


def next_non_null(column: str) -> SeriesAggregate:
    """Build an aggregate for the first non-null value at or after the current row.

    ``lead`` finds it in linear time. An unbounded following frame would take quadratic time, and
    reversing the order would require a second sort.
    """
    return SeriesAggregate(
        over=lambda window: F.coalesce(
            column, F.expr(f"lead(`{column}`) IGNORE NULLS").over(window)
        ),
        summarize=lambda sort_key: F.min_by(
            column, F.when(F.isnotnull(column), sort_key)
        ),
        accumulate=_last_value,
        combine=F.coalesce,
        looks_back=False,
    )


def series_max(value: Column) -> SeriesAggregate:
    return SeriesAggregate(
        lambda window: F.max(value).over(_unbounded_frame(window)),
        lambda _: F.max(value),
        F.max,
        F.greatest,
    )


def series_sum(value: Column) -> SeriesAggregate:
    return SeriesAggregate(
        lambda window: F.sum(value).over(_unbounded_frame(window)),
        lambda _: F.sum(value),
        F.sum,
        _add,
    )


def running_sum(value: Column) -> SeriesAggregate:
    """Build a cumulative sum that includes the current row. Summing a constant 1 gives the row number."""
    return replace(
        series_sum(value),
        over=lambda window: F.sum(value).over(_cumulative_frame(window)),
        looks_ahead=False,
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _last_value(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _add(own: Column, others: Column) -> Column:
    return F.coalesce(own + others, own, others)


def with_series_columns(
    df: DataFrame,
    series: SeriesSpec,
    trailing: Mapping[str, TrailingWindow] | None = None,
    folds: Mapping[str, SeriesAggregate] | None = None,
    stored: Sequence[str] = (),
) -> DataFrame:
    """Add the ``trailing`` window columns, then the aggregates in ``folds``, which may read or overwrite them.

    All added columns are null for rows with a null series key. ``df`` is read several times (count, sample,
    shuffle), so materialize it first if it is expensive to compute.

    If ``stored`` is given, only those columns are returned, backed by a scratch table. Use it when an aggregate reads a
    trailing column: partial aggregates are then computed from that table, which avoids sorting hot series twice.
    """
    trailing, folds = trailing or {}, folds or {}
    chunks = split_into_chunks(
        df, series, max((spec.reach for spec in trailing.values()), default=0)
    )
    window = series.piece_window()
    has_key = series.has_key()
    df, num_partitions = chunks.rows, -(
        -chunks.total // SORTED_ROWS.of(df.sparkSession)
    )
    if num_partitions > shuffle_partitions(df.sparkSession):
        # This replaces the window's own shuffle, whose partitions would grow until their sorts spill to disk.
        df = df.repartition(num_partitions, *series.keys, CHUNK)
    df = df.withColumns(
        {name: F.when(has_key, spec.over(window)) for name, spec in trailing.items()}
    )
    df = df.filter(~F.col(OVERLAP)).drop(OVERLAP)

    chunk_columns = {
        name: F.when(has_key, agg.over(window)) for name, agg in folds.items()
    }
    unchunked_df = df.withColumns(chunk_columns).drop(CHUNK)
    if not folds or chunks.is_cut is None:
        return (
            _materialize_series(unchunked_df.select(*stored))
            if stored
            else unchunked_df
        )

    partial_df = df.withColumns(
        {f"_own_{name}": column for name, column in chunk_columns.items()}
    )
    if stored:
        # Intermediate columns only feed the partial aggregates of split series, so null them out for other series.
        intermediate_columns = [
            name
            for name in df.columns
            if name in folds or name not in (*stored, *series.keys, CHUNK)
        ]
        masked_columns = {
            name: F.when(chunks.is_cut, F.col(name)) for name in intermediate_columns
        }
        df = partial_df = _materialize_series(partial_df.withColumns(masked_columns))
    other_chunks_df = _aggregate_other_chunks(df.filter(chunks.is_cut), series, folds)
    combined_columns = {
        name: agg.combine(F.col(f"_own_{name}"), F.col(f"_others_{name}"))
        for name, agg in folds.items()
    }
    joined_df = partial_df.join(
        F.broadcast(other_chunks_df), [*series.keys, CHUNK], "left"
    )
    return joined_df.withColumns(combined_columns).select(
        *(stored or unchunked_df.columns)
    )


def _materialize_series(df: DataFrame) -> DataFrame:
    with session_defaults(df.sparkSession, NUMERIC_PARQUET_CONF):
        return materialize(df, "series")


def _aggregate_other_chunks(
    df: DataFrame, series: SeriesSpec, folds: Mapping[str, SeriesAggregate]
) -> DataFrame:
    """For each chunk of a split series, compute each aggregate over the other chunks in its frame."""
    sort_key = series.sort_key()
    partial_aggs = (agg.summarize(sort_key).alias(name) for name, agg in folds.items())
    preceding_window, following_window = (
        Window.partitionBy(*series.keys)
        .orderBy(direction(CHUNK))
        .rowsBetween(Window.unboundedPreceding, -1)
        for direction in (F.asc, F.desc)
    )
    other_chunk_aggs = []
    for name, agg in folds.items():
        windows = compress(
            [preceding_window, following_window], [agg.looks_back, agg.looks_ahead]
        )
        accumulated = (agg.accumulate(F.col(name)).over(window) for window in windows)
        other_chunk_aggs.append(
            reduce(agg.combine, accumulated).alias(f"_others_{name}")
        )
    return (
        df.groupBy(*series.keys, CHUNK)
        .agg(*partial_aggs)
        .select(*series.keys, CHUNK, *other_chunk_aggs)
    )


def with_lags(
    df: DataFrame, series: SeriesSpec, column: str, offsets: Mapping[str, int]
) -> DataFrame:
    """Add lags of ``column``. ``offsets`` maps each output column name to its lag in rows."""
    return with_series_columns(
        df, series, {name: earlier(column, n) for name, n in offsets.items()}
    )


def with_rolling_means(
    df: DataFrame, series: SeriesSpec, column: str, window_sizes: Mapping[str, int]
) -> DataFrame:
    """Add rolling means of ``column``. ``window_sizes`` maps each output name to a row count, current row included."""
    return with_series_columns(
        df, series, {name: trailing_mean(column, n) for name, n in window_sizes.items()}
    )


def forward_fill(
    df: DataFrame, series: SeriesSpec, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``columns`` with the previous non-null value in the series. Leading nulls remain null."""
    return with_series_columns(
        df, series, folds={name: last_non_null(name) for name in columns}
    )


def backward_fill(
    df: DataFrame, series: SeriesSpec, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``columns`` with the next non-null value in the series. Trailing nulls remain null."""
    return with_series_columns(
        df, series, folds={name: next_non_null(name) for name in columns}
    )


def get_last_n_rows(
    df: DataFrame, series: SeriesSpec, n: int, ties_count_once: bool = False
) -> DataFrame:
    """Return the last ``n`` rows of each series. Spark limits each input partition to ``n`` per key before the shuffle.

    If ``ties_count_once`` is set, rows that tie on all order columns share a dense rank and count as one.
    """
    desc_window = Window.partitionBy(*series.keys).orderBy(
        *map(F.desc_nulls_first, series.order)
    )
    rank = (F.dense_rank() if ties_count_once else F.row_number()).over(desc_window)
    return (
        df.filter(series.has_key())
        .withColumn("_age", rank)
        .filter(F.col("_age") <= n)
        .drop("_age")
    )
