"""Column transforms that fit summary statistics and apply them as a projection.

Fit and transform are separate steps, so statistics can be fitted on training data only, saved as a small
table, and reused at scoring time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.joins import lookup_join
from roadpulse.operators.quantiles import (
    approx_quantiles,
    column_value_counts,
    exact_quantiles,
)
from roadpulse.sources.scratch import materialize
from roadpulse.sources.tables import create_small_df

MAX_INDICATOR_COLUMNS = 1_000
_CATEGORIES_PER_BUNDLE = 1_000


@dataclass(frozen=True)
class MedianImputer:
    """Imputes nulls and NaN with each column's median. Columns with no valid values stay null."""

    medians: dict[str, float | None]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], approx: bool = False
    ) -> MedianImputer:
        if approx:
            medians_df = approx_quantiles(df, columns, [0.5]).select(
                "column_name", "estimate"
            )
        else:
            medians_df = exact_quantiles(
                column_value_counts(df, columns), ["column_name"], {"median": 0.5}
            )
        return cls(dict.fromkeys(columns) | dict(medians_df.collect()))

    def transform(self, df: DataFrame) -> DataFrame:
        as_doubles = df.withColumns(
            {name: F.col(name).cast("double") for name in self.medians}
        )
        return as_doubles.fillna(
            {
                name: median
                for name, median in self.medians.items()
                if median is not None
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_df(
            spark, self.medians.items(), "column_name string, median double"
        )

    @classmethod
    def from_frame(cls, medians_df: DataFrame) -> MedianImputer:
        return cls({row.column_name: row.median for row in medians_df.collect()})


@dataclass(frozen=True)
class MinMaxScaler:
    """Scales each column's fitted range to [0, 1]. Values outside the range are not clipped."""

    ranges: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MinMaxScaler:
        values = (F.nanvl(F.col(name).cast("double"), F.lit(None)) for name in columns)
        bounds = df.agg(
            *(F.array(F.min(value), F.max(value)) for value in values)
        ).first()
        return cls(dict(zip(columns, map(tuple, bounds))))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: scale(F.col(name), lo, hi) for name, (lo, hi) in self.ranges.items()}
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        ranges = [(name, lo, hi) for name, (lo, hi) in self.ranges.items()]
        return create_small_df(
            spark, ranges, "column_name string, lo double, hi double"
        )

    @classmethod
    def from_frame(cls, ranges_df: DataFrame) -> MinMaxScaler:
        return cls({row.column_name: (row.lo, row.hi) for row in ranges_df.collect()})


def scale(value: Column, lo: float | None, hi: float | None) -> Column:
    """Return (value - lo) / (hi - lo), or null if the range is missing. A zero range is treated as 1."""
    if lo is None:
        return F.lit(None).cast("double")
    return (value.cast("double") - lo) / (hi - lo or 1.0)


def fit_imputer_and_scaler(
    df: DataFrame, impute_cols: Sequence[str], scale_cols: Sequence[str]
) -> tuple[MedianImputer, MinMaxScaler]:
    """Fit the imputer and scaler in one pass.

    A median lies within its column's range, so imputation cannot change the scaling bounds.
    """
    counts = column_value_counts(df, list(dict.fromkeys([*impute_cols, *scale_cols])))
    stats = exact_quantiles(
        counts, ["column_name"], {"lo": 0, "median": 0.5, "hi": 1}
    ).collect()
    medians = {row.column_name: row.median for row in stats}
    ranges = {row.column_name: (row.lo, row.hi) for row in stats}
    return (
        MedianImputer({name: medians.get(name) for name in impute_cols}),
        MinMaxScaler({name: ranges.get(name, (None, None)) for name in scale_cols}),
    )


def one_hot_encode(
    df: DataFrame,
    column: str,
    categories: Sequence[str] | None = None,
    drop_first: bool = True,
) -> DataFrame:
    """Replace ``column`` with a 0/1 indicator ``<column>_<category>`` per category. Nulls encode as all zeros.

    Categories are inferred from the data unless provided. Dropping the first in sorted order keeps the
    indicators from summing to a constant.
    """
    if categories is None:
        categories = [
            row[0] for row in _categories(df, column).take(MAX_INDICATOR_COLUMNS + 1)
        ]
    if len(categories) > MAX_INDICATOR_COLUMNS:
        raise ValueError(
            f"{column!r} has too many categories for a column each; use one_hot_long"
        )
    encoded_categories = sorted(categories)[1 if drop_first else 0 :]
    indicators = {
        f"{column}_{category}": F.col(column).eqNullSafe(category).cast("int")
        for category in encoded_categories
    }
    return df.withColumns(indicators).drop(column)


def one_hot_long(
    df: DataFrame, column: str, keys: Sequence[str], drop_first: bool = True
) -> DataFrame:
    """One-hot encode ``column`` in long format: ``keys``, ``column_name`` and ``indicator``.

    Unlike :func:`one_hot_encode`, this supports any number of categories. They are grouped into buckets of
    bounded size and joined to each row instead of being collected to the driver.
    """
    categories = materialize(_categories(df, column), "categories")
    n_categories, first_category = categories.agg(
        F.count("*"), F.min("_category")
    ).first()
    if drop_first:
        categories = categories.filter(F.col("_category") != first_category)
    n_buckets = n_categories // _CATEGORIES_PER_BUNDLE + 1
    buckets = categories.groupBy(
        F.pmod(F.hash("_category"), n_buckets).alias("_bundle")
    ).agg(F.collect_list("_category").alias("_categories"))
    exploded_df = df.select(
        *keys,
        column,
        F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))).alias("_bundle"),
    )
    return (
        lookup_join(exploded_df, buckets, ["_bundle"], "inner")
        .withColumn("_category", F.explode("_categories"))
        .select(
            *keys,
            F.concat(F.lit(f"{column}_"), "_category").alias("column_name"),
            F.col(column).eqNullSafe(F.col("_category")).cast("int").alias("indicator"),
        )
    )


def _categories(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).alias("_category")).dropna().distinct()
