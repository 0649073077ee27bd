"""Data profiling: schema summaries, null counts, row previews and per-key maximums."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from roadpulse.operators.joins import lookup_join
from roadpulse.sources.scratch import materialize


def schema_info(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, and missing and non-missing counts. NaN counts as missing."""
    row_count = F.count("*")
    column_stats = []
    for position, field in enumerate(df.schema):
        missing_count = F.count_if(_is_missing(field))
        column_stats.append(
            {
                "column_name": F.lit(field.name),
                "position": F.lit(position),
                "data_type": F.lit(field.dataType.simpleString()),
                "n_rows": row_count,
                "non_missing": row_count - missing_count,
                "missing": missing_count,
            }
        )
    return aggregate_to_rows(df, column_stats)


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``nulls`` and ``non_nulls`` for every column, computed in a single pass."""
    return schema_info(df).selectExpr(
        "column_name", "missing AS nulls", "non_missing AS non_nulls"
    )


def aggregate_to_rows(
    df: DataFrame,
    agg_specs: Sequence[Mapping[str, Column]],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute all ``agg_specs`` in a single pass and return one row per group and spec."""
    structs = [
        F.struct(*(expr.alias(name) for name, expr in spec.items()))
        for spec in agg_specs
    ]
    return (
        df.groupBy(*group_by)
        .agg(F.array(*structs).alias("_entries"))
        .select(*group_by, F.inline("_entries"))
    )


def _is_missing(field: StructField) -> Column:
    column = F.col("`" + field.name.replace("`", "``") + "`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by`` ascending, with a 1-based ``position`` column."""
    fields = [*order_by, *(name for name in df.columns if name not in order_by)]
    head_df = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("first"))
    )
    numbered_df = head_df.select(F.posexplode("first"))
    return numbered_df.select(
        (F.col("pos") + 1).alias("position"), *(f"col.{name}" for name in df.columns)
    )


def rank_features(
    report_df: DataFrame,
    score: Column,
    partition_by: Sequence[str],
    output_col: str = "rank",
    feature_col: str = "feature",
) -> DataFrame:
    """Rank features from 1 within each group by descending score, with nulls last and ties broken by feature name."""
    window = Window.partitionBy(*partition_by).orderBy(
        score.desc_nulls_last(), feature_col
    )
    return report_df.withColumn(output_col, F.row_number().over(window))


def group_max(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Return the maximum of ``column`` for each non-null key, as ``output_col``."""
    return (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.max(column).alias(output_col))
    )


def with_group_max(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Add the per-key maximum of ``column`` to every row, using an aggregation and lookup join instead of a window."""
    max_df = materialize(group_max(df, keys, column, output_col), "maxima")
    return lookup_join(df, max_df, keys).select(*df.columns, output_col)
