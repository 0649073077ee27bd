"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadpulse.sources.folders import list_names
from roadpulse.sources.scratch import scratch_path
from roadpulse.sources.tables import SCHEMAS


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def write_table(data_dir: Path, name: str, rows: Sequence[Sequence]) -> None:
    """Write ``rows`` to Parquet as the input table ``name``, using that table's schema."""
    columns_ddl = (
        SCHEMAS[name]
        .replace("timestamp_ntz", "timestamp")
        .replace("array<double>", "double[]")
    )
    columns_ddl = (
        columns_ddl.replace("array<struct<", "struct(")
        .replace(">>", ")[]")
        .replace(":", "")
    )
    with duckdb.connect() as conn:
        schema = (
            conn.sql(f"CREATE TABLE blank ({columns_ddl}); FROM blank")
            .to_arrow_table()
            .schema
        )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(
        table, Path(data_dir) / f"{name}.parquet", row_group_size=max(1, len(rows) // 3)
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats to nine digits."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            mismatches = [
                (actual_val, expected_val)
                for actual_val, expected_val in pairs
                if actual_val != expected_val
            ]
            assert not mismatches[:5], name


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    rounded_cols = {
        name: pc.round(table[name], 9).cast(pa.float32())
        for name in table.column_names
        if name not in exact_cols
    }
    sort_keys = pa.table(exact_cols | rounded_cols)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def collect_tuples(df: DataFrame, *order_by: str) -> list[tuple]:
    return [tuple(row) for row in (df.orderBy(*order_by) if order_by else df).collect()]


def list_scratch_tables(spark: SparkSession) -> list[str]:
    return list_names(spark, scratch_path(spark, "any").rpartition("/")[0])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
