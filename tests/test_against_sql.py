"""Check that each query with a SQL equivalent returns the same rows as its reference SQL in DuckDB."""

from __future__ import annotations

from importlib import import_module

import pytest

from tests.support import assert_same_rows, run_sql

BATCH_MODULES = "density history timeline splitting features diagnostics ingest maintenance requests routes evaluation scoring"
STREAM_MODULES = "files readings requests scores"
MODULE_PAIRS = [
    *(
        (f"roadpulse.plans.{name}", f"roadpulse.plans.{name}_sql")
        for name in BATCH_MODULES.split()
    ),
    *(
        (f"roadpulse.streaming.{name}", "roadpulse.streaming.results_sql")
        for name in STREAM_MODULES.split()
    ),
]


def query_sql_pairs():
    """Yield a pytest parameter set pairing each query with the SQL constant of the same name in uppercase."""
    for query_module_name, sql_module_name in MODULE_PAIRS:
        query_module, sql_constants = import_module(query_module_name), vars(
            import_module(sql_module_name)
        )
        for name, query in vars(query_module).items():
            if (
                name.islower()
                and name.upper() in sql_constants
                and query.__module__ == query_module_name
            ):
                yield pytest.param(query, sql_constants[name.upper()], id=name)


parametrize_queries = pytest.mark.parametrize(("query", "sql"), list(query_sql_pairs()))


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query, sql):
    assert_same_rows(query(spark, sample_dir), run_sql(sql, sample_dir))


@parametrize_queries
def test_matches_sql_on_edge_cases_with_forced_chunking_and_salting(
    stressed, awkward_dir, query, sql
):
    assert_same_rows(query(stressed, awkward_dir), run_sql(sql, awkward_dir))


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_same_rows(query(spark, empty_dir), run_sql(sql, empty_dir))
