"""Traffic jobs and reports built from the operators.

Functions that take ``(spark, data_dir)`` read the input tables in ``data_dir`` and return their result.
Jobs that produce tables also have a variant that takes DataFrames and an output directory. Each module has a
``*_sql`` counterpart with DuckDB reference queries, and the tests check that both produce the same results.
"""
