"""Working space on shared storage, for intermediate tables that must outlive any one executor."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from roadpulse.sources.folders import join_path, resolve_hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

_RUN_FOLDER = f"roadpulse-{uuid.uuid4().hex}"
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_Arguments = ParamSpec("_Arguments")


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path inside this run's own folder under ``spark.checkpoint.dir``.

    The run's folder is removed when the application ends, so results to keep belong elsewhere.
    """
    file_system, run_folder = resolve_hadoop_path(
        spark, join_path(_get_scratch_root(spark), _RUN_FOLDER)
    )
    if not file_system.exists(run_folder):
        file_system.mkdirs(run_folder)
        file_system.deleteOnExit(run_folder)
    return join_path(run_folder.toString(), f"{purpose}-{uuid.uuid4().hex}")


def scoped_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A :func:`scratch_path` that is removed as soon as the enclosing :func:`scratch_scope`, if any, ends."""
    path = scratch_path(spark, purpose)
    if (scope := _scope.get()) is not None:
        file_system, own_folder = resolve_hadoop_path(spark, path)
        scope.callback(file_system.delete, own_folder, True)
    return path


def materialize(rows: DataFrame, purpose: str = "rows", **parquet_options) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return a frame that reads it.

    Unlike a cache this cuts the lineage, survives the loss of executors, lets later passes read only the
    columns they need and gives the optimizer a true size. The table lasts until the enclosing
    :func:`scratch_scope` ends, or else until the application does.
    """
    spark = rows.sparkSession
    path = scoped_scratch_path(spark, purpose)
    rows.write.options(**parquet_options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[ExitStack]:
    """Remove the tables materialized in a block, or in a decorated function, once it ends.

    It keeps loops and streams from filling the shared folder. Whatever leaves the scope must not read them.
    """
    with ExitStack() as scope:
        token = _scope.set(scope)
        try:
            yield scope
        finally:
            _scope.reset(token)


def materialized(
    build: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Make a function materialize its result for the caller and remove every table it wrote on the way."""

    @wraps(build)
    def run(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        caller = copy_context()
        with scratch_scope():
            return caller.run(
                materialize, build(*args, **kwargs), build.__name__.strip("_")
            )

    return run
