"""Output tables that support overwrite, append and upsert on top of immutable files.

A table is a directory of numbered Parquet writes plus a commit log::

    00000001/                  data files of one write
    00000002/_bucket=5/        keyed table writes have one partition directory per affected bucket
    _commits/00000002.json     the table's active writes and committed batch ids

A write becomes visible only when committed, so a job that fails midway leaves the table unchanged and concurrent
readers are unaffected. Superseded writes are not deleted; cleanup is left to the storage retention policy, which must
preserve ``_commits``. Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.operators.joins import lookup_join
from roadpulse.session import TABLE_BUCKETS, session_defaults
from roadpulse.sources.commits import Commit, CommitLog, add_to_ranges
from roadpulse.sources.folders import join_path, exists, folder_bytes, list_names

_BUCKET, _VERSION = "_bucket", "_version"
_IDS_PER_RANGE = 65_536
_MAX_FILES_PER_TASK = 32


class OutputTable:
    """A table that supports full overwrites and batch appends. Append cost does not grow with table history."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = str(path)
        self._schema = schema
        self._log = CommitLog(spark, self.path)

    @staticmethod
    def open(spark: SparkSession, path: str) -> OutputTable:
        """Open the table at ``path``, returning a :class:`KeyedTable` if it was written with a key."""
        table = OutputTable(spark, path)
        key = table._current().key
        return KeyedTable(spark, path, key) if key else table

    def exists(self) -> bool:
        return self._log.latest().number > 0

    def has_batch(self, batch_id: int) -> bool:
        return any(
            first <= batch_id <= last for first, last in self._log.latest().batches
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame that reads the written data."""
        self._commit(rows, replace(self._log.latest(), writes=[], buckets={}))
        return self.read()

    def apply_batch(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Write and commit a batch of rows, skipping it if ``batch_id`` is already committed."""
        state = self._log.latest()
        if batch_id is None:
            self._commit(rows, state)
        elif not self.has_batch(batch_id):
            self._commit(
                rows, replace(state, batches=add_to_ranges(state.batches, batch_id))
            )

    def read(self) -> DataFrame:
        state = self._current()
        paths = [
            self._folder(number)
            for first, last in state.writes
            for number in range(first, last + 1)
        ]
        return self.spark.read.schema(
            self._schema or _parse_commit_schema(state)
        ).parquet(*paths)

    def _current(self) -> Commit:
        state = self._log.latest()
        if not state.number:
            raise FileNotFoundError(f"No complete table at {self.path}")
        return state

    def _commit(self, rows: DataFrame, state: Commit) -> None:
        self._log.append(
            self._add(
                rows, replace(state, number=state.number + 1, schema=rows.schema.json())
            )
        )

    def _add(self, rows: DataFrame, state: Commit) -> Commit:
        state = self._write(rows.write, state)
        return replace(state, writes=add_to_ranges(state.writes, state.last_write))

    def _write(self, writer: DataFrameWriter, state: Commit) -> Commit:
        """Write to the next unused numbered directory, skipping uncommitted output from interrupted jobs."""
        number = next(
            n
            for n in count(state.last_write + 1)
            if not exists(self.spark, self._folder(n))
        )
        writer.parquet(self._folder(number))
        return replace(state, last_write=number)

    def _folder(self, number: int) -> str:
        return join_path(self.path, f"{number:08d}")


class KeyedTable(OutputTable):
    """A merge-on-read table that upserts each batch by ``key``.

    Keys must be non-null and unique within a batch. A row's bucket is the integer SQL expression ``bucket_by`` modulo
    ``spark.roadpulse.tableBuckets``, which is fixed at the first write. The expression must give the same value for
    all versions of a row, and should co-locate rows that are updated together.

    A batch writes only its own rows. When a bucket exceeds ``max_changes`` writes, its most recent writes are
    compacted. An older write is included only once the newer ones total at least half its size, so each row is
    rewritten a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: list[str],
        bucket_by: str = "0",
        max_changes: int = 16,
    ):
        if not key or not all(name.isidentifier() for name in key):
            raise ValueError(f"A key needs plain column names, not {key}")
        super().__init__(spark, path)
        self.key = key
        self.bucket_by = bucket_by
        self.max_changes = max_changes

    def read(self) -> DataFrame:
        """Return the latest row for each key.

        Each bucket's base (oldest) write is shuffled only if the keys of later writes are too large to broadcast.
        """
        state = self._current()
        return self._reconciled(state, state.buckets).drop(_VERSION)

    def versions(self, near: DataFrame | None = None) -> DataFrame:
        """Scan all stored row versions, optionally pruning to the buckets that the rows of ``near`` map to.

        To read a small subset of a large table, filter the result and deduplicate it with :meth:`newest`.
        """
        state = self._current()
        if near is None or len(state.buckets) < 2:
            return self._scan(state, state.buckets)
        matching_buckets = (
            str(bucket)
            for (bucket,) in near.selectExpr(state.bucket_sql).distinct().collect()
        )
        return self._scan(
            state,
            {bucket: state.buckets.get(bucket, []) for bucket in matching_buckets},
        )

    def newest(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate ``versions_df`` by key, keeping the most recently written row."""
        return self._newest(versions_df).drop(_VERSION)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(self.key).orderBy(F.desc(_VERSION))
        return (
            versions_df.withColumn("_age", F.row_number().over(version_window))
            .filter("_age = 1")
            .drop("_age")
        )

    def _add(self, rows: DataFrame, state: Commit) -> Commit:
        bucket_sql = (
            state.bucket_sql
            or f"pmod({self.bucket_by}, {TABLE_BUCKETS.of(self.spark)})"
        )
        state = replace(state, key=self.key, bucket_sql=bucket_sql)
        state = self._write_buckets(
            rows.withColumn(_VERSION, F.lit(state.number).cast("bigint")), state
        )
        over_limit = {
            bucket: writes
            for bucket, writes in state.buckets.items()
            if len(writes) > self.max_changes
        }
        if not over_limit:
            return state
        to_merge = {
            bucket: self._worth_merging(bucket, writes)
            for bucket, writes in over_limit.items()
        }
        retained = {
            bucket: writes[: -len(to_merge[bucket])]
            for bucket, writes in over_limit.items()
        }
        return self._write_buckets(
            self._reconciled(state, to_merge),
            replace(state, buckets=state.buckets | retained),
        )

    def _write_buckets(self, rows: DataFrame, state: Commit) -> Commit:
        bucketed_df = self._laid_out(
            rows.withColumn(_BUCKET, F.expr(state.bucket_sql)), state
        )
        state = self._write(bucketed_df.write.partitionBy(_BUCKET), state)
        partition_specs = (
            name.partition("=")
            for name in list_names(self.spark, self._folder(state.last_write))
        )
        written_buckets = (
            bucket for column, _, bucket in partition_specs if column == _BUCKET
        )
        updated_buckets = {
            bucket: [*state.buckets.get(bucket, []), state.last_write]
            for bucket in written_buckets
        }
        return replace(state, buckets=state.buckets | updated_buckets)

    def _laid_out(self, bucketed_df: DataFrame, state: Commit) -> DataFrame:
        return bucketed_df.hint("rebalance", _BUCKET)

    def _worth_merging(self, bucket: str, writes: list[int]) -> list[int]:
        sizes = [
            folder_bytes(self.spark, self._bucket_folder(number, bucket))
            for number in writes
        ]
        start_index = (len(writes) - 1) // 2
        while start_index and sizes[start_index - 1] <= 2 * sum(sizes[start_index:]):
            start_index -= 1
        return writes[start_index:]

    def _reconciled(self, state: Commit, buckets: Mapping[str, list[int]]) -> DataFrame:
        base_df = self._scan(
            state, {bucket: writes[:1] for bucket, writes in buckets.items()}
        )
        if all(len(writes) < 2 for writes in buckets.values()):
            return base_df
        delta_writes = {bucket: writes[1:] for bucket, writes in buckets.items()}
        unchanged_df = lookup_join(
            base_df,
            self._scan(state, delta_writes).select(self.key),
            self.key,
            "left_anti",
        )
        return unchanged_df.select(base_df.columns).unionByName(
            self._newest_in(state, delta_writes)
        )

    def _newest_in(self, state: Commit, buckets: Mapping[str, list[int]]) -> DataFrame:
        return self._newest(self._scan(state, buckets))

    def _scan(self, state: Commit, buckets: Mapping[str, Iterable[int]]) -> DataFrame:
        paths = [
            self._bucket_folder(number, bucket)
            for bucket, writes in buckets.items()
            for number in writes
        ]
        return self.spark.read.schema(
            _parse_commit_schema(state).add(_VERSION, "long")
        ).parquet(*paths)

    def _bucket_folder(self, number: int, bucket: str) -> str:
        return join_path(self._folder(number), f"{_BUCKET}={bucket}")


class BulkKeyedTable(KeyedTable):
    """A :class:`KeyedTable` for already shuffled batches that have unique keys and cover much of the table.

    Batches are not reshuffled: each task writes directly to its rows' buckets, unless the bucket count is high enough
    to produce small files. A bucket's latest write is never superseded, so reads shuffle only its keys.
    """

    def _write_buckets(self, rows: DataFrame, state: Commit) -> Commit:
        # Allow one concurrent file writer per bucket so that tasks can skip sorting by bucket.
        with session_defaults(
            self.spark,
            {"spark.sql.maxConcurrentOutputFileWriters": _MAX_FILES_PER_TASK + 1},
        ):
            return super()._write_buckets(rows, state)

    def _laid_out(self, bucketed_df: DataFrame, state: Commit) -> DataFrame:
        num_buckets = max(len(state.buckets), TABLE_BUCKETS.of(self.spark))
        return (
            bucketed_df
            if num_buckets <= _MAX_FILES_PER_TASK
            else super()._laid_out(bucketed_df, state)
        )

    def _newest_in(self, state: Commit, buckets: Mapping[str, list[int]]) -> DataFrame:
        latest_df = self._scan(
            state, {bucket: writes[-1:] for bucket, writes in buckets.items()}
        )
        if all(len(writes) < 2 for writes in buckets.values()):
            return latest_df
        older_df = self._scan(
            state, {bucket: writes[:-1] for bucket, writes in buckets.items()}
        )
        latest_keys = latest_df.select(
            *self.key, _VERSION, F.lit(True).alias("_is_last")
        )
        deduped_df = self._newest(
            older_df.unionByName(latest_keys, allowMissingColumns=True)
        ).filter("_is_last IS NULL")
        return deduped_df.drop("_is_last").unionByName(latest_df)


def bucket_by_id_range(id_column: str) -> str:
    """Return a ``bucket_by`` expression for ids assigned in arrival order.

    Consecutive ids share a bucket, so each batch writes to only a few buckets.
    """
    return f"{id_column} div {_IDS_PER_RANGE}"


def _parse_commit_schema(state: Commit) -> StructType:
    return StructType.fromJson(json.loads(state.schema))


def write_output(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite table ``name`` in ``output_dir`` with ``rows`` and return a DataFrame that reads the written data."""
    return OutputTable(rows.sparkSession, join_path(output_dir, name)).replace(rows)


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the current snapshot of table ``name`` in ``output_dir``."""
    return OutputTable.open(spark, join_path(output_dir, name)).read()
