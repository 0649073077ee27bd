"""SparkSession setup and the library's performance tuning settings."""

from __future__ import annotations

import socket
import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark config setting. Settings affect how work is distributed, never the results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a lookup table that is broadcast rather than shuffled.
BROADCAST_BYTES = Setting("spark.roadpulse.broadcastBytes", 64 * 1024 * 1024)
# Minimum number of rows that justifies a separate task.
MIN_CHUNK_ROWS = Setting("spark.roadpulse.minPieceRows", 16_384)
# Maximum rows per chunk of a hot key, regardless of the shuffle partition count, until MAX_CHUNKS is reached.
MAX_CHUNK_ROWS = Setting("spark.roadpulse.maxPieceRows", 4_000_000)
# The equivalent limit for exact splits, where only chunks containing a split or fold boundary are sorted.
RANKED_ROWS = Setting("spark.roadpulse.rankedRows", 250_000)
# Target rows per task for in-memory aggregation when the grouping keys are nearly unique.
GROUPED_ROWS = Setting("spark.roadpulse.groupedRows", 500_000)
# Approximate maximum number of series rows sorted per task, regardless of the shuffle partition count.
SORTED_ROWS = Setting("spark.roadpulse.sortedRows", 2_000_000)
# Number of salt values per join key when a stream's lookup table is too large to broadcast.
STREAM_SALTS = Setting("spark.roadpulse.streamSalts", 16)
# Number of buckets in a new keyed table. A batch reads and rewrites only the affected buckets.
TABLE_BUCKETS = Setting("spark.roadpulse.tableBuckets", 16)

# Spark's default 4 MB file open cost limits a task to 32 small files, so task startup overhead dominates.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": 256 * 1024}
# For numeric scratch tables. Delta encoding stores ascending IDs and timestamps in a few bits each.
NUMERIC_PARQUET_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.writer.version": "v2",
}

CHUNKS_PER_PARTITION = 4
MAX_CHUNKS = 32_768
SAMPLES_PER_CHUNK = 128


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_chunk_size(
    spark: SparkSession, total_rows: int, max_rows: Setting = MAX_CHUNK_ROWS
) -> int:
    """Return the chunk size for splitting hot keys in a table of ``total_rows`` rows.

    A key is hot if it fills more than ``CHUNKS_PER_PARTITION`` chunks, a threshold of at most one average shuffle
    partition. A table of any size has at most ``MAX_CHUNKS`` chunks, which bounds every list of hot keys or
    chunk boundaries that the operators broadcast.
    """
    n_chunks = max(
        CHUNKS_PER_PARTITION * shuffle_partitions(spark),
        -(-total_rows // max_rows.of(spark)),
    )
    return max(MIN_CHUNK_ROWS.of(spark), -(-total_rows // min(n_chunks, MAX_CHUNKS)))


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(defaults[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("roadpulse").config(
        "spark.ui.enabled", "false"
    )
    # TCP delayed ACKs stall small batches, which triples the duration of a boosting pass.
    builder = builder.config(
        "spark.python.unix.domain.socket.enabled",
        str(hasattr(socket, "AF_UNIX")).lower(),
    )
    # Capturing call sites costs several JVM round trips per column expression.
    builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()
