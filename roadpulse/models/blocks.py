"""Cache training rows as compact blocks and aggregate histograms over them."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from roadpulse.models import kernels
from roadpulse.session import MIN_CHUNK_ROWS

# Number of partial histograms merged per task. Merging repeats until the result to collect is within both limits.
MERGE_FAN_IN = 16
MAX_FETCHED_CELLS = 2**24
MAX_ROWS_PER_TASK = 50_000_000
# Maximum length of a chain of cached RDDs, each derived from the previous one. Every task carries this lineage.
MAX_CHAINED_CACHES = 25

# Maximum histogram cells per feature bundle, and minimum rows per cell in each task.
_MAX_BUNDLE_CELLS = 2**15
_ROWS_PER_BUNDLE_CELL = 16
# Per-task and per-row cost of updating the cached residuals, relative to applying one tree to one row.
_REWRITE_TASK_COST = 5_000_000
_REWRITE_ROW_COST = 3


def _choose_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Use one task per core, since each returns a full histogram, unless tasks would be too small or too large."""
    cores = spark.sparkContext.defaultParallelism
    max_tasks = math.ceil(n_rows / min(8 * MIN_CHUNK_ROWS.of(spark), MAX_ROWS_PER_TASK))
    return min(max_tasks, cores * math.ceil(n_rows / (cores * MAX_ROWS_PER_TASK)))


class TrainingBlocks:
    """Rows of (features..., label, weight, draw, group), binned for each fit and packed into columnar blocks.

    The rows are shuffled once, regardless of the number of fits. Rows with identical bins and draws are
    indistinguishable to a fit's trees and are merged into one weighted row. A block uses about one byte per feature
    value and is cached in the format Python reads, so the JVM only passes it through. Fits that subsample rows
    cache their shared data once.

    Nothing is written to shared storage. Spark recomputes lost blocks from the shuffle output and the finished trees.
    """

    def __init__(self, rows: DataFrame, fits: Sequence[kernels.FitRows], n_rows: int):
        self._tasks = _choose_num_tasks(rows.sparkSession, n_rows)
        self._rows_per_task = n_rows / self._tasks
        self._bundle_cells = min(
            _MAX_BUNDLE_CELLS,
            int(self._rows_per_task / len(fits) / _ROWS_PER_BUNDLE_CELL),
        )
        groups = [group for fit in fits for group in fit["groups"]]
        fits_per_row = len(groups) / len(set(groups))
        n_buckets = self._tasks * math.ceil(
            self._rows_per_task / fits_per_row / kernels.MERGE_ROWS
        )
        binned_df = rows.mapInArrow(
            partial(kernels.code_rows, fits, n_buckets), kernels.CODED_SCHEMA
        )
        packed_rdd = binned_df.repartitionById(n_buckets, "bucket").rdd.mapPartitions(
            partial(kernels.pack_families, fits)
        )
        self._packed = packed_rdd.coalesce(self._tasks)
        self._absorbed: dict[int, list[kernels.TupleTree]] = {
            fit_id: [] for fit_id in range(len(fits))
        }
        self._caches: list[RDD] = [
            self._packed.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        ]
        self._chained = 0

    @property
    def trees_per_rewrite(self) -> int:
        """Number of finished trees to reapply on each pass before updating the cached residuals becomes cheaper.

        This is two for tasks with millions of rows, and higher when task startup overhead dominates.
        """
        return round(
            math.sqrt(
                _REWRITE_TASK_COST / max(self._rows_per_task, kernels.BLOCK_ROWS)
                + _REWRITE_ROW_COST
            )
        )

    def histograms(
        self, requests: Mapping[int, kernels.FitRequest], size: int
    ) -> np.ndarray:
        """Compute per-partition histograms in one pass and merge them with a tree reduction."""
        sum_partition = partial(kernels.sum_histograms, requests, self._bundle_cells)
        sums_rdd = (
            self._caches[-1].flatMap(kernels.blocks_of).mapPartitions(sum_partition)
        )
        n_partitions = self._tasks
        while n_partitions > max(1, min(MERGE_FAN_IN, MAX_FETCHED_CELLS // size)):
            n_partitions = math.ceil(n_partitions / MERGE_FAN_IN)
            keyed_rdd = sums_rdd.mapPartitionsWithIndex(
                partial(kernels.address_histograms, n_partitions)
            )
            sums_rdd = keyed_rdd.reduceByKey(operator.add, n_partitions).values()
        total = sum(sums_rdd.collect())
        self._release(keep=1)
        return total

    def absorb(self, trees_by_fit: Mapping[int, Sequence[kernels.TupleTree]]) -> None:
        """Subtract the finished trees' predictions from the residuals and drop the blocks of all other fits.

        The update is lazy and runs as part of the next pass.
        """
        self._absorbed = {
            fit_id: [*self._absorbed[fit_id], *trees]
            for fit_id, trees in trees_by_fit.items()
        }
        source_rdd, self._chained = self._caches[-1], self._chained + 1
        if self._chained > MAX_CHAINED_CACHES:
            source_rdd, trees_by_fit, self._chained = self._packed, self._absorbed, 1
        updated_rdd = source_rdd.mapPartitions(
            partial(kernels.absorb_trees, trees_by_fit)
        )
        self._caches.append(updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))

    def close(self) -> None:
        self._release(keep=0)

    def _release(self, keep: int) -> None:
        while len(self._caches) > keep:
            self._caches.pop(0).unpersist()
