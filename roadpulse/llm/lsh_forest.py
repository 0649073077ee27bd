"""Generate near-duplicate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a set with a sequence of MinHash values and is stored as a sorted list of those labels. Sets that
share the first ``min_depth`` values form a *region* (an LSH bucket). A set's *leaf* is at the smallest depth where at
most ``leaf_size`` sets share its prefix, so trees are shallow in sparse regions and deep in dense ones. A set's
candidates are the other sets in its leaf and its neighbours in sort order, which share the longest prefix with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.arrays import splitmix64_mix
from roadpulse.llm.shingles import min_hashes
from roadpulse.sources.scratch import materialize

_BATCHES_PER_CHUNK = 32


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest parameters.

    Two sets with Jaccard similarity s share no region with probability (1 - s**min_depth)**trees. With the defaults,
    that is 7e-5 at 0.8, 8e-7 at 0.85 and 5e-10 at 0.9.
    """

    trees: int = 24
    min_depth: int = 5
    max_depth: int = 12
    leaf_size: int = 4

    def __post_init__(self) -> None:
        if (
            self.trees < 1
            or self.leaf_size < 2
            or not 1 <= self.min_depth < self.max_depth <= self.min_depth + 7
        ):
            raise ValueError(
                "A forest needs a tree, leaves of two or more, and 1 to 7 levels below min_depth"
            )


def tree_labels(
    hashes: np.ndarray, offsets: np.ndarray, shape: ForestSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the region hash and the path below it (one byte per level) for each set and tree."""
    signatures = min_hashes(hashes, offsets, shape.trees * shape.max_depth).reshape(
        -1, shape.trees, shape.max_depth
    )
    regions = splitmix64_mix(np.arange(1, shape.trees + 1, dtype=np.uint64))
    paths = np.uint64(0)
    for depth in range(shape.min_depth):
        regions = splitmix64_mix(regions ^ signatures[:, :, depth])
    for depth in range(shape.min_depth, shape.max_depth):
        paths = paths << np.uint64(8) | splitmix64_mix(
            signatures[:, :, depth]
        ) & np.uint64(255)
    return regions.astype(np.int64), paths.astype(np.int64)


def search_forest(
    sets: DataFrame, shape: ForestSettings, threshold_pct: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs (``a``, ``b``) and the members (``region``, ``node``) of regions not fully searched.

    ``sets`` has columns ``node``, ``size``, ``regions`` and ``paths``. Single-leaf regions are small, so all their
    pairs are considered. In dense regions, each set selects two neighbours across all trees: the one with the longest
    common prefix, and the one with the lowest node ID, which links a large duplicate cluster to one member. Entries
    are range-partitioned, so a region of any size can be split across tasks.
    """
    entries = sets.select(
        "node",
        "size",
        F.inline(F.arrays_zip("regions", "paths")).alias("region", "path"),
    )
    sorted_entries = entries.repartitionByRange(
        "region", "path", "node"
    ).sortWithinPartitions("region", "path", "node")

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            yield from _search_chunk(pa.Table.from_batches(chunk), shape, threshold_pct)

    results = sorted_entries.mapInArrow(
        search_partition,
        "a bigint, b bigint, shared bigint, crowded boolean, region bigint",
    )
    results = materialize(results, "neighbours")
    pairs = results.filter("region is null")
    selected_neighbours = F.array(
        F.max_by("a", F.struct("shared", -F.col("a"))), F.min("a")
    )
    dense_pairs = (
        pairs.filter("crowded")
        .groupBy("b")
        .agg(F.explode(selected_neighbours).alias("a"))
    )
    candidates = pairs.filter("not crowded").select("a", "b").unionByName(dense_pairs)
    return candidates, results.filter("region is not null").select(
        "region", F.col("a").alias("node")
    )


def _search_chunk(
    entries: pa.Table, shape: ForestSettings, threshold_pct: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs, then the members of dense regions and of the chunk's first and last regions.

    The first and last regions are included because they may cross the chunk boundary.
    """
    node, size, region, path = (
        entries[name].to_numpy() for name in ("node", "size", "region", "path")
    )
    path_prefix_len = sum(
        (path[1:] ^ path[:-1]) >> 8 * level == 0
        for level in range(shape.max_depth - shape.min_depth)
    )
    adjacent_prefix_len = (region[1:] == region[:-1]) * (
        shape.min_depth + path_prefix_len
    )
    leaf_depth = shape.min_depth + sum(
        _find_runs(adjacent_prefix_len >= level)[1] > shape.leaf_size
        for level in range(shape.min_depth, shape.max_depth)
    )
    is_dense = leaf_depth > shape.min_depth

    def build_batch(
        left: np.ndarray, right: np.ndarray, prefix_len: np.ndarray, regions: pa.Array
    ) -> pa.RecordBatch:
        low = np.minimum(node[left], node[right])
        high = np.maximum(node[left], node[right])
        return pa.record_batch(
            {
                "a": low,
                "b": high,
                "shared": prefix_len,
                "crowded": is_dense[left],
                "region": regions,
            }
        )

    def build_pairs(
        left: np.ndarray, right: np.ndarray, prefix_len: np.ndarray
    ) -> pa.RecordBatch:
        size_mask = 100 * np.minimum(
            size[left], size[right]
        ) >= threshold_pct * np.maximum(size[left], size[right])
        return build_batch(
            left[size_mask],
            right[size_mask],
            prefix_len[size_mask],
            pa.nulls(int(size_mask.sum()), pa.int64()),
        )

    prefix_len = adjacent_prefix_len
    for gap in range(1, min(shape.leaf_size, len(node))):
        idx = np.flatnonzero(
            prefix_len >= (shape.min_depth if gap == 1 else leaf_depth[:-gap])
        )
        yield build_pairs(idx, idx + gap, prefix_len[idx])
        prefix_len = np.minimum(prefix_len[:-1], adjacent_prefix_len[gap:])

    run_starts, run_lengths = _find_runs(adjacent_prefix_len == shape.max_depth)
    oversized_idx = np.flatnonzero(
        (run_lengths > shape.leaf_size) & (run_starts < np.arange(len(node)))
    )
    yield build_pairs(
        run_starts[oversized_idx], oversized_idx, leaf_depth[oversized_idx]
    )

    member_idx = np.flatnonzero(
        is_dense | (region == region[0]) | (region == region[-1])
    )
    yield build_batch(
        member_idx, member_idx, leaf_depth[member_idx], pa.array(region[member_idx])
    )


def _find_runs(matches_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each entry's run of consecutive matching entries."""
    bounds = np.flatnonzero(np.concatenate([[True], ~matches_next, [True]]))
    lengths = np.diff(bounds)
    return np.repeat(bounds[:-1], lengths), np.repeat(lengths, lengths)
