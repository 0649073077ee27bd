"""NumPy kernels that run inside Spark tasks: batched tree traversal and histogram aggregation."""

from __future__ import annotations

import gc
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain
from typing import TypedDict

import numpy as np
import pyarrow as pa

from roadpulse.session import register_module_by_value

register_module_by_value(__name__)

LEAF = -1
MISSING_CODE = 0
NOT_SUMMED = -1
# Maximum rows and bytes per block. The byte limit is just under a power of two so blocks fill whole JVM heap regions.
BLOCK_ROWS, BLOCK_BYTES = 131_072, 2**21 - 2**12
# Batch size for merging duplicate rows.
MERGE_ROWS = 524_288
CODED_SCHEMA = "bucket int, codes binary, groups binary, draws binary, weights binary, totals binary"
# Shuffle compression only exploits repeated sequences. These columns have few, but their byte frequencies are skewed.
_COMPRESSED, _CODEC = ("codes", "totals"), "zstd"

# When a pass selects more than this fraction of a block, zero-weighting the other rows is cheaper than filtering them.
_ROW_SELECTION_THRESHOLD = 0.7
# An unfrozen object count above this means the worker's imports have not been frozen yet.
_GC_FREEZE_THRESHOLD = 50_000

# A tree is a list of (feature, threshold, left, right, missing, value), with the root first.
TupleTree = Sequence[tuple]
# Named arrays with rows along the last axis. A block pairs a fit index with a batch of that fit's rows.
RowBatch = dict[str, np.ndarray]
Block = tuple[int, RowBatch]
# Blocks cached as a single value, so arrays they share are stored only once. Codes may be a list of columns.
BlockGroup = list[Block]


class TreeRequest(TypedDict):
    """Histogram request: the current tree, the leaves to aggregate, cells per feature and row sampling parameters."""

    tree: TupleTree
    leaves: list[int]
    widths: dict[int, int]
    multiplier: int
    last_draw: int


class FitRequest(TreeRequest):
    """One fit's request for a pass: its current tree, plus finished trees not yet subtracted from its residuals."""

    finished: list[TupleTree]


class FitRows(TypedDict):
    """Training data spec for one fit: its groups, bin edges, base score and whether it subsamples rows."""

    groups: list[int]
    cuts: list[np.ndarray]
    start: float
    is_sampled: bool


def predict_leaf_indices(
    tree: TupleTree, columns: np.ndarray, missing_masks: dict[int, np.ndarray]
) -> np.ndarray:
    """Return each row's leaf index. ``missing_masks`` holds a mask for each feature that has missing values.

    Each split compares a whole column and combines its subtrees' results with branchless int8 arithmetic, which for
    shallow trees is several times faster than looking up every row's next node.
    """
    node_ids = np.arange(len(tree), dtype=np.min_scalar_type(-len(tree)))
    return np.broadcast_to(
        _traverse_subtree(tree, 0, node_ids, columns, missing_masks), columns.shape[1]
    ).astype(np.intp)


def _traverse_subtree(
    tree: TupleTree,
    node: int,
    leaf_ids: np.ndarray,
    columns: np.ndarray,
    missing_masks: dict[int, np.ndarray],
):
    feature, threshold, left, right, missing, _ = tree[node]
    if feature == LEAF:
        return leaf_ids[node]
    leaves = {
        child: _traverse_subtree(tree, child, leaf_ids, columns, missing_masks)
        for child in {left, right, missing}
    }
    result = (
        (columns[feature] >= threshold).view(np.int8).astype(leaf_ids.dtype, copy=False)
    )
    if (delta := leaves[right] - leaves[left]).ndim or delta != 1:
        result *= delta
    result += leaves[left]
    if missing != left and feature in missing_masks:
        result += (leaves[missing] - leaves[left]) * missing_masks[feature]
    return result


def _node_values(tree: TupleTree) -> np.ndarray:
    return np.array([node[-1] for node in tree])


def _is_missing(values: np.ndarray) -> np.ndarray:
    return np.isnan(values) if values.dtype.kind == "f" else values == MISSING_CODE


def _missing_masks(
    trees: Sequence[TupleTree], columns: np.ndarray
) -> dict[int, np.ndarray]:
    """Build missing-value masks, only for features where a split overrides the default direction (left)."""
    features = {
        feature
        for tree in trees
        for feature, _, left, _, missing, _ in tree
        if missing != left
    } - {LEAF}
    return {
        feature: mask.view(np.int8)
        for feature in features
        if (mask := _is_missing(columns[feature])).any()
    }


def tree_outputs(
    trees: Sequence[TupleTree], columns: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each tree's leaf value for every row. ``columns`` holds either feature values or bin codes."""
    missing_masks = _missing_masks(trees, columns)
    return (
        _at(predict_leaf_indices(tree, columns, missing_masks), _node_values(tree))
        for tree in trees
    )


def feature_columns(features: Sequence[pa.Array]) -> np.ndarray:
    return np.stack([feature.to_numpy(zero_copy_only=False) for feature in features])


def leaf_sum(trees: Sequence[TupleTree], columns: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    return sum(tree_outputs(trees, columns), np.zeros(columns.shape[1]))


def _subtract_tree_outputs(
    residuals: np.ndarray, trees: Sequence[TupleTree], codes: np.ndarray
) -> np.ndarray:
    """Subtract one tree at a time, so the result is bitwise identical regardless of when residuals are persisted."""
    return reduce(np.subtract, tree_outputs(trees, codes), residuals)


def _shared_cuts(fits: Sequence[FitRows]) -> list[np.ndarray]:
    """Return the union of all fits' bin edges per feature. Each fit's bins span consecutive shared bins."""
    return [
        np.unique(np.concatenate(edges))
        for edges in zip(*(fit["cuts"] for fit in fits))
    ]


def _code_type(cuts: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, cuts)) + 1)


def _remap_bin_codes(
    fit: FitRows, shared: Sequence[np.ndarray], codes: np.ndarray
) -> np.ndarray:
    """Map bin codes from the ``shared`` cuts to the fit's own cuts."""
    fit_codes = np.empty(codes.shape, _code_type(fit["cuts"]))
    for column, edges, shared_edges, shared_codes in zip(
        fit_codes, fit["cuts"], shared, codes
    ):
        lookup = np.r_[
            MISSING_CODE, 1, 1 + np.searchsorted(edges, shared_edges, side="right")
        ]
        column[:] = lookup.astype(fit_codes.dtype).take(shared_codes)
    return fit_codes


def _at(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Gather along the last axis. Indices are known to be valid, and wrapping is twice as fast as bounds checking."""
    return values.take(indices, -1, mode="wrap")


def _take(rows: RowBatch, indices: np.ndarray) -> RowBatch:
    return {name: _at(indices, values) for name, values in rows.items()}


def _slice(rows: RowBatch, start: int, end: int) -> RowBatch:
    return {
        name: np.ascontiguousarray(values[..., start:end])
        for name, values in rows.items()
    }


def _rebatch(batches: Iterable[RowBatch], size: int) -> Iterator[RowBatch]:
    """Concatenate consecutive batches until they hold at least ``size`` rows. The last batch may be smaller."""
    buffer, n_rows = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            buffer.append(batch)
            n_rows += len(batch["weights"])
        if n_rows and (batch is None or n_rows >= size):
            combined = {
                name: np.concatenate([rows[name] for rows in buffer], axis=-1)
                for name in buffer[0]
            }
            buffer, n_rows = [], 0
            yield combined


def _hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _merge_duplicate_rows(rows: RowBatch) -> RowBatch:
    """Sum ``weights`` and ``totals`` over otherwise identical rows. Hashes are used only for sorting, not equality."""
    keys = {
        name: values
        for name, values in rows.items()
        if name not in ("weights", "totals")
    }
    hashes = _hash_rows(
        [column for values in keys.values() for column in np.atleast_2d(values)]
    )
    if np.diff(np.sort(hashes)).all():
        return rows
    order = np.argsort(hashes)
    keys = _take(keys, order)
    key_changed = np.vstack(
        [values[..., 1:] != values[..., :-1] for values in keys.values()]
    ).any(axis=0)
    is_first = np.r_[True, key_changed]
    key_ids = np.cumsum(is_first) - 1
    sums = {
        name: np.bincount(key_ids, rows[name].take(order))
        for name in ("weights", "totals")
    }
    return _take(keys, np.flatnonzero(is_first)) | sums


def _all_groups(fits: Sequence[FitRows]) -> list[int]:
    return sorted({group for fit in fits for group in fit["groups"]})


def code_rows(fits: Sequence[FitRows], buckets: int, batches: Iterator[pa.RecordBatch]):
    """Bin rows of (features..., label, weight, draw, group) once for all fits, and hash-partition them into buckets.

    Duplicates are merged first so that hot keys cannot skew a bucket. ``totals`` are weights times labels.
    """
    shared = _shared_cuts(fits)
    used_groups = _all_groups(fits)
    is_sampled = any(fit["is_sampled"] for fit in fits)
    finest_fit = max(fits, key=lambda fit: sum(map(len, fit["cuts"])))

    def bin_batch(batch: pa.RecordBatch) -> RowBatch:
        *features, labels, weights, draws, groups = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        codes = np.empty((len(features), len(labels)), _code_type(shared))
        for column, values, edges in zip(codes, features, shared):
            column[:] = np.where(
                np.isnan(values),
                MISSING_CODE,
                1 + np.searchsorted(edges, values, side="right"),
            )
        rows = {
            "codes": codes,
            "groups": np.searchsorted(used_groups, groups).astype(
                np.min_scalar_type(len(used_groups))
            ),
            "draws": draws.astype(np.uint32) * is_sampled,
            "weights": weights,
            "totals": weights * labels,
        }
        return _take(rows, np.flatnonzero(np.isin(groups, used_groups)))

    for rows in map(
        _merge_duplicate_rows, _rebatch(map(bin_batch, batches), MERGE_ROWS)
    ):
        hashes = _hash_rows(
            [*_remap_bin_codes(finest_fit, shared, rows["codes"]), rows["draws"]]
        )
        bucket_ids = (
            (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        ).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        for bucket, indices in enumerate(
            np.split(order, np.searchsorted(bucket_ids[order], np.arange(1, buckets)))
        ):
            if len(indices):
                buffers = {
                    name: values.tobytes()
                    for name, values in _take(rows, indices).items()
                }
                buffers |= {
                    name: pa.compress(buffers[name], _CODEC, asbytes=True)
                    for name in _COMPRESSED
                }
                columns = {
                    name: pa.array([buffer], pa.binary())
                    for name, buffer in buffers.items()
                }
                yield pa.record_batch(
                    {"bucket": pa.array([bucket], pa.int32()), **columns}
                )


def _deserialize_rows(
    fits: Sequence[FitRows], coded: Iterable[Mapping[str, bytes]]
) -> Iterator[RowBatch]:
    """Deserialize one bucket of :func:`code_rows` output into batches of bounded size."""
    shared = _shared_cuts(fits)
    used_groups = _all_groups(fits)
    dtypes = {
        "codes": _code_type(shared),
        "groups": np.min_scalar_type(len(used_groups)),
        "draws": np.uint32,
    }
    dtypes |= {"weights": float, "totals": float}

    def deserialize(record: Mapping[str, bytes]) -> RowBatch:
        decompressed = {
            name: pa.input_stream(pa.py_buffer(record[name]), _CODEC).read()
            for name in _COMPRESSED
        }
        rows = {
            name: np.frombuffer(decompressed.get(name, record[name]), dtype)
            for name, dtype in dtypes.items()
        }
        return rows | {"codes": rows["codes"].reshape(len(shared), -1)}

    return _rebatch(map(deserialize, coded), 2 * MERGE_ROWS)


def pack_blocks(
    fits: Sequence[FitRows], coded: Iterable[Mapping[str, bytes]]
) -> Iterator[Block]:
    """Pack a bucket's binned rows into deduplicated blocks per fit. Initial residuals are label minus base score."""
    shared = _shared_cuts(fits)
    used_groups = _all_groups(fits)
    for rows in _deserialize_rows(fits, coded):
        groups = rows.pop("groups")
        for fit_id, fit in enumerate(fits):
            fit_rows = _take(
                rows, np.flatnonzero(np.isin(used_groups, fit["groups"]).take(groups))
            )
            if not fit["is_sampled"]:
                del fit_rows["draws"]
            fit_rows = _merge_duplicate_rows(
                fit_rows | {"codes": _remap_bin_codes(fit, shared, fit_rows["codes"])}
            )
            weights = fit_rows["weights"]
            fit_rows["residuals"] = fit_rows.pop("totals") / weights - fit["start"]
            fit_rows["weights"] = _downcast_weights(weights)
            size = min(
                BLOCK_ROWS,
                BLOCK_BYTES
                // max(1, sum(values[..., :1].nbytes for values in fit_rows.values())),
            )
            yield from (
                (fit_id, _slice(fit_rows, start, start + size))
                for start in range(0, len(weights), size)
            )


def pack_families(
    fits: Sequence[FitRows], coded: Iterable[Mapping[str, bytes]]
) -> Iterator[BlockGroup]:
    """Pack a bucket's rows into block groups for caching.

    Random draws make rows distinct, so per-fit deduplication gains nothing when all fits subsample. Those fits use
    the same rows of each group instead, sharing the draws, weights and codes of every identically binned feature.
    """
    if len(fits) == 1 or not all(fit["is_sampled"] for fit in fits):
        yield from ([block] for block in pack_blocks(fits, coded))
        return
    shared = _shared_cuts(fits)
    for rows in map(_merge_duplicate_rows, _deserialize_rows(fits, coded)):
        groups = rows.pop("groups")
        for group_index, group in enumerate(_all_groups(fits)):
            group_fits = {
                fit_id: fit for fit_id, fit in enumerate(fits) if group in fit["groups"]
            }
            yield from _pack_shared_blocks(
                group_fits, shared, _take(rows, np.flatnonzero(groups == group_index))
            )


def _pack_shared_blocks(
    fits: Mapping[int, FitRows], shared: Sequence[np.ndarray], rows: RowBatch
) -> Iterator[BlockGroup]:
    columns, keys = {}, {}
    for fit_id, fit in fits.items():
        keys[fit_id] = [
            (feature, edges.tobytes()) for feature, edges in enumerate(fit["cuts"])
        ]
        columns |= zip(keys[fit_id], _remap_bin_codes(fit, shared, rows["codes"]))
    common = {"draws": rows["draws"], "weights": _downcast_weights(rows["weights"])}
    labels = rows["totals"] / rows["weights"]
    row_bytes = (
        sum(values.itemsize for values in (columns | common).values())
        + len(fits) * labels.itemsize
    )
    size = min(BLOCK_ROWS, 2 * BLOCK_BYTES // row_bytes)
    for start in range(0, len(labels), size):
        batch, codes = (
            _slice(arrays, start, start + size) for arrays in (common, columns)
        )
        residuals = {
            fit_id: labels[start : start + size] - fit["start"]
            for fit_id, fit in fits.items()
        }
        yield [
            (
                fit_id,
                batch
                | {
                    "codes": list(map(codes.get, keys[fit_id])),
                    "residuals": residuals[fit_id],
                },
            )
            for fit_id in fits
        ]


def blocks_of(family: BlockGroup) -> Iterator[Block]:
    return (
        (fit_id, rows | {"codes": np.asarray(rows["codes"])}) for fit_id, rows in family
    )


def _downcast_weights(weights: np.ndarray) -> np.ndarray:
    """Downcast weights to the smallest integer dtype if that is lossless. Row counts usually fit in one byte."""
    counts = weights.astype(np.min_scalar_type(int(weights.max(initial=0))))
    return counts if np.array_equal(counts, weights) else weights


def absorb_trees(
    trees_by_fit: Mapping[int, Sequence[TupleTree]], families: Iterable[BlockGroup]
) -> Iterator[BlockGroup]:
    """Subtract each fit's tree outputs from its residuals, dropping blocks of fits not in ``trees_by_fit``."""
    _freeze_gc_once()

    def update_residuals(fit_id: int, rows: RowBatch) -> Block:
        return fit_id, rows | {
            "residuals": _subtract_tree_outputs(
                rows["residuals"], trees_by_fit[fit_id], np.asarray(rows["codes"])
            )
        }

    return (
        [
            update_residuals(fit_id, rows)
            for fit_id, rows in blocks
            if fit_id in trees_by_fit
        ]
        for blocks in families
    )


def _freeze_gc_once() -> None:
    """Exclude imports from GC. Reused workers collect after every task, and scanning imports outlasts a short pass."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


def feature_bundles(widths: Mapping[int, int], max_cells: int) -> list[list[int]]:
    """Greedily bundle features so that each multi-feature bundle has at most ``max_cells`` bin combinations."""
    bundles: list[list[int]] = []
    for feature in sorted(widths, key=widths.get, reverse=True):
        candidates = (
            bundle
            for bundle in bundles
            if math.prod(map(widths.get, [*bundle, feature])) <= max_cells
        )
        if bundle := next(candidates, None):
            bundle.append(feature)
        else:
            bundles.append([feature])
    return bundles


def _select_histogram_rows(
    request: FitRequest, rows: RowBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each selected row's slot among the requested leaves, its bin codes and its gradient statistics.

    Multiplying the 32-bit draws by a per-tree odd number permutes them, so each tree gets a different
    row sample that is deterministic across passes and task retries.
    """
    tree, codes, residuals, weights = (
        request["tree"],
        rows["codes"],
        rows["residuals"],
        rows["weights"],
    )
    slot_by_node = np.full(len(tree), NOT_SUMMED, np.min_scalar_type(-len(tree)))
    slot_by_node[request["leaves"]] = range(len(request["leaves"]))
    slots = np.broadcast_to(
        _traverse_subtree(tree, 0, slot_by_node, codes, _missing_masks([tree], codes)),
        len(weights),
    )
    is_selected = slots != NOT_SUMMED
    if "draws" in rows:
        is_selected &= (
            rows["draws"] * np.uint32(request["multiplier"]) <= request["last_draw"]
        )
    if np.count_nonzero(is_selected) > _ROW_SELECTION_THRESHOLD * len(is_selected):
        slots, weights = slots * is_selected, weights * is_selected
    else:
        indices = np.flatnonzero(is_selected)
        slots, codes, residuals, weights = (
            _at(indices, values) for values in (slots, codes, residuals, weights)
        )
    stats = np.empty(len(weights), complex)
    stats.imag = weights
    np.multiply(
        weights,
        _subtract_tree_outputs(residuals, request["finished"], codes),
        out=stats.real,
    )
    return slots, codes, stats


def sum_histograms(
    requests: Mapping[int, FitRequest], max_cells: int, blocks: Iterable[Block]
):
    """Aggregate a partition's residuals (real parts) and row counts (imaginary parts) by fit, leaf, feature and bin.

    The scatter-add is the expensive step, so each row is added once per feature bundle, to a joint histogram
    indexed by leaf and bin combination. Each feature's histogram is a marginal of its bundle's.
    """
    _freeze_gc_once()
    joint = {
        fit_id: {
            tuple(bundle): np.zeros(
                [len(request["leaves"]), *map(request["widths"].get, bundle)], complex
            )
            for bundle in feature_bundles(
                request["widths"], max_cells // len(request["leaves"])
            )
        }
        for fit_id, request in requests.items()
    }
    for fit_id, rows in blocks:
        if request := requests.get(fit_id):
            slots, codes, stats = _select_histogram_rows(request, rows)
            for bundle, sums in joint[fit_id].items():
                np.add.at(
                    sums.ravel(),
                    _ravel_indices(
                        [slots, *(codes[feature] for feature in bundle)], sums.shape
                    ),
                    stats,
                )
    yield np.concatenate(
        [
            _marginal_histograms(joint[fit_id], request["widths"])
            for fit_id, request in requests.items()
        ]
    )


def _ravel_indices(indices: Sequence[np.ndarray], shape: Sequence[int]) -> np.ndarray:
    """Compute ``np.ravel_multi_index`` unchecked, starting from the last, narrowest axes, which fit in one byte."""
    flat_indices, stride = indices[-1], shape[-1]
    for index, width in zip(indices[-2::-1], shape[-2::-1]):
        if width > 1:
            offsets = index.astype(np.min_scalar_type(stride * width))
            offsets *= stride
            offsets += flat_indices.astype(offsets.dtype, copy=False)
            flat_indices, stride = offsets, stride * width
    return flat_indices.astype(np.intp)


def _marginal_histograms(
    joint: Mapping[tuple[int, ...], np.ndarray], features: Iterable[int]
) -> np.ndarray:
    """Marginalize the bundles' joint histograms into per-feature histograms, flattened in leaf-major order."""
    marginals = {}
    for bundle, sums in joint.items():
        for feature in bundle:
            marginals[feature] = sums.reshape(*sums.shape[:2], -1).sum(axis=2)
            sums = sums.sum(axis=1)
    return np.hstack([marginals[feature] for feature in features]).ravel()


def address_histograms(mergers: int, partition: int, histograms: Iterable[np.ndarray]):
    return ((partition % mergers, histogram) for histogram in histograms)
