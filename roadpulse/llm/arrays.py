"""Vectorised NumPy and Arrow operations on text batches within a Spark task.

A batch of sequences is stored as one flat array of values plus ``offsets``, where sequence i is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 21

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_LONG_STRING = 64
_PREFIX_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def map_texts(
    df: DataFrame, func: Callable[[Iterable], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` to rows that contain full texts.

    Each batch is buffered off-heap several times on its way to Python, and Spark's default batch size assumes short
    rows. This sets a byte limit on the session if it has none. The limit must stay set because the result is lazy.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES, str(SLICE_BYTES))
    return df.mapInArrow(func, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``slice_bytes`` of ``text`` to bound memory usage."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        slice_starts = np.flatnonzero(np.diff(byte_offsets // slice_bytes, prepend=-1))
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)
    # Arrow's pool retains freed memory for reuse, which would accumulate across an executor's idle workers.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_after_removal(offsets: np.ndarray, drop_idx: np.ndarray) -> np.ndarray:
    """Return the offsets after removing the values at ``drop_idx``, which must be sorted in ascending order."""
    return offsets - np.searchsorted(drop_idx, offsets)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a string array, which must not contain nulls."""
    binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_rows(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text on ASCII whitespace and return the flattened non-empty words and their offsets."""
    return flatten_non_empty(pc.ascii_split_whitespace(texts))


def flatten_non_empty(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the non-empty strings of a list array and their offsets."""
    strings, offsets = flatten_lists(lists)
    is_empty = pc.binary_length(strings).to_numpy() == 0
    return strings.filter(~is_empty), offsets_after_removal(
        offsets, np.flatnonzero(is_empty)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash per string, vectorised over 8-byte words. Rare long strings fall back to xxHash."""
    data, offsets = flatten_strings(strings)
    words = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = splitmix64_mix(
        splitmix64_mix(lengths.astype(np.uint64) + 1)
        ^ words[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    active_idx = np.arange(len(strings))
    for pos in range(8, _LONG_STRING, 8):
        active_idx = active_idx[lengths[active_idx] > pos]
        next_bytes = (
            words[starts[active_idx] + pos]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[active_idx] - pos, 8)]
        )
        hashes[active_idx] = splitmix64_mix(hashes[active_idx] ^ next_bytes)
    for i in active_idx[lengths[active_idx] > _LONG_STRING]:
        hashes[i] = xxhash.xxh3_64_intdigest(data[offsets[i] : offsets[i + 1]])
    return hashes


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit values, using its published constants."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
