"""Compute word shingle sets and their sketches for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roadpulse.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    offsets_after_removal,
    offsets_to_parent_indices,
    ranges,
    splitmix64_mix,
    split_words,
)

PARITY_WORDS = 32


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes, and their offsets.

    ASCII letters are lower-cased. A text with fewer words yields one shingle, and a text without words yields none.
    """
    words, word_offsets = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that no shingle crosses into the next one.
    padded = np.insert(hash_strings(words), np.repeat(word_offsets[1:], width), 0)
    hashes = padded[:-width]
    for shift in range(1, width):
        hashes = splitmix64_mix(hashes) + padded[shift : shift - width]

    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = hashes[
        ranges(word_offsets[:-1] + width * np.arange(len(texts)), shingle_counts)
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, offsets
    )
    return np.delete(hashes, duplicate_indices), offsets_after_removal(
        offsets, duplicate_indices
    )


def set_digests(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(hashes[start:end].tobytes())
        for start, end in pairwise(offsets.tolist())
    ]


def min_hashes(
    hashes: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return one MinHash signature row of length ``n_permutations`` per set; all zeros for an empty set."""
    multipliers = splitmix64_mix(
        np.arange(1, n_permutations + 1, dtype=np.uint64)
    ).astype(np.uint32) | np.uint32(1)
    non_empty = np.flatnonzero(np.diff(offsets))
    elements = hashes.astype(np.uint32)
    starts = offsets[non_empty]
    permuted = np.empty_like(elements)
    signatures = np.zeros((n_permutations, len(offsets) - 1), np.uint64)
    for row, multiplier in zip(signatures, multipliers):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), starts
        )
    return signatures.T


def parity_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of 64-bit words per set, in which each element flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    sketches = np.zeros((len(offsets) - 1, PARITY_WORDS), np.int64)
    word, bit = np.divmod((hashes % np.uint64(64 * PARITY_WORDS)).astype(np.int64), 64)
    np.bitwise_xor.at(
        sketches.ravel(),
        offsets_to_parent_indices(offsets) * PARITY_WORDS + word,
        1 << bit,
    )
    return sketches
