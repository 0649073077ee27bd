"""Batch extraction of document-level numeric features for the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadpulse.llm.arrays import (
    flatten_strings,
    flatten_non_empty,
    offsets_to_parent_indices,
    splitmix64_mix,
    split_words,
)

# ASCII character classes. The fraction of a text's bytes in each class is a feature.
BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "space_share": string.whitespace,
    "stop_share": ".,;:",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+<=>@^_`|~\\",
    "bracket_share": "()[]{}",
}
FEATURES = (
    *BYTE_CLASSES,
    "words",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "echo_word_share",
    "repeat_trigram_share",
    "words_per_line",
    "repeat_line_share",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and columns in ``FEATURES`` order. A ratio with a zero denominator is 0."""
    n_texts = len(texts)

    def sum_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, minlength=n_texts)

    def count_distinct(text_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
        keys = np.sort(text_indices << 40 | codes.astype(np.int64) & (2**40 - 1))
        return sum_per_text(keys[np.diff(keys, prepend=-1) > 0] >> 40)

    words, word_offsets = split_words(pc.ascii_lower(texts))
    text_indices = offsets_to_parent_indices(word_offsets)
    n_words = np.diff(word_offsets)
    lengths = pc.binary_length(words).to_numpy()
    codes = words.dictionary_encode().indices.to_numpy().astype(np.uint64)
    repeats_previous_word = (text_indices[1:] == text_indices[:-1]) & (
        codes[1:] == codes[:-1]
    )
    within_text = text_indices[2:] == text_indices[:-2]
    trigrams = splitmix64_mix(
        splitmix64_mix(splitmix64_mix(~codes[:-2]) + codes[1:-1]) + codes[2:]
    )[within_text]
    n_trigrams = np.maximum(n_words - 2, 0)

    lines, line_offsets = flatten_non_empty(pc.split_pattern(texts, "\n"))
    n_lines = np.diff(line_offsets)
    fractions = [
        *_byte_counts(texts),
        (n_words, 1),
        (sum_per_text(text_indices, lengths), n_words),
        (sum_per_text(text_indices[lengths <= 3]), n_words),
        (count_distinct(text_indices, codes), n_words),
        (sum_per_text(text_indices[1:][repeats_previous_word]), n_words),
        (
            n_trigrams - count_distinct(text_indices[2:][within_text], trigrams),
            n_trigrams,
        ),
        (n_words, n_lines),
        (
            n_lines
            - count_distinct(
                offsets_to_parent_indices(line_offsets),
                lines.dictionary_encode().indices.to_numpy(),
            ),
            n_lines,
        ),
    ]
    return np.column_stack(
        [numerator / np.maximum(denominator, 1) for numerator, denominator in fractions]
    ).astype(np.float32)


def _byte_counts(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each byte class, return its count in each text and the text's length in bytes."""
    n_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(BYTE_CLASSES.values(), start=1):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = flatten_strings(texts)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
        + byte_to_class[data]
    )
    counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return [(column, np.diff(offsets)) for column in counts.T[1:]]
