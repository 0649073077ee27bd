"""Test the vectorized batch helpers against the expected per-text behavior."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse.llm.arrays import (
    to_list_array,
    hash_strings,
    split_words,
    slice_text_batches,
)
from tests.llm.corpus import words_of


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aé")))
def test_slicing_preserves_texts_and_words_split_on_ascii_whitespace_only(texts):
    slices = list(
        slice_text_batches(
            [pa.record_batch({"text": pa.array(texts, pa.string())})], slice_bytes=9
        )
    )
    actual = [
        words
        for batch in slices
        for words in to_list_array(*split_words(batch["text"])).to_pylist()
    ]
    assert actual == list(map(words_of, texts))


def test_hash_depends_on_every_byte_and_ignores_adjacent_strings():
    strings = ["\x00" * length for length in range(80)]
    strings += [
        zeros[:i] + "x" + zeros[i + 1 :] for zeros in strings for i in range(len(zeros))
    ]
    hashes = hash_strings(pa.array(strings)).tolist()
    assert len(set(hashes)) == len(strings)
    assert hash_strings(pa.array(strings[::-1])[1:]).tolist() == hashes[-2::-1]
