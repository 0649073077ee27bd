"""Test perfect hashing, and check exact deduplication against brute-force grouping by text."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm.exact_dedup import (
    build_digest_index,
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from roadpulse.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    sorted_rows,
    corpus,
    edge_case_rows,
    with_conflicting_columns,
)


def brute_force_duplicate_groups(rows):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "") for row in rows]
    groups = [
        [row[0] for row, other in zip(rows, texts) if other == text] for text in texts
    ]
    return [
        (row[0], min(set(ids) - {None}, default=None), len(ids))
        for row, ids in zip(rows, groups)
    ]


def colliding(text):
    return sha256((F.length(text) % 2).cast("string"))


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(size):
    keys = np.zeros((size, 4), np.uint64)
    keys[:, 3] = np.arange(size)
    perfect_hash = PerfectHash.over(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert len(perfect_hash.bits) <= size / 2 + 8
    assert perfect_hash.slots(keys + np.uint64(size)).max(initial=-1) < max(size, 0)


@pytest.mark.parametrize("digest", [sha256, colliding])
@pytest.mark.parametrize("in_history", ["false", "doc_id <= 2", "true"])
def test_groups_edge_case_rows_by_text_regardless_of_history_and_digest(
    spark, in_history, digest
):
    docs = with_conflicting_columns(corpus(spark, edge_case_rows()))
    history = docs.filter(in_history)
    actual = find_exact_duplicates(
        docs, history, build_digest_index(history, 2, digest), digest
    )
    assert sorted_rows(actual.select("doc_id", "keep_id", "group_size")) == sorted_rows(
        brute_force_duplicate_groups(edge_case_rows())
    )


def test_saved_index_deduplicates_incremental_batch(stressed, tmp_path):
    history = corpus(stressed, [(10, "a b"), (11, "a  b"), (12, "c"), (13, "gone")])
    build_digest_index(history).write.parquet(str(tmp_path / "index"))
    batch = corpus(
        stressed, [(1, "a\nb"), (2, "a b "), (3, "d"), (4, "d"), (5, "gone")]
    )
    index = stressed.read.parquet(str(tmp_path / "index"))
    actual = find_exact_duplicates(batch, history.filter("doc_id < 13"), index)
    assert sorted_rows(actual.select("doc_id", "keep_id", "kept", "in_history")) == [
        (1, 10, False, True),
        (2, 2, True, False),
        (3, 3, True, False),
        (4, 3, False, False),
        (5, 5, True, False),
    ]


def test_salted_joins_group_skewed_duplicates_even_if_canonical_doc_is_deleted(
    stressed,
):
    rows = [(n, ("stays", "gone", f"lone {n}")[n % 3]) for n in range(300)]
    history = corpus(stressed, [(0, "stays"), (-1, "gone")])
    actual = find_exact_duplicates(
        corpus(stressed, rows),
        history.filter("doc_id = 0"),
        build_digest_index(history),
    )
    assert sorted_rows(actual.select("doc_id", "keep_id", "group_size")) == sorted_rows(
        brute_force_duplicate_groups(rows)
    )


def test_keeps_one_unmodified_row_per_text(spark):
    docs = with_conflicting_columns(corpus(spark, edge_case_rows()))
    deduplicated = drop_exact_duplicates(docs, docs, build_digest_index(docs))
    assert deduplicated.dtypes == docs.dtypes
    assert sorted_rows(deduplicated.select("doc_id", "winner")) == sorted_rows(
        [(n, "winner") for n in (1, 1, 2, 4, 5, 6, 7, 8, -4, None)]
    )


def test_empty_batch_returns_no_rows(spark):
    for history in (corpus(spark, []), corpus(spark, [(1, "a")])):
        assert drop_exact_duplicates(
            corpus(spark, []), history, build_digest_index(history)
        ).isEmpty()
