"""Test shard assignment against a cumulative sum computed on the driver."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

from roadpulse.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    sorted_rows,
    corpus,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import settings


@pytest.fixture
def many_ranges(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark


def test_shards_are_contiguous_and_balanced(many_ranges):
    rows = [(n, "é" * (n * 37 % 101)) for n in range(900)]
    total_bytes = sum(2 * len(text) + 1 for _, text in rows)
    offset = 0
    row_counts = Counter()
    shard_bytes = Counter()
    expected = []
    for doc_id, text in rows:
        size = 2 * len(text) + 1
        shard = int((offset + size / 2) * 7 / total_bytes)
        expected.append(
            (
                doc_id,
                size,
                zlib.crc32(text.encode()),
                shard,
                row_counts[shard],
                shard_bytes[shard],
            )
        )
        offset, row_counts[shard], shard_bytes[shard] = (
            offset + size,
            row_counts[shard] + 1,
            shard_bytes[shard] + size,
        )
    assert sorted_rows(
        assign_shards(corpus(many_ranges, rows), 7).drop("row_key")
    ) == sorted_rows(expected)
    assert all(abs(size - total_bytes / 7) <= 201 for size in shard_bytes.values())


def test_writes_all_edge_case_and_duplicate_rows_to_consecutive_slots(
    many_ranges, tmp_path
):
    rows = [*edge_case_rows(), *[(3, "x" * 999, "a")] * 400]
    write_shards(
        with_conflicting_columns(corpus(many_ranges, rows)), str(tmp_path / "shards"), 4
    )
    written_rows = (
        many_ranges.read.parquet(str(tmp_path / "shards"))
        .orderBy("shard", "slot")
        .collect()
    )
    assert sorted_rows(row.document[:3] for row in written_rows) == sorted_rows(rows)
    assert [row.document.doc_id for row in written_rows] == sorted(
        (row[0] for row in rows), key=lambda n: (n is None, n)
    )
    row_counts = Counter(row.shard for row in written_rows)
    assert [(row.shard, row.slot) for row in written_rows] == [
        (shard, n) for shard in range(4) for n in range(row_counts[shard])
    ]


def test_null_text_is_treated_as_empty_and_empty_corpus_has_no_shards(spark):
    assert sorted_rows(
        assign_shards(corpus(spark, [(1, None)]), 1).drop("row_key")
    ) == [(1, 1, 0, 0, 0, 0)]
    assert assign_shards(corpus(spark, []), 8).isEmpty()
