"""The commit log that tracks which writes to an output table are committed.

Commits are small JSON files numbered consecutively from 1. Each is a full snapshot of the table state, so only the
latest is read. It is found by probing commit numbers, to avoid listing a directory that grows with every batch.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from roadpulse.sources.folders import join_path, exists, write_text_atomic, read_text

# Sorted, inclusive [first, last] ranges. Any run of consecutive numbers is stored as a single pair.
Ranges = list[list[int]]


@dataclass(frozen=True)
class Commit:
    """A table snapshot. Writes are listed oldest first, in ``writes`` if unkeyed or per bucket if keyed."""

    number: int = 0
    schema: str = ""
    last_write: int = 0
    batches: Ranges = field(default_factory=list)
    writes: Ranges = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    bucket_sql: str = ""
    buckets: dict[str, list[int]] = field(default_factory=dict)


class CommitLog:
    def __init__(self, spark: SparkSession, table_path: str):
        self._spark = spark
        self._folder = join_path(table_path, "_commits")
        self._known = Commit()

    def latest(self) -> Commit:
        """Return the latest commit, or commit 0 if none exists. Needs one probe if no other writer has committed."""
        number, step = self._known.number, 1
        while exists(self._spark, self._path(number + step)):
            number, step = number + step, step * 2
        while step := step // 2:
            number += step * exists(self._spark, self._path(number + step))
        if number > self._known.number:
            self._known = Commit(
                **json.loads(read_text(self._spark, self._path(number)))
            )
        return self._known

    def append(self, commit: Commit) -> None:
        """Write the next commit atomically. Fails if another writer has already used its number."""
        write_text_atomic(
            self._spark, self._path(commit.number), json.dumps(asdict(commit))
        )
        self._known = commit

    def _path(self, number: int) -> str:
        return join_path(self._folder, f"{number:08d}.json")


def add_to_ranges(ranges: Ranges, number: int) -> Ranges:
    merged: Ranges = []
    for first, last in sorted([*ranges, [number, number]]):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged
