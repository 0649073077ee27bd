"""Audit the integrity of web archive replicas with Merkle trees.

Each replica of a file has its own tree. Leaves are records and internal nodes cover fixed offset ranges, so the trees
of two replicas stay aligned even if one is missing records. Trees are small and can be built where a replica is
stored. The audit compares the roots and descends only into nodes that are inconsistent across replicas or unreadable.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpulse.llm.warc import record_spans
from roadpulse.operators.joins import lookup_join
from roadpulse.sources.scratch import materialize, materialized

# Bytes covered by a node at each level. A record (level 0) belongs to the range containing its start offset.
RANGE_BYTES = (1, 1 << 16, 1 << 21, 1 << 26, 1 << 31)
ROOT_LEVEL = len(RANGE_BYTES) - 1

_TREE_SCHEMA = (
    "replica string, archive string, level int, offset bigint, length bigint, digest binary, "
    "readable boolean, record_id string"
)


def build_merkle_trees(archives: DataFrame) -> DataFrame:
    """Build a Merkle tree for each file in ``archives`` (``replica``, ``archive``, ``content``) without a shuffle.

    Returns one row per node. Save the result partitioned by ``level`` so that an audit reads only the levels it needs.
    Files ending in ``.gz`` are parsed as concatenated gzip members. Bytes outside any valid record become leaves with
    ``readable`` set to false, which propagates to their ancestors. An empty file has only a root, a null archive name
    is treated as empty, and rows with a null replica or content are dropped.
    """
    schema = to_arrow_schema(StructType.fromDDL(_TREE_SCHEMA))

    def build_partition_trees(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica, archive, content in zip(*batch.columns):
                file_key = replica.as_py(), archive.as_py()
                nodes = _build_tree(
                    memoryview(content.as_buffer()).cast("B"),
                    file_key[1].endswith(".gz"),
                )
                yield pa.record_batch(
                    [
                        list(column)
                        for column in zip(*(file_key + node for node in nodes))
                    ],
                    schema,
                )

    archive_name = F.coalesce(F.col("archive").cast("string"), F.lit("")).alias(
        "archive"
    )
    files = archives.select(
        F.col("replica").cast("string"), archive_name, F.col("content").cast("binary")
    )
    return files.dropna().mapInArrow(build_partition_trees, _TREE_SCHEMA)


@materialized
def compare_trees(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Compare the stored ``trees`` and report integrity findings for the given ``replicas`` of each archive.

    Returns ``archive``, ``replica``, ``finding``, ``offset``, ``length``, ``record_id``, ``expected_sha256`` and
    ``found_sha256``. The expected record at each offset is chosen by plurality vote, with ties going to the replica
    listed first. Discrepancies are reported as ``altered``, ``unreadable``, ``missing`` or ``unexpected``. A file with
    none gets one ``intact`` row, and a file missing from a replica gets one ``absent`` row; both carry root digests.
    Corruption shared by all replicas is still reported as ``unreadable``. Inserted or deleted bytes shift all later
    records, which are also reported because their indexed offsets are no longer valid.

    Duplicate rows count once. Different files with the same replica and name are each compared against the others.
    Empty input returns no rows.
    """
    trees = trees.where(F.col("replica").isin(*replicas))
    nodes = roots = materialize(
        trees.where(F.col("level") == ROOT_LEVEL).distinct(), "roots"
    )
    for level in reversed(range(ROOT_LEVEL)):
        inconsistent_ranges = materialize(
            _find_inconsistent_ranges(nodes, roots), "suspects"
        )
        if inconsistent_ranges.isEmpty():
            nodes = nodes.limit(0)
            break
        parent_offset = F.col("offset") - F.col("offset") % RANGE_BYTES[level + 1]
        children = trees.where(F.col("level") == level).withColumn(
            "parent", parent_offset
        )
        nodes = lookup_join(
            children, inconsistent_ranges, ["archive", "parent"], "left_semi"
        ).drop("parent")

    found = F.col("found")
    expected = F.col("expected")
    finding = (
        F.when(found.isNull() & expected.isNotNull(), "missing")
        .when(~found["readable"], "unreadable")
        .when(found.isNotNull() & expected.isNull(), "unexpected")
        .when(found["digest"] != expected["digest"], "altered")
    )
    record_findings = materialize(
        _vote_across_replicas(nodes.distinct(), roots, replicas)
        .withColumn("finding", finding)
        .dropna(subset="finding")
    )
    expected_files = roots.select(
        "archive", F.explode(F.lit(list(replicas))).alias("replica")
    )
    file_findings = _vote_across_replicas(roots, roots, replicas, expected_files).join(
        record_findings, ["archive", "replica"], "left_anti"
    )
    file_findings = file_findings.withColumn(
        "finding", F.when(found.isNull(), "absent").otherwise("intact")
    )
    return record_findings.unionByName(file_findings).select(
        "archive",
        "replica",
        "finding",
        "offset",
        *(
            F.coalesce(expected[name], found[name]).alias(name)
            for name in ("length", "record_id")
        ),
        *(
            F.lower(F.hex(f"{side}.digest")).alias(f"{side}_sha256")
            for side in ("expected", "found")
        ),
    )


@materialized
def audit_replicas(archives: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Run :func:`build_merkle_trees` and then :func:`compare_trees`, reading ``archives`` only once."""
    return compare_trees(materialize(build_merkle_trees(archives), "trees"), replicas)


def _build_tree(content: memoryview, compressed: bool) -> Iterator[tuple]:
    """Yield nodes as (level, offset, length, digest, readable, record ID).

    A parent's digest covers its level and its children's offsets and digests.
    """
    nodes = [
        (
            0,
            span.start,
            span.end - span.start,
            hashlib.sha256(content[span.start : span.end]).digest(),
            *span[2:],
        )
        for span in record_spans(content, compressed)
    ]
    for level, width in enumerate(RANGE_BYTES[1:], start=1):
        yield from nodes
        nodes = [
            _build_parent_node(level, i * width, list(children))
            for i, children in groupby(nodes, lambda node: node[1] // width)
        ]
    yield from nodes or [_build_parent_node(ROOT_LEVEL, 0, [])]


def _build_parent_node(level: int, offset: int, children: list[tuple]) -> tuple:
    digest = hashlib.sha256(bytes([level]))
    length = 0
    readable = True
    for _, child_offset, child_length, child_digest, child_readable, _ in children:
        digest.update(child_offset.to_bytes(8, "big") + child_digest)
        length = length + child_length
        readable = readable and child_readable
    return level, offset, length, digest.digest(), readable, None


def _replicas_by_archive(df: DataFrame, output_col: str) -> DataFrame:
    return df.groupBy("archive").agg(F.collect_set("replica").alias(output_col))


def _find_inconsistent_ranges(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ranges that are unreadable, differ across replicas, or are missing from a replica that has the file."""
    is_consistent = (F.min("digest") == F.max("digest")) & F.bool_and("readable")
    ranges = nodes.groupBy("archive", F.col("offset").alias("parent"))
    range_status = ranges.agg(
        is_consistent.alias("sound"), F.collect_set("replica").alias("present")
    )
    range_status = range_status.join(_replicas_by_archive(roots, "holders"), "archive")
    return range_status.where("not sound or size(present) < size(holders)").select(
        "archive", "parent"
    )


def _vote_across_replicas(
    nodes: DataFrame,
    roots: DataFrame,
    replicas: Sequence[str],
    audited_files: DataFrame | None = None,
) -> DataFrame:
    """Return the ``found`` and ``expected`` nodes for each offset and audited replica. Either may be null.

    Every replica that has the file votes. A replica with no node at an offset votes for the node's absence.
    """
    join_keys = ["archive", "offset", "replica"]
    found_nodes = nodes.select(
        *join_keys, F.struct("digest", "length", "readable", "record_id").alias("found")
    )
    offsets = nodes.select("archive", "offset").distinct()

    def align_nodes(files: DataFrame) -> DataFrame:
        return offsets.join(
            files.select("archive", "replica").distinct(), "archive"
        ).join(found_nodes, join_keys, "left")

    precedence = F.max(
        -F.array_position(F.lit(list(replicas)), F.col("replica"))
    ).alias("precedence")
    vote_counts = (
        align_nodes(roots)
        .groupBy("archive", "offset", "found")
        .agg(F.count("*").alias("votes"), precedence)
    )
    expected = F.max(F.struct("votes", "precedence", "found"))["found"].alias(
        "expected"
    )
    expected_nodes = vote_counts.groupBy("archive", "offset").agg(expected)
    return align_nodes(roots if audited_files is None else audited_files).join(
        expected_nodes, ["archive", "offset"]
    )
