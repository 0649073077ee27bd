"""Test WARC record framing and the Merkle tree audit. All records and corruption are synthetic."""

from __future__ import annotations

import gzip
import hashlib
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse.llm.fixity import audit_replicas, compare_trees, build_merkle_trees
from roadpulse.llm.warc import read_replicas, record_spans
from roadpulse.sources.tables import create_small_df
from tests.llm.corpus import sorted_rows, with_conflicting_columns


def make_warc_record(record_id, block):
    return (
        b"WARC/1.1\r\nWARC-Record-ID: <%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (record_id, len(block), block)
    )


RECORDS = [
    make_warc_record(n, bytes([65 + n % 26]) * (3_000_000 if n == 20 else 5000))
    for n in range(40)
]
RECORD_OFFSETS = [0, *accumulate(map(len, RECORDS))]
ARCHIVE_BYTES = b"".join(RECORDS)


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def make_archives_df(spark, rows):
    return create_small_df(
        spark, rows, "replica string, archive string, content binary"
    ).repartition(2)


@pytest.mark.parametrize("compressed", [False, True])
def test_records_are_framed_by_length_even_with_nested_records(compressed):
    records = [
        make_warc_record(0, b""),
        make_warc_record(1, make_warc_record(9, b"inner")),
        make_warc_record(2, b"\r\n\r\n" * 20_000),
    ]
    records = [gzip.compress(record) for record in records] if compressed else records
    offsets = [0, *accumulate(map(len, records))]
    spans = record_spans(memoryview(b"".join(records)), compressed)
    assert list(spans) == [
        (offsets[n], offsets[n + 1], True, f"<{n}>") for n in range(3)
    ]


@given(
    st.lists(
        st.sampled_from(
            [make_warc_record(1, b"a"), gzip.compress(make_warc_record(2, b"b"))]
        )
        | st.binary(max_size=9)
    ),
    st.data(),
)
def test_spans_cover_arbitrary_input_without_gaps_or_overlaps(chunks, data):
    content = b"".join(
        chunk[: data.draw(st.integers(0, 2 * len(chunk)))] for chunk in chunks
    )
    spans = list(record_spans(memoryview(content), data.draw(st.booleans())))
    assert [0, *(span.end for span in spans)] == [
        *(span.start for span in spans),
        len(content),
    ]


def test_locates_corruption_and_attributes_it_to_minority_replica(spark):
    cases = {
        "sound": ("b", ARCHIVE_BYTES),
        "body": (
            "a",
            flip_bit(
                flip_bit(ARCHIVE_BYTES, RECORD_OFFSETS[3] + 99), RECORD_OFFSETS[30] + 99
            ),
        ),
        "header": ("b", flip_bit(ARCHIVE_BYTES, RECORD_OFFSETS[7])),
        "short": ("c", ARCHIVE_BYTES[: RECORD_OFFSETS[38] + 10]),
        "long": ("c", ARCHIVE_BYTES + make_warc_record(40, b"")),
        "lost": ("b", None),
    }
    rows = [
        (replica, archive, content if replica == target else ARCHIVE_BYTES)
        for archive, (target, content) in cases.items()
        for replica in "abc"
    ]
    report = audit_replicas(make_archives_df(spark, rows), "abc")
    failures = report.filter("finding != 'intact'")
    assert sorted_rows(
        failures.select("archive", "replica", "finding", "offset", "record_id")
    ) == sorted_rows(
        [
            ("body", "a", "altered", RECORD_OFFSETS[3], "<3>"),
            ("body", "a", "altered", RECORD_OFFSETS[30], "<30>"),
            ("header", "b", "unreadable", RECORD_OFFSETS[7], "<7>"),
            ("short", "c", "unreadable", RECORD_OFFSETS[38], "<38>"),
            ("short", "c", "missing", RECORD_OFFSETS[39], "<39>"),
            ("long", "c", "unexpected", RECORD_OFFSETS[40], "<40>"),
            ("lost", "b", "absent", 0, None),
        ]
    )
    assert (
        report.filter("finding = 'intact' and found_sha256 = expected_sha256").count()
        == 13
    )
    assert (
        report.filter("record_id = '<3>'").first().expected_sha256
        == hashlib.sha256(RECORDS[3]).hexdigest()
    )


def test_comparison_skips_matching_subtrees(spark):
    trees = build_merkle_trees(
        make_archives_df(
            spark,
            [
                ("a", "x", ARCHIVE_BYTES),
                ("b", "x", flip_bit(ARCHIVE_BYTES, RECORD_OFFSETS[30] + 99)),
            ],
        )
    )
    is_pruned_leaf = (F.col("level") == 0) & (F.col("offset") < RECORD_OFFSETS[20])
    corrupted = trees.withColumn(
        "digest",
        F.when(is_pruned_leaf, F.col("replica").cast("binary")).otherwise(
            F.col("digest")
        ),
    )
    report = compare_trees(corrupted, "ab").select("replica", "finding", "offset")
    assert sorted_rows(report) == [
        ("a", "intact", 0),
        ("b", "altered", RECORD_OFFSETS[30]),
    ]


def test_audits_directories_of_compressed_files(spark, tmp_path):
    members = [gzip.compress(record, mtime=0) for record in RECORDS[:5]]
    for name, content in {
        "a": b"".join(members),
        "b b": flip_bit(b"".join(members), len(members[0]) + 30),
    }.items():
        (tmp_path / name / "2024").mkdir(parents=True)
        (tmp_path / name / "2024" / "x.warc.gz").write_bytes(content)
    report = audit_replicas(
        read_replicas(spark, {"a": str(tmp_path / "a"), "b": str(tmp_path / "b b")}),
        "ab",
    )
    assert sorted_rows(report.select("archive", "replica", "finding", "offset")) == [
        ("2024/x.warc.gz", "a", "intact", 0),
        ("2024/x.warc.gz", "b", "unreadable", len(members[0])),
    ]


def test_handles_edge_case_files(spark):
    rows = [
        ("a", None, b""),
        ("a", None, b""),
        ("b", "", b""),
        (None, "x", ARCHIVE_BYTES),
        ("other", "x", ARCHIVE_BYTES),
    ]
    rows += [("a", "junk", b"junk"), ("b", "junk", b"junk")]
    rows += [
        ("a", "twice", RECORDS[0]),
        ("b", "twice", RECORDS[0]),
        ("b", "twice", RECORDS[1]),
    ]
    report = audit_replicas(
        with_conflicting_columns(make_archives_df(spark, rows)), "ab"
    ).select("archive", "replica", "finding")
    expected = [
        ("", "a", "intact"),
        ("", "b", "intact"),
        ("junk", "a", "unreadable"),
        ("junk", "b", "unreadable"),
    ]
    assert sorted_rows(report) == [
        *expected,
        ("twice", "a", "intact"),
        ("twice", "b", "altered"),
    ]
    assert audit_replicas(make_archives_df(spark, []), "ab").isEmpty()
