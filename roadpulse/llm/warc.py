"""Locate records in WARC files (ISO 28500), uncompressed or gzipped per record, tolerating any corruption."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.sources.folders import resolve_hadoop_path

# Magic bytes of an uncompressed record and a gzip member, and the terminator of a record's header and content block.
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_HEADER = re.compile(rb"WARC/1\.\d\r\n(?:[^\r\n]+\r\n)+\r\n")
_LENGTH = re.compile(rb"\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE)
_RECORD_ID = re.compile(rb"\nWARC-Record-ID:[ \t]*(\S+)", re.IGNORECASE)
_MAX_HEADER_BYTES = 1 << 16
_DECOMPRESS_CHUNK_BYTES = 1 << 14


class Span(NamedTuple):
    """A byte range ``[start, end)`` of the stored file: one record, or unparseable data if ``readable`` is false."""

    start: int
    end: int
    readable: bool
    record_id: str | None


def read_replicas(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """Read each replica's WARC files as ``replica``, ``archive`` (path relative to its directory) and ``content``.

    Each file is loaded as a single value, so the largest must fit in task memory and Spark's 2 GB per-file limit
    applies. Spark does not list empty files, so they are treated as missing.
    """

    def read_replica(replica: str, root: str) -> DataFrame:
        files_df = spark.read.format("binaryFile").load(
            root, recursiveFileLookup=True, pathGlobFilter="*.warc{,.gz}"
        )
        relative_path = F.substr(
            "path", F.lit(len(resolve_hadoop_path(spark, root)[1].toString()) + 2)
        )
        return files_df.select(
            F.lit(replica).alias("replica"), relative_path.alias("archive"), "content"
        )

    return reduce(
        DataFrame.unionByName, (read_replica(*entry) for entry in replica_dirs.items())
    )


def record_spans(content: memoryview, compressed: bool) -> Iterator[Span]:
    """Yield ordered spans covering every byte exactly once. After corrupt data, resume at the next valid record."""
    magic, parse = (
        (_GZIP_MAGIC, _parse_compressed_record)
        if compressed
        else (_PLAIN_MAGIC, _parse_uncompressed_record)
    )
    magic_pattern = re.compile(re.escape(magic))
    last_end = position = 0
    while match := magic_pattern.search(content, position):
        position = match.start() + 1
        if record := parse(content, match.start()):
            if last_end < record.start:
                yield Span(last_end, record.start, False, None)
            yield record
            last_end = position = record.end
    if last_end < len(content):
        yield Span(last_end, len(content), False, None)


def _parse_uncompressed_record(content: memoryview, start: int) -> Span | None:
    header = _HEADER.match(content, start, start + _MAX_HEADER_BYTES)
    if not header or not (length := _LENGTH.search(header[0])):
        return None
    end = header.end() + int(length[1]) + len(_BLANK_LINE)
    return (
        Span(start, end, True, _parse_record_id(header[0]))
        if content[end - 4 : end] == _BLANK_LINE
        else None
    )


def _parse_compressed_record(content: memoryview, start: int) -> Span | None:
    decompressor = zlib.decompressobj(wbits=31)
    header_buffer = b""
    position = start
    try:
        while not decompressor.eof and (
            chunk := content[position : position + _DECOMPRESS_CHUNK_BYTES]
        ):
            header_buffer += decompressor.decompress(chunk)[
                : _MAX_HEADER_BYTES - len(header_buffer)
            ]
            position += len(chunk)
    except zlib.error:
        return None
    header = _HEADER.match(header_buffer) if decompressor.eof else None
    return (
        Span(
            start,
            position - len(decompressor.unused_data),
            True,
            _parse_record_id(header[0]),
        )
        if header
        else None
    )


def _parse_record_id(header: bytes) -> str | None:
    match = _RECORD_ID.search(header)
    return match[1].decode(errors="replace") if match else None
