"""Remove exact duplicates within a corpus and against previously seen documents.

The history's distinct digests are hash-partitioned into buckets, each with a minimal perfect hash. A slot stores the
full digest, to reject non-members that map to it, and the key of the digest's canonical row (``winner``), to fetch its
text for a byte-for-byte comparison. Rows are grouped by digest alone, and texts are compared only between duplicates
and their canonical rows.

Texts are equal if they match after collapsing each run of ASCII whitespace to one space. Null is treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.arrays import to_list_array, flatten_strings
from roadpulse.llm.perfect_hash import PerfectHash
from roadpulse.llm.rows import (
    KEY,
    KEY_TYPE,
    keep_canonical_rows,
    doc_id_from_key,
    keyed_texts,
)
from roadpulse.operators.joins import lookup_join
from roadpulse.session import shuffle_partitions
from roadpulse.sources.scratch import materialize, materialized

Digest = Callable[[Column], Column]

_INDEX_SCHEMA = f"bucket bigint, widths array<bigint>, bits binary, digests array<binary>, winners array<{KEY_TYPE}>"
_LOOKUP_RESULT_SCHEMA = f"digest binary, {KEY} {KEY_TYPE}, repeated boolean, winner {KEY_TYPE}, in_history boolean"


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@materialized
def build_digest_index(
    history: DataFrame, bucket_size: int = 16_384, digest: Digest = sha256
) -> DataFrame:
    """Build a digest index of ``history``, with one row per bucket of up to roughly ``bucket_size`` distinct digests.

    The index is a regular table that can be saved and reused for later batches. The row with the smallest ``doc_id``
    is canonical for each digest. ``digest`` must return a fixed-length value that is a multiple of 8 bytes long.
    """
    winners = materialize(
        _compute_digests(history, digest)
        .groupBy("digest")
        .agg(F.min(KEY).alias("winner")),
        "winners",
    )
    num_buckets = max(
        shuffle_partitions(history.sparkSession), -(-winners.count() // bucket_size)
    )
    index = _group_by_bucket(winners, num_buckets).applyInArrow(
        _build_bucket_index, _INDEX_SCHEMA
    )
    return index.withColumn("buckets", F.lit(num_buckets))


@materialized
def find_exact_duplicates(
    docs: DataFrame, history: DataFrame, index: DataFrame, digest: Digest = sha256
) -> DataFrame:
    """Map each row of ``docs`` to the canonical row of its duplicate group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``in_history``, ``row_key`` and ``winner``.

    A text found in ``history`` through ``index`` maps to the canonical row there. Other rows are deduplicated among
    themselves, keeping the smallest ``doc_id``. This includes rows whose text differs from their digest's canonical
    row, or whose canonical row was removed from the history. ``docs`` may include the history; ``group_size`` counts
    rows of ``docs``.

    A null ID is canonical only if its group has no other ID. Identical rows are counted separately and all get the
    same result. Either table may be empty.
    """
    verified = _resolve_hash_collisions(
        _claims(docs, index, digest),
        keyed_texts(docs).unionByName(keyed_texts(history)),
    )

    duplicate_groups = (
        verified.groupBy("winner")
        .agg(F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return lookup_join(
        verified, materialize(duplicate_groups, "groups"), ["winner"]
    ).select(
        doc_id_from_key(),
        F.col("winner.doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col(KEY) == F.col("winner")).alias("kept"),
        "digest",
        "in_history",
        KEY,
        "winner",
    )


def drop_exact_duplicates(
    docs: DataFrame, history: DataFrame, index: DataFrame
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`find_exact_duplicates`, unchanged. Identical rows appear once."""
    return keep_canonical_rows(docs, find_exact_duplicates(docs, history, index))


def _normalised_text() -> Column:
    # Skip single spaces, which are by far the most common case and need no replacement.
    return F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ").alias(
        "text"
    )


def _compute_digests(docs: DataFrame, digest: Digest) -> DataFrame:
    return keyed_texts(docs).select(KEY, digest(_normalised_text()).alias("digest"))


@materialized
def _claims(docs: DataFrame, index: DataFrame, digest: Digest) -> DataFrame:
    """Return each row's ``digest``, ``winner`` and ``in_history``, assuming no hash collisions.

    Each distinct digest is looked up once, however many rows share it. Results for single-row digests are used
    directly, and only those for duplicated digests are joined back.
    """
    digests = materialize(_compute_digests(docs, digest), "digests")
    distinct_digests = digests.groupBy("digest").agg(
        F.min(KEY).alias(KEY), (F.count("*") > 1).alias("repeated")
    )
    num_buckets = index.agg(F.max("buckets")).first()[0] or shuffle_partitions(
        docs.sparkSession
    )
    probes = _group_by_bucket(distinct_digests, num_buckets).cogroup(
        index.groupBy("bucket")
    )
    lookup_results = materialize(
        probes.applyInArrow(_probe_bucket_index, _LOOKUP_RESULT_SCHEMA), "answers"
    )
    duplicates = lookup_join(
        digests, lookup_results.filter("repeated").drop(KEY), ["digest"], "inner"
    )
    return (
        lookup_results.filter("not repeated").unionByName(duplicates).drop("repeated")
    )


def _group_by_bucket(df: DataFrame, num_buckets: int):
    return df.withColumn("bucket", F.pmod(F.xxhash64("digest"), num_buckets)).groupBy(
        "bucket"
    )


def _digests_to_uint64(digests: pa.Array) -> np.ndarray:
    return flatten_strings(digests)[0].view("<u8").reshape(len(digests), -1)


def _build_bucket_index(winners: pa.Table) -> pa.Table:
    digests = winners["digest"].combine_chunks()
    perfect_hash = PerfectHash.over(_digests_to_uint64(digests))
    slot_order = np.argsort(perfect_hash.slots(_digests_to_uint64(digests)))
    list_offsets = np.array([0, len(digests)])
    return pa.table(
        {
            "bucket": winners["bucket"][:1],
            "widths": [perfect_hash.widths],
            "bits": [perfect_hash.bits],
            "digests": to_list_array(digests.take(slot_order), list_offsets),
            "winners": to_list_array(
                winners["winner"].combine_chunks().take(slot_order), list_offsets
            ),
        }
    )


def _probe_bucket_index(probes: pa.Table, bucket: pa.Table) -> pa.Table:
    """Look up each probe's canonical row key in the bucket, falling back to the probe's own key on a miss."""
    winners = probes[KEY].combine_chunks()
    indices = np.arange(probes.num_rows)
    if probes.num_rows and bucket.num_rows:
        probe_digests = _digests_to_uint64(probes["digest"].combine_chunks())
        slots = PerfectHash(
            bucket["widths"][0].as_py(), bucket["bits"][0].as_py()
        ).slots(probe_digests)
        is_hit = (slots >= 0) & (
            _digests_to_uint64(bucket["digests"][0].values)[slots] == probe_digests
        ).all(axis=1)
        winners = pa.concat_arrays([winners, bucket["winners"][0].values])
        indices[is_hit] = probes.num_rows + slots[is_hit]
    probe_columns = {name: probes[name] for name in ("digest", KEY, "repeated")}
    return pa.table(
        probe_columns
        | {"winner": winners.take(indices), "in_history": indices >= len(indices)}
    )


def _resolve_hash_collisions(matches: DataFrame, all_texts: DataFrame) -> DataFrame:
    """Verify digest matches byte for byte, and regroup by text any rows that differ from their canonical row.

    Duplicates and canonical rows are grouped by full text, so copies are combined map-side before the shuffle.
    A group that does not contain its canonical row is a false match.
    """
    duplicates = matches.filter(F.col(KEY) != F.col("winner"))
    keys_to_verify = materialize(
        duplicates.select(
            F.explode(F.array(KEY, "winner")).alias(KEY), "winner"
        ).distinct(),
        "wanted",
    )
    texts = lookup_join(all_texts, keys_to_verify, [KEY], "inner").select(
        KEY, "winner", _normalised_text()
    )
    has_winner = F.bool_or(F.col(KEY) == F.col("winner")).alias("has_winner")
    variants = texts.groupBy("winner", "text").agg(
        has_winner, F.min(KEY).alias("own_winner")
    )
    false_matches = materialize(
        variants.filter("not has_winner").select("text", "own_winner"), "strangers"
    )
    if false_matches.isEmpty():
        return matches
    regrouped = (
        lookup_join(texts, false_matches, ["text"], "inner")
        .select(KEY, "own_winner")
        .distinct()
    )
    return matches.join(materialize(regrouped, "regrouped"), KEY, "left").withColumns(
        {
            "winner": F.coalesce("own_winner", "winner"),
            "in_history": F.col("in_history") & F.isnull("own_winner"),
        }
    )
