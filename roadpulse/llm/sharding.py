"""Split a corpus into contiguous shards of nearly equal byte size, using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.prefix_sums import prefix_sums
from roadpulse.llm.rows import KEY, distinct_rows, doc_id_from_key, keyed_texts
from roadpulse.operators.joins import lookup_join
from roadpulse.sources.scratch import materialize, materialized, scratch_scope


@materialized
def assign_shards(docs: DataFrame, shards: int, separator_bytes: int = 1) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``, ``byte_offset`` and ``row_key`` for each row.

    Texts are treated as one stream in ``doc_id`` order, each taking its UTF-8 bytes plus ``separator_bytes``. The
    stream is split into equal ranges and documents are assigned by midpoint, so a shard deviates from its target size
    by at most the largest document. ``slot`` and ``byte_offset`` count rows and bytes from the start of the shard.

    A null text is treated as empty and null ids sort last. Rows with the same id are ordered by a hash of their
    columns, and each duplicate row gets its own slot. A document larger than the target size may leave a shard empty.
    An empty corpus returns no rows.
    """
    if shards < 1 or separator_bytes < 1:
        raise ValueError("Sharding needs at least one shard and one separator byte")
    size = F.octet_length("text").cast("bigint") + separator_bytes
    doc_sizes = keyed_texts(docs).select(
        KEY, size.alias("size"), F.crc32("text").alias("text_crc32")
    )
    # The tag only breaks ties between identical rows, so a heavily duplicated row can span partitions.
    doc_sizes = materialize(
        doc_sizes.withColumn("tag", F.monotonically_increasing_id()), "sizes"
    )
    total_bytes = doc_sizes.agg(F.sum("size")).first()[0] or 1

    running_totals = prefix_sums(
        doc_sizes,
        [KEY, "tag"],
        {"rows_before": F.lit(1), "bytes_before": F.col("size")},
    )
    shard = F.expr(
        f"cast(cast(2 * bytes_before + size as decimal(20)) * {shards} div {2 * total_bytes} as int)"
    )
    assignments = materialize(running_totals.withColumn("shard", shard), "placed")
    shard_starts = assignments.groupBy("shard").agg(
        F.min("rows_before").alias("row0"), F.min("bytes_before").alias("byte0")
    )
    return lookup_join(
        assignments, materialize(shard_starts, "shard-starts"), ["shard"]
    ).select(
        doc_id_from_key(),
        "size",
        "text_crc32",
        "shard",
        (F.col("rows_before") - F.col("row0")).alias("slot"),
        (F.col("bytes_before") - F.col("byte0")).alias("byte_offset"),
        KEY,
    )


@scratch_scope()
def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write each row's ``slot`` and full ``document`` to a new ``path`` as Parquet partitioned by ``shard``.

    Every file holds consecutive slots in order, and a large shard is written by many tasks.
    """
    assignments = assign_shards(docs, shards)
    sharded = lookup_join(
        distinct_rows(docs, assignments),
        assignments.select(KEY, "shard", "slot"),
        [KEY],
        "inner",
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.select("shard", "slot", F.col("row").alias("document")).write.partitionBy(
        "shard"
    ).parquet(path)
