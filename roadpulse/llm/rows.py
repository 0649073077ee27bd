"""Row keys and helpers that let corpus operators work on narrow tables and avoid shuffling the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.joins import lookup_join
from roadpulse.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
KEY = "row_key"
KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, content: bigint>"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key(docs: DataFrame) -> Column:
    """Build a key from the id and a hash of all columns. Only identical rows share one; keys sort by id, nulls last."""
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in docs.columns]
    content_hash = F.xxhash64(
        *(
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        )
    )
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        content_hash.alias("content"),
    ).alias(KEY)


def doc_id_from_key() -> Column:
    return F.col(KEY)["doc_id"].alias("doc_id")


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(docs), text_or_empty())


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each key with its full ``row`` nested in a struct to avoid name collisions with intermediate columns."""
    return docs.select(row_key(docs), F.struct("*").alias("row"))


def distinct_rows(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Return :func:`keyed_rows` deduplicated by key. Only rows that have duplicates are shuffled.

    ``report`` must contain the key of every row of ``docs``, once per occurrence.
    """
    keyed = keyed_rows(docs)
    duplicate_keys = materialize(
        report.groupBy(KEY).count().filter("count > 1").select(KEY), "repeated-rows"
    )
    if duplicate_keys.isEmpty():
        return keyed
    deduplicated = lookup_join(
        keyed, duplicate_keys, [KEY], "left_semi"
    ).dropDuplicates([KEY])
    return lookup_join(keyed, duplicate_keys, [KEY], "left_anti").unionByName(
        deduplicated
    )


def keep_canonical_rows(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Keep exactly one row of ``docs`` per ``winner`` key. ``report`` must have a row for each row of ``docs``."""
    non_canonical_keys = report.filter(F.col(KEY) != F.col("winner")).select(KEY)
    return lookup_join(
        distinct_rows(docs, report), non_canonical_keys, [KEY], "left_anti"
    ).select("row.*")


def majority_labels(labels: DataFrame) -> DataFrame:
    """Return the majority ``label``, 0 or 1, per ``doc_id``. Other values are ignored, and tied ids are dropped."""
    votes = labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    positive_rates = (
        votes.groupBy("doc_id")
        .agg(F.avg("label").alias("share"))
        .filter("share != 0.5")
    )
    return positive_rates.select(
        "doc_id", (F.col("share") > 0.5).cast("int").alias("label")
    )
