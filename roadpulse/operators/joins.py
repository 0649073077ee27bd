"""Join a large fact table to a lookup table of any size, using a broadcast or salted join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from roadpulse.session import (
    BROADCAST_BYTES,
    NUMERIC_PARQUET_CONF,
    SAMPLES_PER_CHUNK,
    STREAM_SALTS,
    compute_chunk_size,
    session_defaults,
)
from roadpulse.sources.scratch import materialize

_ROW_OVERHEAD_BYTES = 32


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    materialize_result: bool = False,
) -> DataFrame:
    """Join ``facts_df`` to ``lookup_df`` without sending all rows of a hot key to a single task.

    If the lookup table fits in ``spark.roadpulse.broadcastBytes``, it is broadcast to avoid shuffling the facts.
    Otherwise both sides are shuffled with the hot keys salted. Estimating the size scans the lookup table, so
    materialize it first if it is expensive to compute. ``how`` must be left, inner, left_semi or left_anti.

    Set ``materialize_result`` if several jobs will read the result. A shuffle join is then materialized so that
    it runs only once; broadcast joins are unaffected.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    broadcast_threshold = BROADCAST_BYTES.of(facts_df.sparkSession)
    if (
        _stored_bytes(lookup_df) <= broadcast_threshold
        and estimate_size_bytes(lookup_df) <= broadcast_threshold
    ):
        return facts_df.join(F.broadcast(lookup_df), list(on), how)
    joined_df = _salted_join(facts_df, lookup_df, list(on), how)
    if not materialize_result:
        return joined_df
    with session_defaults(facts_df.sparkSession, NUMERIC_PARQUET_CONF):
        return materialize(joined_df, "joined")


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` as a hash table."""
    row_bytes = sum(
        map(_field_bytes, df.schema), F.lit(_ROW_OVERHEAD_BYTES).cast("bigint")
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _stored_bytes(df: DataFrame) -> int:
    """Return the on-disk size if ``df`` is a plain scan, else 0. Used to rule out a broadcast without reading data."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        int(str(plan.stats().sizeInBytes()))
        if plan.nodeName() == "LogicalRelation"
        else 0
    )


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 8 + F.coalesce(F.octet_length(field.name), F.lit(0))
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return 32 + F.coalesce(
            F.octet_length(F.col(field.name).cast("string")), F.lit(0)
        )
    return F.lit(8)


def _salted_join(
    facts_df: DataFrame, lookup_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join on salted keys, distributing each key's fact rows across salts and replicating its lookup rows per salt.

    The salt is derived from the partition ID. Unlike a random number it is stable across task retries,
    and unlike a row hash it also distributes duplicate rows.
    """
    if facts_df.isStreaming:
        num_salts = F.lit(STREAM_SALTS.of(facts_df.sparkSession))
        facts_df, lookup_df = (
            df.withColumn("_salts", num_salts) for df in (facts_df, lookup_df)
        )
    else:
        hot_keys_df = hot_keys(facts_df, on, facts_df.count())
        facts_df, lookup_df = (
            with_salt_count(df, hot_keys_df, on) for df in (facts_df, lookup_df)
        )
    salted_facts_df = facts_df.withColumn(
        "_salt", F.pmod(F.spark_partition_id(), "_salts")
    )
    salted_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return (
        salted_facts_df.drop("_salts")
        .join(salted_lookup_df.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def hot_keys(df: DataFrame, keys: list[str], total_rows: int) -> DataFrame:
    """Sample ``df`` to find keys, including null, that span multiple chunks, and allocate one salt per chunk.

    There are fewer than ``MAX_CHUNKS`` such keys. They are materialized so that both join sides see the same set.
    """
    chunk_size = compute_chunk_size(df.sparkSession, total_rows)
    samples_per_chunk = min(chunk_size, SAMPLES_PER_CHUNK)
    key_counts_df = (
        df.select(keys)
        .sample(fraction=samples_per_chunk / chunk_size, seed=0)
        .groupBy(F.struct(*keys).alias("_key"))
        .count()
    )
    salt_counts_df = key_counts_df.select(
        "_key", F.floor(F.col("count") / samples_per_chunk).cast("int").alias("_salts")
    )
    return materialize(salt_counts_df.filter("_salts > 1"), "hot-keys")


def with_salt_count(
    df: DataFrame, hot_keys_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Add the salt count ``_salts``, which is greater than 1 only for :func:`hot_keys`."""
    joined_df = df.withColumn("_key", F.struct(*keys)).join(
        F.broadcast(hot_keys_df), "_key", "left"
    )
    return joined_df.drop("_key").fillna(1, "_salts")
