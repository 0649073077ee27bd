from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.joins import lookup_join, estimate_size_bytes
from roadpulse.session import BROADCAST_BYTES
from tests.support import assert_same_rows, get_executed_plan, settings


@pytest.fixture
def facts(spark):
    return spark.range(6_000, numPartitions=24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key", "id"
    )


@pytest.fixture
def table(spark):
    return spark.range(3_000).selectExpr(
        "nullif(id, 0) AS key", "repeat('x', id % 5) AS text"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(stressed, facts, table, how):
    assert_same_rows(
        lookup_join(facts, table, ["key"], how), facts.join(table, "key", how)
    )


def test_hot_and_null_keys_are_distributed_across_partitions(stressed, facts, table):
    with settings(
        stressed,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 32},
    ):
        joined_pdf = (
            lookup_join(facts, table, ["key"])
            .select(F.spark_partition_id().alias("task"), "text")
            .toPandas()
        )
    assert joined_pdf["task"].value_counts().max() < 6_000 / 6


def test_lookup_table_is_broadcast_only_within_size_threshold(stressed, facts, table):
    size_bytes = estimate_size_bytes(table)
    assert (
        estimate_size_bytes(table.withColumn("text", F.repeat(F.lit("x"), 1_000)))
        > size_bytes + 2_900_000
    )
    for threshold, is_shuffled in ((size_bytes, False), (size_bytes - 1, True)):
        with settings(stressed, {BROADCAST_BYTES.key: threshold}):
            assert (
                "_salt" in get_executed_plan(lookup_join(facts, table, ["key"]))
            ) == is_shuffled


def test_rejects_join_types_incompatible_with_salting(facts, table):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, table, ["key"], "full")
