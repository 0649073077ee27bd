"""Exact similarity join for pairs missed in oversized LSH forest regions (after Xiao, Wang, Lin and Yu, 2008).

Shingles are ordered globally, rarest first. Two sets overlap only from their first common shingle on, so that shingle
must be in the prefix of both. Documents that only share a passage have disjoint prefixes and are never compared.
Pairs already in the same component are skipped, which keeps large clusters of true duplicates cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.components import with_component
from roadpulse.llm.shingles import PARITY_WORDS
from roadpulse.operators.joins import lookup_join
from roadpulse.sources.scratch import materialize


def prefix_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``shingle``, ``node``, ``size`` and ``room`` for each shared shingle in a set's prefix.

    ``room`` is the maximum size of a matching set whose first common shingle is this one.
    """
    postings = sets.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    counts = materialize(
        postings.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )
    shared = lookup_join(postings, counts, ["shingle"], "inner")
    most_frequent_first = Window.partitionBy("node").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    ranked = shared.withColumn(
        "reach", F.row_number().over(most_frequent_first).cast("bigint")
    )
    max_match_size = F.expr(f"{100 + percent} * reach div {percent} - size").alias(
        "room"
    )
    return ranked.filter(f"100 * reach >= {percent}L * size").select(
        "shingle", "node", "size", max_match_size
    )


def contested(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    """Return the entries that could still merge two components, each with its ``component`` and its shingle's ``hub``.

    The hub is the entry with the largest ``room - size``, which makes it the most likely to match the others.
    """
    entries = materialize(with_component(prefixes, components), "fronts")
    slack = (F.col("room") - F.col("size")).alias("spare")
    shingle_stats = entries.groupBy("shingle").agg(
        F.max(F.struct(slack, "node", "size", "room", "component")).alias("hub"),
        F.min("size").alias("smallest"),
        (F.min("component") < F.max("component")).alias("is_open"),
    )
    unresolved_entries = lookup_join(
        entries,
        materialize(shingle_stats.filter("is_open"), "open-shingles"),
        ["shingle"],
        "inner",
    )
    return materialize(
        unresolved_entries.filter("room >= smallest").drop("smallest", "is_open"),
        "contested",
    )


def hub_pairs(entries: DataFrame) -> DataFrame:
    """Return candidate pairs between the entries from :func:`contested` and their hubs."""
    return (
        entries.alias("own")
        .filter(_is_candidate_pair("own", "hub"))
        .select(*_canonical_pair("own", "hub"))
    )


def remaining_pairs(
    entries: DataFrame, sets: DataFrame, percent: int, tile_size: int = 4096
) -> DataFrame:
    """Return all cross-component pairs that pass the size, positional and parity sketch filters.

    Every such pair has at least one entry outside the hub's component, so only those entries probe for matches.
    Skewed shingles are split into tiles of about ``tile_size`` entries per side to spread the join across tasks.
    """
    is_outside_hub_component = F.expr("component != hub.component")
    axis_counts = {
        "rows": F.count_if(is_outside_hub_component),
        "columns": F.count("*"),
    }
    grids = entries.groupBy("shingle").agg(
        *(F.ceil(count / tile_size).alias(axis) for axis, count in axis_counts.items())
    )
    with_grids = lookup_join(
        entries,
        materialize(grids.filter("columns > 1"), "crowded-shingles"),
        ["shingle"],
    )
    with_sketches = with_grids.fillna(1, list(axis_counts)).join(
        sets.select("node", "parity"), "node"
    )
    probe_entries = _replicate_to_tiles(
        with_sketches.filter(is_outside_hub_component), "row", "column"
    ).alias("own")
    candidate_entries = _replicate_to_tiles(with_sketches, "column", "row").alias(
        "other"
    )

    hamming_distance = " + ".join(
        f"bit_count(own.parity[{word}] ^ other.parity[{word}])"
        for word in range(PARITY_WORDS)
    )
    passes_parity_filter = F.expr(
        f"({hamming_distance}) * {100 + percent}L <= {100 - percent}L * (own.size + other.size)"
    )
    same_tile = [
        F.col(f"own.{name}") == F.col(f"other.{name}")
        for name in ("shingle", "row", "column")
    ]
    return probe_entries.join(
        candidate_entries,
        [*same_tile, _is_candidate_pair("own", "other"), passes_parity_filter],
    ).select(*_canonical_pair("own", "other"))


def _replicate_to_tiles(
    entries: DataFrame, hash_axis: str, replicate_axis: str
) -> DataFrame:
    """Hash each entry to an index on ``hash_axis`` of its shingle's grid and replicate it along ``replicate_axis``."""
    salted = entries.withColumn(hash_axis, F.pmod(F.xxhash64("node"), f"{hash_axis}s"))
    return salted.withColumn(
        replicate_axis, F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1))
    )


def _is_candidate_pair(left: str, right: str) -> Column:
    size_condition = f"{left}.size <= {right}.room and {right}.size <= {left}.room"
    return F.expr(f"{left}.component != {right}.component and {size_condition}")


def _canonical_pair(left: str, right: str) -> tuple[Column, Column]:
    nodes = f"{left}.node", f"{right}.node"
    return F.least(*nodes).alias("a"), F.greatest(*nodes).alias("b")
