"""Near-duplicate detection by Jaccard similarity of word shingle sets.

1. Sketch every text in one pass. Rows with identical sets collapse into one node, so many copies cost the same as one.
2. Generate candidate pairs with an LSH forest, and re-read only those nodes' texts to build their full sets.
3. Verify the candidate pairs against the full sets and merge them into connected components.
4. An oversized region is resolved if all its members are in one component. Members of unresolved regions go through
   an exact search, so the limited tree depth cannot cause a missed edge within a region.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.arrays import (
    to_list_array,
    map_texts,
    matrix_rows,
    slice_text_batches,
)
from roadpulse.llm.components import (
    merge_components,
    connected_components,
    with_component,
)
from roadpulse.llm.lsh_forest import ForestSettings, search_forest, tree_labels
from roadpulse.llm.prefix_filter import (
    contested,
    prefix_shingles,
    hub_pairs,
    remaining_pairs,
)
from roadpulse.llm.rows import (
    KEY,
    KEY_TYPE,
    keep_canonical_rows,
    doc_id_from_key,
    keyed_texts,
)
from roadpulse.llm.shingles import parity_sketches, set_digests, shingle_sets
from roadpulse.operators.joins import lookup_join
from roadpulse.sources.scratch import materialize, materialized

# Small enough for a slice's shingles to stay in the CPU cache across all permutations.
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate threshold: Jaccard similarity of at least ``percent`` on shingles of ``shingle_words`` words."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "A similarity needs 1 to 100 percent and shingles of at least one word"
            )


@materialized
def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    shape: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``row_key`` and ``winner`` for each row.

    ``winner`` is the key of the canonical row, the one with the smallest ``doc_id`` in its connected component, and
    ``component_id`` is that id. There are no false positives; see :class:`ForestSettings` for the false negative rate.

    A text shorter than the shingle width yields one shingle. A null text or one without words matches nothing.
    A row with a null id is canonical only if its component has no non-null id. Identical rows get the same result,
    and an empty corpus returns no rows.
    """
    schema = f"{KEY} {KEY_TYPE}, size bigint, digest binary, regions array<bigint>, paths array<bigint>"
    sketches = map_texts(
        keyed_texts(docs),
        partial(_compute_sketches, similarity=similarity, shape=shape),
        schema,
    )
    sketches = materialize(sketches, "sketches")
    sketch_aggs = (F.first(name).alias(name) for name in ("size", "regions", "paths"))
    nodes = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min(KEY).alias(KEY), F.count("*").alias("rows"), *sketch_aggs)
    )
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    canonical_keys = _winners_by_digest(
        nodes, _find_components(docs, nodes, similarity, shape)
    )
    return (
        lookup_join(sketches, canonical_keys, ["digest"])
        .withColumn("winner", F.coalesce("winner", KEY))
        .select(
            doc_id_from_key(),
            F.col("size").alias("n_shingles"),
            F.col("winner.doc_id").alias("component_id"),
            (F.col(KEY) == F.col("winner")).alias("kept"),
            KEY,
            "winner",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row per component of :func:`find_near_duplicates`."""
    return keep_canonical_rows(docs, find_near_duplicates(docs, similarity))


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity, shape: ForestSettings
) -> DataFrame:
    percent = similarity.percent
    candidates, members = search_forest(nodes, shape, percent)
    candidate_nodes = candidates.select(
        F.explode(F.array("a", "b")).alias("node")
    ).unionByName(members.select("node"))
    sets = _build_shingle_sets(
        docs, nodes.join(candidate_nodes.distinct(), "node", "left_semi"), similarity
    )
    components = connected_components(
        _verify_candidate_pairs(candidates, sets, percent)
    )

    component_bounds = (
        with_component(members, components)
        .groupBy("region")
        .agg(F.min("component"), F.max("component"))
    )
    unresolved_regions = materialize(
        component_bounds.toDF("region", "low", "high")
        .filter("low < high")
        .select("region"),
        "unsettled",
    )
    unresolved_nodes = materialize(
        lookup_join(members, unresolved_regions, ["region"], "left_semi")
        .select("node")
        .distinct(),
        "doubtful",
    )
    if unresolved_nodes.isEmpty():
        return components

    entries = contested(
        prefix_shingles(
            lookup_join(sets, unresolved_nodes, ["node"], "left_semi"), percent
        ),
        components,
    )
    components = merge_components(
        components, _verify_candidate_pairs(hub_pairs(entries), sets, percent)
    )
    entries = contested(entries.drop("component", "hub"), components)
    if entries.isEmpty():
        return components
    return merge_components(
        components,
        _verify_candidate_pairs(remaining_pairs(entries, sets, percent), sets, percent),
    )


@materialized
def _winners_by_digest(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``digest`` and ``winner`` for nodes with duplicates or edges. Every other row is its own canonical row."""
    grouped = nodes.join(components, "node", "left").filter(
        (F.col("rows") > 1) | F.isnotnull("component")
    )
    grouped = materialize(
        grouped.select(
            "digest", KEY, F.coalesce("component", "node").alias("component")
        ),
        "grouped",
    )
    canonical_keys = materialize(
        grouped.groupBy("component").agg(F.min(KEY).alias("winner")), "winners"
    )
    return lookup_join(grouped, canonical_keys, ["component"]).select(
        "digest", "winner"
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], similarity: Similarity, shape: ForestSettings
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        hashes, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        regions, paths = map(matrix_rows, tree_labels(hashes, offsets, shape))
        set_columns = {"size": np.diff(offsets), "digest": set_digests(hashes, offsets)}
        yield pa.record_batch(
            {KEY: batch[KEY], **set_columns, "regions": regions, "paths": paths}
        )


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            hashes, offsets = shingle_sets(batch["text"], similarity.shingle_words)
            shingles = to_list_array(hashes.view(np.int64), offsets)
            parity = matrix_rows(parity_sketches(hashes, offsets))
            yield pa.record_batch(
                {"node": batch["node"], "shingles": shingles, "parity": parity}
            )

    texts = lookup_join(
        keyed_texts(docs),
        materialize(nodes.select(KEY, "node"), "involved"),
        [KEY],
        "inner",
    )
    texts = texts.select("node", "text").dropDuplicates(["node"])
    return materialize(
        map_texts(
            texts,
            compute_shingles,
            "node bigint, shingles array<bigint>, parity array<bigint>",
        ),
        "sets",
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return pairs meeting the threshold. The high-degree side is joined last to avoid shuffling its set per pair."""
    pairs = pairs.distinct()
    for side in "ba":
        pairs = pairs.join(
            sets.select(
                F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")
            ),
            side,
        )
    overlap = F.size(F.array_intersect("set_a", "set_b")).cast("bigint")
    meets_threshold = 100 * overlap >= percent * (
        F.size("set_a") - overlap + F.size("set_b")
    )
    return materialize(pairs.filter(meets_threshold).select("a", "b"), "links")
