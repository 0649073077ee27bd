"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.sources.scratch import materialize, materialized


@materialized
def connected_components(links: DataFrame, task_links: int = 1_000_000) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the materialized edge list ``links`` (``a``, ``b``).

    A component's id is one of its nodes. Each round merges every node into the lowest-hashing node among itself and
    its neighbours. This shrinks any graph, including long chains, by a constant factor, and the edges of high-degree
    nodes are aggregated before the shuffle. Once at most ``task_links`` edges remain, a single task merges the rest.
    """
    rounds = []
    while links.count() > task_links:
        endpoints_df = links.select(
            F.explode(F.array("a", "b")).alias("node"), "a", "b"
        )
        min_node = F.least(
            *(
                F.struct(F.xxhash64(side, F.lit(len(rounds))), F.col(side).alias("id"))
                for side in "ab"
            )
        )
        rounds.append(
            materialize(
                endpoints_df.groupBy("node").agg(
                    F.min(min_node)["id"].alias("component")
                ),
                "contraction",
            )
        )
        links = materialize(
            cross_component_pairs(links, rounds[-1])
            .select("component_a", "component_b")
            .distinct()
        )
        links = links.toDF("a", "b")
    components_df = (
        links.select("a", "b")
        .coalesce(1)
        .mapInArrow(_find_local_components, "node bigint, component bigint")
    )
    for round_df in reversed(rounds):
        components_df = materialize(_relabel(round_df, components_df), "components")
    return components_df


def with_component(
    df: DataFrame,
    components_df: DataFrame,
    node_col: str = "node",
    out_col: str = "component",
) -> DataFrame:
    """Add the component id of ``node_col`` as ``out_col``. Nodes missing from ``components_df`` use their own id."""
    return df.join(components_df.toDF(node_col, out_col), node_col, "left").withColumn(
        out_col, F.coalesce(out_col, node_col)
    )


def cross_component_pairs(pairs_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Return the pairs whose endpoints are in different components, adding ``component_a`` and ``component_b``."""
    for side in "ab":
        pairs_df = with_component(pairs_df, components_df, side, f"component_{side}")
    return pairs_df.filter("component_a != component_b")


def merge_components(components_df: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by the materialized edge list ``links``."""
    if links.isEmpty():
        return components_df
    return connected_components(
        materialize(
            components_df.toDF("a", "b").filter("a != b").unionByName(links), "links"
        )
    )


def _relabel(fine_df: DataFrame, coarse_df: DataFrame) -> DataFrame:
    return with_component(fine_df, coarse_df, "component", "merged").select(
        "node", F.col("merged").alias("component")
    )


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoint_idx = np.unique(
        np.concatenate(edge_arrays).ravel(), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while (
        (root_a := parent[endpoint_idx[::2]]) != (root_b := parent[endpoint_idx[1::2]])
    ).any():
        np.minimum.at(parent, np.maximum(root_a, root_b), np.minimum(root_a, root_b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
