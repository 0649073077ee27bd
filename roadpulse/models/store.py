"""Save and load models as plain Parquet, readable without this library or the training data.

A catalog consists of two tables: ``saved_models`` (one row per model) and ``model_nodes`` (one row per tree node).
A published model is a single row with nested nodes, so readers never see a partially written model.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.models.ensemble import LEAF, ModelInput, Node, TreeModel
from roadpulse.sources.outputs import OutputTable
from roadpulse.sources.tables import SCHEMAS, create_small_df

# Models are sent to every task, so their size is checked when they are loaded.
MAX_MODEL_NODES = 1_000_000
LEAF_FEATURE = "leaf"

_PUBLISHED_SCHEMA = (
    "base_score double, label_min double, label_max double, "
    "features array<struct<name: string, lo: double, hi: double, median: double>>, "
    "nodes array<struct<tree: int, node: int, feature: string, threshold: double, left_node: int, "
    "right_node: int, missing_node: int, leaf_value: double, gain: double>>"
)


class ModelLoadError(Exception):
    """Raised when a stored model is missing, incomplete or too large to use."""


def save_model(spark: SparkSession, model: TreeModel, path: str) -> None:
    """Publish the trees, feature order, medians and scaling ranges as one row, replacing any existing model."""
    row = (
        model.base_score,
        model.label_min,
        model.label_max,
        list(map(tuple, model.inputs)),
        _node_rows(model),
    )
    OutputTable(spark, path).replace(create_small_df(spark, [row], _PUBLISHED_SCHEMA))


def is_published(spark: SparkSession, path: str) -> bool:
    return OutputTable(spark, path).exists()


def load_model(spark: SparkSession, path: str) -> TreeModel:
    """Load the latest model published at ``path``."""
    table = OutputTable(spark, path, StructType.fromDDL(_PUBLISHED_SCHEMA))
    if not table.exists():
        raise ModelLoadError(f"No completely saved model at {path}")
    rows = _collect_bounded(table.read())
    if len(rows) != 1 or None in rows[0].values():
        raise ModelLoadError(f"The model at {path} is incomplete")
    return _assemble_model(path, rows[0], rows[0]["nodes"])


def models_from_catalog(
    saved_models: DataFrame, model_nodes: DataFrame
) -> dict[str, TreeModel]:
    """Load all models in a catalog, keyed by name, each with its own features and scaling ranges."""
    nodes_by_model = defaultdict(list)
    for node in _collect_bounded(model_nodes):
        nodes_by_model[node["model_name"]].append(node)
    metadata = {row["model_name"]: row for row in _collect_bounded(saved_models)}
    return {
        name: _assemble_model(name, row, nodes_by_model[name])
        for name, row in sorted(metadata.items())
    }


def model_from_catalog(
    saved_models: DataFrame, model_nodes: DataFrame, name: str
) -> TreeModel:
    name_filter = F.col("model_name") == name
    models = models_from_catalog(
        saved_models.filter(name_filter), model_nodes.filter(name_filter)
    )
    if name not in models:
        raise ModelLoadError(f"The catalog has no model named {name!r}")
    return models[name]


def to_catalog(
    spark: SparkSession, models: Mapping[str, TreeModel]
) -> tuple[DataFrame, DataFrame]:
    """Convert ``models`` to the ``saved_models`` and ``model_nodes`` tables. The catalog schema omits medians."""
    model_rows = [
        (
            name,
            model.base_score,
            model.label_min,
            model.label_max,
            [feature[:3] for feature in model.inputs],
        )
        for name, model in models.items()
    ]
    nodes = [
        (name, *node) for name, model in models.items() for node in _node_rows(model)
    ]
    return (
        create_small_df(spark, model_rows, SCHEMAS["saved_models"]),
        create_small_df(
            spark,
            [(node_id, *node) for node_id, node in enumerate(nodes, 1)],
            SCHEMAS["model_nodes"],
        ),
    )


def _node_rows(model: TreeModel) -> list[tuple]:
    feature_names = dict(enumerate(model.feature_names)) | {LEAF: LEAF_FEATURE}
    return [
        (tree_id, node_id, feature_names[node.feature], *node[1:])
        for tree_id, tree in enumerate(model.trees)
        for node_id, node in enumerate(tree)
    ]


def _collect_bounded(df: DataFrame) -> list[dict]:
    arrow_table = df.limit(MAX_MODEL_NODES + 1).toArrow()
    if arrow_table.num_rows > MAX_MODEL_NODES:
        raise ModelLoadError(
            f"More than {MAX_MODEL_NODES} nodes; load the models one at a time"
        )
    return arrow_table.to_pylist()


def _assemble_model(
    name: str, metadata: Mapping, nodes: Sequence[Mapping]
) -> TreeModel:
    inputs = tuple(ModelInput(**feature) for feature in metadata["features"])
    feature_indices = {feature.name: index for index, feature in enumerate(inputs)}
    nodes_by_tree = defaultdict(dict)
    for node in nodes:
        nodes_by_tree[node["tree"]][node["node"]] = node
    try:
        trees = tuple(
            _assemble_tree(nodes_by_tree[tree_id], feature_indices)
            for tree_id in sorted(nodes_by_tree)
        )
    except KeyError as error:
        raise ModelLoadError(
            f"Model {name} is incomplete: it lacks node or feature {error}"
        ) from None
    return TreeModel(
        inputs,
        trees,
        metadata["base_score"],
        metadata["label_min"],
        metadata["label_max"],
    )


def _assemble_tree(
    nodes_by_id: Mapping[int, Mapping], feature_indices: Mapping[str, int]
) -> tuple[Node, ...]:
    """Build a tree, reindexing its nodes contiguously from the root. Stored node IDs may have gaps."""
    node_ids = [0, *sorted(nodes_by_id.keys() - {0})]
    index_by_id = {node_id: index for index, node_id in enumerate(node_ids)}

    def build_node(node: Mapping) -> Node:
        if node["feature"] == LEAF_FEATURE:
            return Node(value=node["leaf_value"])
        children = (
            index_by_id[node[field]]
            for field in ("left_node", "right_node", "missing_node")
        )
        return Node(
            feature_indices[node["feature"]],
            node["threshold"],
            *children,
            gain=node["gain"],
        )

    return tuple(build_node(nodes_by_id[node_id]) for node_id in node_ids)
