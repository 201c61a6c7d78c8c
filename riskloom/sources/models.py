"""Save and load models as tables with one row per tree node."""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import literal
from riskloom.functions.trees import Models, Node
from riskloom.runtime import collect_bounded, local_table, run_concurrently, store
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.tables import read_table

# Every executor gets a full copy of the models. This allows five with 10,000 40-leaf trees each.
MAX_NODES = 4_000_000


def models_from_nodes(nodes_df: DataFrame) -> Models:
    """Build models from a DataFrame of ``fold``, ``tree``, ``node`` and the ``Node`` fields."""
    selected_df = nodes_df.select("fold", "tree", "node", *Node._fields)
    rows = collect_bounded(selected_df, MAX_NODES, "tree nodes")
    folds = {}
    for fold, tree, node, feature, *fields in sorted(rows):
        folds.setdefault(fold, {}).setdefault(tree, {})[node] = Node(
            sys.intern(feature), *fields
        )
    return {fold: list(trees.values()) for fold, trees in folds.items()}


def read_nodes(spark: SparkSession, folder: str, model_set: str) -> DataFrame:
    """Read the nodes of one model set from the folder's ``model_nodes`` table."""
    return read_table(spark, folder, "model_nodes").filter(
        f"model_set = {literal(model_set)}"
    )


def load_models(spark: SparkSession, folder: str, model_set: str) -> Models:
    """Load one model set from the folder's ``model_nodes`` table."""
    models = models_from_nodes(read_nodes(spark, folder, model_set))
    if not models:
        raise LookupError(f"{folder} holds no model set '{model_set}'")
    return models


def load_features(spark: SparkSession, folder: str) -> list[str]:
    """Load the ordered feature names that the folder's saved models were trained on."""
    features_df = spark.read.parquet(f"{folder}/model_features.parquet")
    return [
        feature
        for _, feature in sorted(collect_bounded(features_df, MAX_NODES, "features"))
    ]


def node_table(spark: SparkSession, models: Models, model_set: str = "") -> DataFrame:
    """Convert the models to a DataFrame with the ``model_nodes`` schema."""
    rows = (
        (model_set, fold, tree_no, node_no, *node)
        for fold, model in models.items()
        for tree_no, tree in enumerate(model, 1)
        for node_no, node in tree.items()
    )
    return local_table(spark, rows, SCHEMAS["model_nodes"].required)


def save_models(
    spark: SparkSession,
    folder: str,
    model_set: str,
    models: Models,
    features: Sequence[str],
) -> None:
    """Overwrite the folder's ``model_nodes`` table and its list of training features."""
    nodes_df = node_table(spark, models, model_set).coalesce(1)
    features_df = local_table(
        spark, enumerate(features), "place int, feature string"
    ).coalesce(1)
    run_concurrently(
        spark,
        lambda: store(nodes_df, f"{folder}/model_nodes.parquet"),
        lambda: store(features_df, f"{folder}/model_features.parquet"),
    )
