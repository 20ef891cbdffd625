"""Convert trees to and from standard MLlib ensemble models, which can be saved, loaded and scored without this library."""

import json
import uuid
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession

from featureworks.operators.sparse_boosting import Node
from featureworks.operators.sparse_trees import TreeGrowthSettings, Trees, gini_impurity
from featureworks.session import run_concurrently, new_scratch_path
from featureworks.sources.storage import create_small_df

_NODE_SQL_TEMPLATE = """
    struct(
        int(id) AS id, {} AS prediction, {} AS impurity, array({}) AS impurityStats,
        n_rows AS rawCount, gain, int(child) AS leftChild, int(if(child < 0, -1, child + 1)) AS rightChild,
        struct(
            int(feature) AS featureIndex,
            if(child < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
            -1 AS numCategories
        ) AS split
    ) AS nodeData
"""


def forest_model(
    spark: SparkSession, trees: Trees, growth: TreeGrowthSettings, params: dict
) -> RandomForestClassificationModel:
    """Write the trees in MLlib's random forest format with the given ``params``, and load the model."""
    node_expr = _NODE_SQL_TEMPLATE.format(
        "double(weight_1 > weight_0)", "impurity", "weight_0, weight_1"
    )
    nodes_df = spark.createDataFrame(_node_table(trees, growth)).selectExpr(
        "int(tree) AS treeID", node_expr
    )
    class_names = (
        "classification.RandomForestClassificationModel",
        "classification.DecisionTreeClassificationModel",
    )
    return RandomForestClassificationModel.load(
        _store(nodes_df, *class_names, [1.0] * growth.n_trees, growth.width, params)
    )


def build_boosted_model(
    spark: SparkSession,
    trees: list[list[Node]],
    tree_weights: list[float],
    n_features: int,
    params: dict,
) -> GBTClassificationModel:
    """Write the weighted trees in MLlib's GBT format with the given ``params``, and load the model."""
    rows = (
        (
            tree_id,
            node_id,
            node.child,
            node.feature,
            node.threshold,
            node.gain,
            int(node.sums[0]),
            *node.sums[1:],
        )
        for tree_id, nodes in enumerate(trees)
        for node_id, node in enumerate(nodes)
    )
    split_schema = "child int, feature int, threshold double, gain double"
    nodes_df = create_small_df(
        spark,
        rows,
        f"tree int, id int, {split_schema}, n_rows bigint, total double, squares double",
    )
    node_expr = _NODE_SQL_TEMPLATE.format(
        "total / n_rows",
        "squares / n_rows - pow(total / n_rows, 2)",
        "double(n_rows), total, squares",
    )
    class_names = (
        "classification.GBTClassificationModel",
        "regression.DecisionTreeRegressionModel",
    )
    return GBTClassificationModel.load(
        _store(
            nodes_df.selectExpr("tree AS treeID", node_expr),
            *class_names,
            tree_weights,
            n_features,
            params,
        )
    )


def _store(
    nodes_df: DataFrame,
    model_class: str,
    tree_class: str,
    tree_weights: list[float],
    n_features: int,
    params: dict,
) -> str:
    """Write an ensemble in MLlib's format, and return its path."""
    spark = nodes_df.sparkSession

    def build_metadata(class_name: str, param_map: dict, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        uid = f"{class_name.split('.')[-1]}_{uuid.uuid4().hex[:12]}"
        settings = {"uid": uid, "paramMap": param_map, "defaultParamMap": {}}
        return json.dumps(
            header
            | settings
            | {"numFeatures": n_features, "numClasses": 2}
            | extra_fields
        )

    path = new_scratch_path(spark, "forest")
    model_metadata = [
        (build_metadata(model_class, params, numTrees=len(tree_weights)),)
    ]
    tree_metadata = [
        (tree_id, build_metadata(tree_class, {}), weight)
        for tree_id, weight in enumerate(tree_weights)
    ]
    tree_metadata = create_small_df(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    )
    run_concurrently(
        spark,
        lambda: create_small_df(spark, model_metadata, "value string")
        .coalesce(1)
        .write.text(f"{path}/metadata"),
        lambda: tree_metadata.coalesce(1).write.parquet(f"{path}/treesMetadata"),
        lambda: nodes_df.write.parquet(f"{path}/data"),
    )
    return path


def extract_forest_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> pa.Table:
    """Return the node table for ``ForestScorer``. The model is saved first because PySpark does not expose its nodes."""
    path = new_scratch_path(spark, "forest")
    forest.save(path)
    nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    flattened_df = nodes_df.selectExpr(
        "treeID AS tree",
        "id",
        "leftChild AS left",
        "rightChild AS right",
        "split.featureIndex AS feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0d) AS threshold",
        "split.numCategories > 0 AS by_category",
        "impurityStats[0] AS weight_0",
        "impurityStats[1] AS weight_1",
    )
    return flattened_df.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])


def _node_table(trees: Trees, growth: TreeGrowthSettings) -> pa.Table:
    """Build a table of nodes, sorted by tree and in breadth-first order within each tree."""
    counts = np.vstack([trees.roots, *(level.children for level in trees.levels)])
    weights = counts * growth.class_weights
    level_offsets = np.cumsum(
        [0, growth.n_trees, *(len(level.children) for level in trees.levels)]
    )
    left_child, feature = np.full((2, len(counts)), -1)
    threshold, gain = np.full((2, len(counts)), -1.0)
    for depth, level in enumerate(trees.levels):
        parent = level_offsets[depth] + level.node
        left_child[parent], feature[parent] = (
            np.arange(level_offsets[depth + 1], level_offsets[depth + 2], 2),
            level.feature,
        )
        threshold[parent], gain[parent] = level.threshold, level.gain

    roots = np.arange(growth.n_trees)
    tree_ids = np.hstack(
        list(
            accumulate(
                trees.levels,
                lambda parent_tree_ids, level: parent_tree_ids[level.node].repeat(2),
                initial=roots,
            )
        )
    )
    order = tree_ids.argsort(kind="stable")
    node_ids = np.full(len(counts), -1)
    node_ids[order] = np.arange(len(order)) - tree_ids[order].searchsorted(
        tree_ids[order]
    )
    columns = {
        "tree": tree_ids,
        "id": node_ids,
        "child": np.where(left_child < 0, -1, node_ids[left_child]),
        "feature": feature,
        "threshold": threshold,
        "gain": gain,
        "impurity": gini_impurity(weights),
        "weight_0": weights[:, 0],
        "weight_1": weights[:, 1],
        "n_rows": counts.sum(axis=1),
    }
    return pa.table(columns).take(order)
