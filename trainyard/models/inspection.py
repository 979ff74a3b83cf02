"""Inspect the tree structure and decision boundaries of fitted classifiers."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit, when

from trainyard.execution import create_local_df
from trainyard.models.classifiers import with_predicted_class

_ROOT_NODE_NAME = "T"


def extract_tree_splits(
    tree: DecisionTreeClassificationModel,
) -> dict[str, tuple[int, float]]:
    """Map each internal node's name to its feature index and threshold.

    A child is named by appending 'L' or 'R' to its parent's name.
    """
    splits, stack = {}, [_ROOT_NODE_NAME]
    nodes_in_preorder = re.findall(
        r"If \(feature (\d+) <= (\S+)\)|Predict:", tree.toDebugString
    )
    for feature, threshold in nodes_in_preorder:
        node = stack.pop()
        if feature:
            splits[node] = int(feature), float(threshold)
            stack += [node + "R", node + "L"]
    return splits


def describe_tree_nodes(
    tree: DecisionTreeClassificationModel,
    examples: DataFrame,
    feature_names: Sequence[str],
) -> DataFrame:
    """Return one row per node of a binary classification tree, with its split and sample counts."""
    splits = extract_tree_splits(tree)

    def route_to_leaf(node: str) -> Column:
        if node not in splits:
            return lit(node)
        feature, threshold = splits[node]
        goes_left = col("features")[feature] <= threshold
        return when(goes_left, route_to_leaf(node + "L")).otherwise(
            route_to_leaf(node + "R")
        )

    splits_df = create_local_df(
        examples.sparkSession,
        (
            (node, feature_names[index], threshold)
            for node, (index, threshold) in splits.items()
        ),
        "node string, feature string, threshold double",
    )
    ancestors_expr = "transform(sequence(1, length(leaf)), size -> left(leaf, size))"
    return (
        examples.groupBy(route_to_leaf(_ROOT_NODE_NAME).alias("leaf"), "label")
        .count()
        .withColumn("node", explode(expr(ancestors_expr)))
        .groupBy("node")
        .agg(
            expr("sum(count) AS n"), expr("sum(if(label = 1, count, 0)) AS n_positive")
        )
        .join(splits_df, "node", "left")
        .selectExpr(
            "node",
            "length(node) - 1 AS depth",
            "feature",
            "threshold",
            "n",
            "n_positive",
            "int(2 * n_positive > n) AS prediction",
        )
    )


def predict_decision_grid(
    spark: SparkSession,
    classifier: Transformer,
    ranges: Sequence[tuple[float, float]],
    grid_size: int = 200,
) -> DataFrame:
    """Return the ``prediction`` at each grid point ``(i, j)`` over the ranges of two features."""
    coordinates = (
        low + col(index) / (grid_size - 1) * (high - low)
        for index, (low, high) in zip("ij", ranges)
    )
    grid_df = spark.range(grid_size * grid_size).selectExpr(
        f"int(id div {grid_size}) AS i", f"int(id % {grid_size}) AS j"
    )
    return with_predicted_class(
        grid_df.withColumn("features", array(*coordinates)), classifier
    )
