"""Array representation of boosted trees, with conversion to and from MLlib's saved model format."""

import json
import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession
from pyspark.sql.functions import regexp_replace

from keepline.operators.frames import collect_bounded, create_literal_df
from keepline.sources.files import join_path, write_text
from keepline.sources.workspace import Scratch

MAX_NODES = 1_000_000

_SAVED_NODE_DDL = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
    >
"""


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays with one entry per node, root first.

    A row goes right if the feature indexed by ``slots`` exceeds the threshold. Leaves have negative child indices.
    """

    slots: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    train_weights: np.ndarray
    train_rows: np.ndarray
    gains: np.ndarray

    def paths(self, node: int = 0, path: tuple = ()) -> Iterator[tuple[float, tuple]]:
        """Yield each leaf's value and decision path of (feature index, threshold, is right, weight fraction) steps."""
        if self.children[node, 0] < 0:
            yield self.values[node], path
            return
        for is_right, child in enumerate(self.children[node]):
            fraction = self.train_weights[child] / self.train_weights[node]
            yield from self.paths(
                child,
                (
                    *path,
                    (self.slots[node], self.thresholds[node], bool(is_right), fraction),
                ),
            )


_tree_cache: WeakKeyDictionary[GBTClassificationModel, list[Tree]] = WeakKeyDictionary()


def extract_trees(spark: SparkSession, model: GBTClassificationModel) -> list[Tree]:
    """Return the trees of ``model`` by saving it temporarily and calling ``read_trees``. Cached per model."""
    if model not in _tree_cache:
        with Scratch(spark, "trees") as scratch:
            model.write().session(spark).save(model_dir := scratch.path())
            _tree_cache[model] = read_trees(spark, model, model_dir)
    return _tree_cache[model]


def read_trees(
    spark: SparkSession, model: GBTClassificationModel, model_dir: str
) -> list[Tree]:
    """Read the trees of ``model`` from ``model_dir``, scaling node values by each tree's weight."""
    saved_nodes = spark.read.parquet(join_path(model_dir, "data")).select(
        "treeID", "nodeData.*"
    )
    nodes = saved_nodes.selectExpr(
        "treeID",
        "id",
        "split.featureIndex",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
        "array(leftChild, rightChild)",
        "prediction",
        "impurityStats[0]",
        "rawCount",
        "gain",
    )
    nodes_by_tree = groupby(
        sorted(collect_bounded(nodes, MAX_NODES, "tree nodes")), lambda node: node[0]
    )
    trees = (
        Tree(*map(np.array, zip(*(node[2:] for node in rows))))
        for _, rows in nodes_by_tree
    )
    return [
        tree._replace(values=tree.values * weight)
        for tree, weight in zip(trees, model.treeWeights, strict=True)
    ]


def build_gbt_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    num_features: int,
    estimator: GBTClassifier,
) -> GBTClassificationModel:
    """Build a standard MLlib model from ``trees`` and the params of ``estimator``. Node impurity is not recorded."""

    def build_metadata(
        class_name: str, uid: str, params: dict, **extra_metadata: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": uid,
        }
        return json.dumps(
            header | {"paramMap": params, "defaultParamMap": {}} | extra_metadata
        )

    nodes, trees_metadata, saved_trees = [], [], []
    for tree_id, tree in enumerate(trees):
        weight = estimator.getStepSize() if tree_id else 1.0
        nodes += [
            (tree_id, node)
            for node in _serialize_nodes(tree._replace(values=tree.values / weight))
        ]
        saved_trees.append(tree._replace(values=tree.values / weight * weight))
        trees_metadata.append(
            (
                tree_id,
                build_metadata(
                    "regression.DecisionTreeRegressionModel", f"tree_{tree_id}", {}
                ),
                weight,
            )
        )
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    extra_metadata = {"numFeatures": num_features, "numTrees": len(trees)}
    with Scratch(spark, "trees") as scratch:
        model_dir = scratch.path()
        create_literal_df(spark, nodes, _SAVED_NODE_DDL).write.parquet(
            join_path(model_dir, "data")
        )
        create_literal_df(
            spark, trees_metadata, "_1 int, _2 string, _3 double"
        ).write.parquet(join_path(model_dir, "treesMetadata"))
        metadata = build_metadata(
            "classification.GBTClassificationModel",
            estimator.uid,
            params,
            **extra_metadata,
        )
        write_text(spark, join_path(model_dir, "metadata", "part-00000"), metadata)
        model = GBTClassificationModel.read().session(spark).load(model_dir)
    _tree_cache[model] = saved_trees
    return model


def _serialize_nodes(tree: Tree) -> Iterator[tuple]:
    nodes = zip(*(column.tolist() for column in tree))
    for node_id, (
        feature,
        threshold,
        children,
        value,
        weight,
        row_count,
        gain,
    ) in enumerate(nodes):
        split = (feature, [] if feature < 0 else [threshold], -1)
        yield node_id, value, math.nan, [
            weight,
            weight * value,
            math.nan,
        ], row_count, gain, *children, split


def load_first_trees(
    spark: SparkSession, model_dir: str, num_trees: int
) -> GBTClassificationModel:
    """Load the MLlib model saved in ``model_dir``, truncated to its first ``num_trees`` trees."""
    updated_metadata = regexp_replace(
        "value", r'"numTrees":\d+', f'"numTrees":{num_trees}'
    )
    with Scratch(spark, "first-trees") as scratch:
        truncated_dir = scratch.path()
        for subdir in ("data", "treesMetadata"):
            df = spark.read.parquet(join_path(model_dir, subdir))
            df.filter(df[0] < num_trees).coalesce(1).write.parquet(
                join_path(truncated_dir, subdir)
            )
        spark.read.text(join_path(model_dir, "metadata")).select(
            updated_metadata
        ).write.text(join_path(truncated_dir, "metadata"))
        return GBTClassificationModel.read().session(spark).load(truncated_dir)
