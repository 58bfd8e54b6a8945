"""Grow individual trees and combine them into an MLlib ensemble model.

This module uses MLlib's JVM objects directly: an ensemble can only be constructed in the JVM, and the Python wrappers
would copy every parameter back and forth for each of thousands of trees.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from shelfcast.models.binned import BinnedDataset, PrePickledFunction, seeded_sample
from shelfcast.models.draws import later_feature_subsets
from shelfcast.models.histograms import variance
from shelfcast.session import create_summary_df
from shelfcast.storage.files import Folder, generate_unique_name
from shelfcast.storage.staging import new_staging_path, staging_scope

_NODES_PER_IMPORT = 250_000


class WeightedTree(NamedTuple):
    """A regression tree (an MLlib JVM object or a node array with bin-based splits) and its prediction weight."""

    tree: Any
    weight: float


class TreeParams(NamedTuple):
    """The ``BoostedTrees`` hyperparameters that apply to a single tree."""

    depth: int
    min_leaf_rows: int
    row_share: float
    feature_share: float


def build_ensemble(
    spark: SparkSession, trees: Sequence[WeightedTree]
) -> GBTRegressionModel:
    """Build a ``GBTRegressionModel`` from weighted MLlib trees."""
    jvm = spark._jvm
    gateway = spark.sparkContext._gateway
    java_trees = gateway.new_array(
        getattr(jvm, "org.apache.spark.ml.regression.DecisionTreeRegressionModel"),
        len(trees),
    )
    java_weights = gateway.new_array(jvm.double, len(trees))
    for i, (tree, weight) in enumerate(trees):
        java_trees[i], java_weights[i] = tree, float(weight)
    java_model = getattr(jvm, "org.apache.spark.ml.regression.GBTRegressionModel")(
        generate_unique_name("trees"), java_trees, java_weights
    )
    return GBTRegressionModel(java_model)


def extract_trees(ensemble: GBTRegressionModel) -> list[WeightedTree]:
    """Return the ensemble's trees with their weights."""
    return list(map(WeightedTree, ensemble._java_obj.trees(), ensemble.treeWeights))


def tree_grower(shape: TreeParams) -> Callable[[BinnedDataset, int], np.ndarray]:
    """Return a function that fits one tree with hyperparameters ``shape`` to a dataset's residuals, given a seed."""
    sampler = PrePickledFunction(seeded_sample)

    def fit_tree(dataset: BinnedDataset, seed: int) -> np.ndarray:
        subsets = later_feature_subsets(
            len(dataset.thresholds), shape.feature_share, shape.depth, seed
        )
        dataset.draw_ahead(seed, shape.row_share)
        return dataset.grow(
            partial(sampler, seed, shape.row_share),
            subsets,
            shape.depth,
            shape.min_leaf_rows,
        )

    return fit_tree


def to_mllib_trees(
    spark: SparkSession, trees: Sequence[WeightedTree], thresholds: Sequence[np.ndarray]
) -> list[WeightedTree]:
    """Convert trees that split on bin indices to MLlib trees that split on feature values.

    The trees are written as a saved model and loaded back, since building them directly takes several JVM calls per node.
    """

    def build_metadata(class_name: str, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": generate_unique_name("trees"),
            "timestamp": 0,
        }
        parameters = {
            "paramMap": {"impurity": "variance"},
            "defaultParamMap": {},
            "numFeatures": len(thresholds),
        }
        return json.dumps(
            {**header, "sparkVersion": spark.version, **parameters, **extra}
        )

    threshold_matrix = np.zeros((len(thresholds), max(map(len, thresholds)) + 1))
    for row, feature_thresholds in zip(threshold_matrix, thresholds):
        row[: len(feature_thresholds)] = feature_thresholds

    mllib_trees = []
    max_nodes = max((len(member.tree) for member in trees), default=1)
    for batch in batched(trees, _NODES_PER_IMPORT // max_nodes + 1):
        with staging_scope(spark):
            folder = Folder(spark, new_staging_path(spark))
            nodes = pa.concat_tables(
                _build_node_table(i, member.tree, threshold_matrix)
                for i, member in enumerate(batch)
            )
            spark.createDataFrame(nodes.combine_chunks()).write.parquet(
                folder.child("data")
            )
            metadata_rows = (
                (i, build_metadata("DecisionTreeRegressionModel"), float(member.weight))
                for i, member in enumerate(batch)
            )
            create_summary_df(
                spark, metadata_rows, "_1 int, _2 string, _3 double"
            ).write.parquet(folder.child("treesMetadata"))
            folder.write_text(
                "metadata/part-00000",
                build_metadata("GBTRegressionModel", numTrees=len(batch)),
            )
            mllib_trees += extract_trees(
                GBTRegressionModel.read().session(spark).load(folder.path)
            )
    return mllib_trees


def _build_node_table(
    tree_id: int, tree: np.ndarray, threshold_matrix: np.ndarray
) -> pa.Table:
    """Convert a tree to MLlib's storage schema. Impurities are 0 without sums of squares; scores are unaffected."""

    def to_struct_array(**fields: Any) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [pa.array(field) for field in fields.values()], list(fields)
        )

    def to_list_array(*columns: np.ndarray) -> pa.ListArray:
        offsets = np.arange(len(tree) + 1, dtype=np.int32) * len(columns)
        return pa.ListArray.from_arrays(offsets, np.column_stack(columns).ravel())

    feature, split_bin, left, stats, value, gain = (
        tree[name].copy() for name in tree.dtype.names
    )
    nodes = to_struct_array(
        id=np.arange(len(tree), dtype=np.int32),
        prediction=value,
        impurity=np.maximum(variance(stats), 0),
        impurityStats=to_list_array(*stats.T),
        rawCount=stats[:, 0].astype(np.int64),
        gain=gain,
        leftChild=left,
        rightChild=left + (left >= 0),
        split=to_struct_array(
            featureIndex=feature,
            leftCategoriesOrThreshold=to_list_array(
                threshold_matrix[feature, split_bin]
            ),
            numCategories=np.full(len(tree), -1, np.int32),
        ),
    )
    return pa.table(
        {"treeID": np.full(len(tree), tree_id, np.int32), "nodeData": nodes}
    )
