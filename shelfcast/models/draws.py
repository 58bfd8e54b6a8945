"""Seeded sampling for tree training: bin thresholds, row samples and feature subsets.

The initial trees use MLlib's sampling, so they match the trees that ``GBTRegressor`` grows from the same seed.
"""

from __future__ import annotations

import json
import math
import threading
from collections.abc import Sequence
from functools import cache
from typing import Any

import numpy as np
from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import rand

from shelfcast.operators.features import assemble_features

# A tree with more nodes to split than this cycles through its feature subsets.
_MAX_SUBSETS = 1023
# MLlib samples about this many rows to find thresholds, or the bin count squared if that is larger.
_THRESHOLD_SAMPLE_ROWS = 10_000
# Concurrent fits request the same subsets at the same time; the lock avoids computing them more than once.
_SUBSET_SAMPLING_LOCK = threading.Lock()


def find_thresholds(
    df: DataFrame, features: Sequence[str], max_bins: int, seed: int
) -> list[np.ndarray]:
    """Return the thresholds that discretize each feature of a labelled DataFrame into at most ``max_bins`` bins.

    MLlib assembles a vector for every row before sampling. This samples the same rows first to avoid that cost.
    """
    n_rows = df.count()
    sample_size = min(max(max_bins**2, _THRESHOLD_SAMPLE_ROWS), n_rows)
    if (fraction := sample_size / n_rows) < 1:
        df = _sample_threshold_rows(df, fraction, seed)
    context = df.sparkSession.sparkContext
    features_df = assemble_features(df, features)
    estimator = GBTRegressor()
    no_classes = context._jvm.scala.Option.empty()
    instances = _get_mllib_object(context, "ml.util.DatasetUtils").extractInstances(
        estimator._java_obj, features_df._jdf, no_classes
    )
    strategy = _get_mllib_object(
        context, "mllib.tree.configuration.Strategy"
    ).defaultStrategy("Regression")
    strategy.setMaxBins(max_bins)
    strategy.assertValid()
    metadata = _build_tree_metadata(
        context, instances, sample_size, fraction * n_rows, strategy
    )
    splits_by_feature = _get_mllib_object(
        context, "ml.tree.impl.RandomForest"
    ).findSplits(instances, metadata, seed)
    return [
        np.array([splits[i].threshold() for i in range(len(splits))], float)
        for splits in splits_by_feature
    ]


def initial_row_masks(n_trees: int, subsampling_rate: float, seed: int) -> list[Column]:
    """Return a boolean row-sampling mask for each initial tree."""
    return [
        rand(seed + tree_index + 1) < subsampling_rate for tree_index in range(n_trees)
    ]


def initial_feature_subsets(
    context: SparkContext, n_features: int, fraction: float, depth: int, seed: int
) -> np.ndarray:
    """Return the candidate features for one of the initial trees, with one row per node."""
    if (size := math.ceil(fraction * n_features)) == n_features:
        return np.arange(n_features)[None]
    with _SUBSET_SAMPLING_LOCK:
        return _sample_feature_subsets(
            context, n_features, size, _count_subsets(depth), seed
        )


def later_feature_subsets(
    n_features: int, fraction: float, depth: int, seed: int
) -> np.ndarray:
    """Like ``initial_feature_subsets``, but sample with NumPy to avoid a JVM call per node."""
    permutations = (
        np.random.default_rng(seed % 2**64)
        .random((_count_subsets(depth), n_features))
        .argsort(axis=1)
    )
    return np.sort(permutations[:, : math.ceil(fraction * n_features)])


def _sample_threshold_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows that MLlib uses to find thresholds. The sample depends on row positions, not values."""
    spark = df.sparkSession
    sample_seed = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(
        seed
    ).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _build_tree_metadata(
    context: SparkContext, instances: Any, n_rows: int, weight: float, strategy: Any
) -> Any:
    """Build ``DecisionTreeMetadata`` from ``n_rows``, since MLlib would assemble every vector just to count them."""
    n_features = instances.first().features().size()
    n_bins = min(strategy.maxBins(), n_rows)
    bins_per_feature = context._gateway.new_array(context._jvm.int, n_features)
    context._jvm.java.util.Arrays.fill(bins_per_feature, n_bins)
    feature_arity = strategy.categoricalFeaturesInfo()
    return getattr(context._jvm, "org.apache.spark.ml.tree.impl.DecisionTreeMetadata")(
        *(
            n_features,
            n_rows,
            weight,
            strategy.numClasses(),
            n_bins,
            feature_arity,
            feature_arity.keySet(),
        ),
        *(
            bins_per_feature,
            strategy.impurity(),
            strategy.quantileCalculationStrategy(),
            strategy.maxDepth(),
        ),
        *(
            strategy.minInstancesPerNode(),
            strategy.minWeightFractionPerNode(),
            strategy.minInfoGain(),
            1,
            n_features,
        ),
    )


@cache
def _sample_feature_subsets(
    context: SparkContext, n_features: int, size: int, n_subsets: int, seed: int
) -> np.ndarray:
    jvm = context._jvm
    reservoir_sample = _get_mllib_object(
        context, "util.random.SamplingUtils"
    ).reservoirSampleAndCount
    iter_features = getattr(jvm, "scala.collection.immutable.Range$Exclusive")(
        0, n_features, 1
    ).iterator
    rng = jvm.java.util.Random(seed)
    int_tag = jvm.scala.reflect.ClassTag.Int()
    to_string = jvm.java.util.Arrays.toString
    samples = (
        reservoir_sample(iter_features(), size, rng.nextLong(), int_tag)
        for _ in range(n_subsets)
    )
    return np.array([json.loads(to_string(sample._1())) for sample in samples])


def _count_subsets(depth: int) -> int:
    return min(max(2**depth - 1, 1), _MAX_SUBSETS)


def _get_mllib_object(context: SparkContext, name: str):
    return getattr(getattr(context._jvm, f"org.apache.spark.{name}$"), "MODULE$")
