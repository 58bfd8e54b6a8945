"""Compute per-feature contributions to the scores of a boosted ensemble.

A node's *value* is what it would add to the score if it were a leaf. Along a row's decision path, the change in value
at each split is attributed to the split feature. These contributions depend only on the leaf that the row reaches, so
they are computed once per leaf, then joined to each row's leaves and summed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, inline, lit, posexplode

from shelfcast.models.boosting import TreeModel
from shelfcast.operators.features import assemble_features
from shelfcast.storage.staging import stage

_MAX_BROADCAST_CONTRIBUTIONS = 2_000_000


def explain_scores(
    model: TreeModel, nodes_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``features``, ``base_score``, ``contributions`` and ``score`` to ``df``, which must be unique on ``keys``.

    ``nodes_df`` is the model's ``load_tree_nodes`` output. ``base_score`` is the sum of the root node values. Both
    arrays are ordered like ``model.features``, and the contributions sum to ``score - base_score``.
    """
    base_score = nodes_df.where(col("node") == 0).agg(F.sum("value")).first()[0]
    ensemble = model.ensemble.copy().setLeafCol("leaves").setPredictionCol("score")
    scored_df = ensemble.transform(assemble_features(df, model.features))

    leaves_df = scored_df.select(
        *keys,
        posexplode(vector_to_array("leaves").cast("array<int>")).alias("tree", "leaf"),
    )
    lookup_df = stage(leaf_contributions(nodes_df, len(model.features)))
    # Spark's size estimate for ``leaves_df`` ignores the per-tree explode, so set the join strategy explicitly.
    can_broadcast = (
        ensemble.totalNumNodes // 2 * len(model.features)
        <= _MAX_BROADCAST_CONTRIBUTIONS
    )
    joined_df = leaves_df.join(
        lookup_df.hint("broadcast" if can_broadcast else "merge"), ["tree", "leaf"]
    )
    totals = array(*(F.sum(col("credits")[i]) for i in range(len(model.features))))
    contributions_df = joined_df.groupBy(*keys).agg(totals.alias("contributions"))
    explanation_cols = {
        "features": vector_to_array("features"),
        "base_score": lit(base_score),
    }
    return (
        scored_df.drop("leaves")
        .withColumns(explanation_cols)
        .join(contributions_df, list(keys))
    )


def leaf_contributions(nodes_df: DataFrame, n_features: int) -> DataFrame:
    """Return feature contributions (``credits``) per ``tree`` and ``leaf``. Leaves are numbered left to right."""

    def compute_contributions(tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("node")
        values, features, left, right = (
            tree[name].to_numpy() for name in ("value", "feature", "left", "right")
        )
        contributions = np.zeros((len(tree), n_features))
        # Nodes are numbered in preorder, so a parent's contributions are computed before its children need them.
        for node in np.flatnonzero(left >= 0):
            children = [left[node], right[node]]
            contributions[children] = contributions[node]
            contributions[children, features[node]] += values[children] - values[node]
        leaves = np.flatnonzero(left < 0)
        leaf_ids = np.arange(len(leaves), dtype=np.int32)
        return pa.table(
            {
                "tree": tree["tree"].take(leaves),
                "leaf": leaf_ids,
                "credits": list(contributions[leaves]),
            }
        )

    return nodes_df.groupBy("tree").applyInArrow(
        compute_contributions, "tree int, leaf int, credits array<double>"
    )


def explode_contributions(
    df: DataFrame, feature_names: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Explode each ``explain_scores`` row into one row per ``feature``, with its ``value`` and ``contribution``."""
    array_cols = (
        lit(list(feature_names)).alias("feature"),
        col("features").alias("value"),
        "contributions",
    )
    return df.select(*keys, inline(arrays_zip(*array_cols))).withColumnRenamed(
        "contributions", "contribution"
    )
