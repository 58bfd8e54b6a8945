"""Tests for leaf assignment in deep trees."""

from unittest.mock import patch

import numpy as np

from shelfcast.models import histograms


def test_deep_tree_scoring_avoids_one_pass_per_node():
    rng = np.random.default_rng(5)
    bins = rng.integers(0, 64, (6, 5000), np.uint8)
    sample_mask = np.ones(5000, bool)
    targets = bins.sum(axis=0) + rng.normal(size=5000)

    def compute_histograms(tree, leaves):
        return histograms.block_histograms(
            tree, leaves, bins, 64, targets, sample_mask, False
        )

    tree = histograms.grow_tree(compute_histograms, 10, 3, np.arange(6)[None], False)
    splits = tree[["feature", "cut", "left"]].tolist()

    def find_leaf(row, node=0):
        feature, threshold, left = splits[node]
        return node if left < 0 else find_leaf(row, left + (row[feature] > threshold))

    with patch.object(
        histograms, "_marks_below", wraps=histograms._marks_below
    ) as traversal_spy:
        scores = histograms.tree_scores(tree, 0.5, bins)

    leaves = list(map(find_leaf, bins.T.tolist()))
    is_leaf = tree["left"] < 0
    assert scores.tolist() == (0.5 * tree["value"][leaves]).tolist()
    assert (
        np.bincount(leaves, minlength=len(tree))[is_leaf].tolist()
        == tree["cell"][is_leaf, 0].tolist()
    )
    assert traversal_spy.call_count < len(tree) / 8
