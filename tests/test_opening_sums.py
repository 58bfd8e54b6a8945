"""Tests for histogram subtraction, which reduces the rows aggregated in the initial boosting rounds."""

from unittest.mock import patch

import numpy as np
import pytest

from shelfcast.models import histograms

N_ROWS = 400_000


def grow(bins, targets):
    """Grow a tree that tracks sums of squares, and return it with the number of rows aggregated."""
    row_counts = []
    feature_subsets = (
        np.random.default_rng(2).random((31, len(bins))).argsort(axis=1)[:, :5]
    )

    def compute_histograms(tree, leaves):
        leaf_histograms = histograms.block_histograms(
            tree, leaves, bins, 32, targets, np.ones(N_ROWS, bool), True
        )
        row_counts.append(leaf_histograms[:, 0, :, 0].sum())
        return leaf_histograms

    return histograms.grow_tree(compute_histograms, 5, 3, feature_subsets, True), sum(
        row_counts
    )


def test_histogram_subtraction_skips_aggregating_larger_child_of_large_node():
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 32, (7, N_ROWS), np.uint8)
    tree, n_aggregated = grow(
        bins, np.exp(bins / 8.0).sum(axis=0) + rng.normal(size=N_ROWS)
    )

    assert len(tree) == 63 and n_aggregated < 3 * N_ROWS


@pytest.mark.parametrize("constant", [0.0, 2.0])
def test_zero_variance_nodes_match_with_and_without_histogram_subtraction(constant):
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 32, (7, N_ROWS), np.uint8)
    noisy_targets = 9 + bins[3] / 30 + rng.normal(size=N_ROWS)
    targets = np.where(
        (bins[0] > 25) | (bins[1] > 27) | (bins[2] > 29), noisy_targets, constant
    )
    tree, _ = grow(bins, targets)
    with patch.object(histograms, "_FEWEST_ROWS_TO_SUBTRACT", N_ROWS + 1):
        expected, _ = grow(bins, targets)

    assert (
        tree[["feature", "cut", "left"]].tolist()
        == expected[["feature", "cut", "left"]].tolist()
    )
    assert np.allclose(tree["cell"], expected["cell"]) and constant in tree["value"]
