"""Tests for histogram aggregation at the tree root, which covers most rows, and at deeper levels, which need few."""

import numpy as np
import pytest

from shelfcast.models.histograms import NODE_DTYPE, block_histograms


class TakeForbiddenStub(np.ndarray):
    def take(self, *args, **kwargs):
        raise AssertionError("rows were picked one by one")


@pytest.mark.parametrize(
    ("share", "kind"), [(0.9, TakeForbiddenStub), (0.2, np.ndarray)]
)
def test_root_histograms_are_exact_and_avoid_take_for_dense_samples(share, kind):
    rng = np.random.default_rng(4)
    bins = rng.integers(0, 32, (3, 70_001), np.uint8)
    targets = rng.normal(size=70_001)
    sample_mask = rng.random(70_001) < share
    (histograms,) = block_histograms(
        np.full(1, -1, NODE_DTYPE),
        np.arange(1),
        bins.view(kind),
        32,
        targets,
        sample_mask,
        True,
        [],
    )

    for feature_bins, actual in zip(bins, histograms):
        expected = [
            np.bincount(feature_bins[sample_mask], targets[sample_mask] ** power)
            for power in range(3)
        ]
        assert np.array_equal(actual.T, expected)


def test_non_root_nodes_compute_targets_only_for_aggregated_rows():
    rng = np.random.default_rng(4)
    bins = rng.integers(0, 32, (3, 70_001), np.uint8)
    targets = rng.normal(size=70_001)
    row_counts = []
    sample_mask = rng.random(70_001) < 0.9
    stump = np.full(3, -1, NODE_DTYPE)
    stump["feature"][0], stump["cut"][0], stump["left"][0] = 2, 3, 1

    def get_targets(select_rows):
        return row_counts.append(len(select_rows(targets))) or select_rows(targets)

    actual, expected = (
        block_histograms(stump, [1], bins, 32, source, sample_mask, False)
        for source in (get_targets, targets)
    )
    assert (
        np.array_equal(actual, expected)
        and sum(row_counts) == ((bins[2] <= 3) & sample_mask).sum()
    )
