"""Tests for training trees on pre-binned rows."""

from contextlib import nullcontext
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import GBTRegressor

from shelfcast.models import binned
from shelfcast.models.boosting import BoostedTrees, learning_curve
from shelfcast.models.histograms import block_histograms, grow_tree
from shelfcast.models.learner import TrainingSet
from shelfcast.operators.features import assemble_features
from tests.support import capture_stages


@pytest.fixture(scope="module")
def noisy(spark):
    rng = np.random.default_rng(7)
    features = {f"x{n}": rng.normal(size=1200).round(n) for n in range(7)}
    label = np.maximum(
        features["x0"] * features["x1"] + features["x5"] + rng.normal(size=1200) / 4, 0
    )
    table = pa.table(
        {**features, "label": label, "split_name": ["fit"] * 1000 + ["valid"] * 200}
    )
    return TrainingSet(
        0,
        spark.createDataFrame(table).coalesce(1),
        tuple(features),
        n_rows=1200,
        n_valid=200,
    )


def test_initial_boosting_rounds_match_mllib_gbt(noisy):
    model = BoostedTrees(max_rounds=12, watch="train").fit(noisy)
    params = {
        "maxDepth": 5,
        "minInstancesPerNode": 3,
        "subsamplingRate": 0.9,
        "featureSubsetStrategy": "0.7",
    }
    train_df, validation_df = (
        assemble_features(df, noisy.features)
        for df in (noisy.fit_rows, noisy.valid_rows)
    )
    expected = GBTRegressor(maxIter=12, stepSize=0.2, seed=1, **params).fit(train_df)

    assert (
        model.ensemble.toDebugString.splitlines()[1:]
        == expected.toDebugString.splitlines()[1:]
    )
    assert list(model.gains().values()) == pytest.approx(
        expected.featureImportances.toArray()
    )
    assert model.curve.valid_rmse == pytest.approx(
        learning_curve(expected, validation_df), rel=1e-12
    )


def test_additional_trees_reuse_binned_rows(spark, noisy):
    def count_stages(rounds):
        learner = BoostedTrees(max_rounds=rounds, patience=rounds, head_start=1)
        return len(capture_stages(spark, lambda: learner.fit(noisy)))

    assert count_stages(8) - count_stages(2) == 6


@pytest.mark.parametrize("is_mounted", [True, False])
def test_distributed_training_matches_single_task_training(noisy, is_mounted):
    learner = BoostedTrees(
        depth=3,
        min_leaf_rows=40,
        row_share=1,
        feature_share=1,
        max_rounds=4,
        head_start=4,
    )
    scratch_factory = (
        binned.mounted_scratch if is_mounted else lambda spark: nullcontext()
    )
    with patch.multiple(binned, mounted_scratch=scratch_factory, _TREES_PER_STAGING=2):
        model = replace(learner, head_start=2).fit(
            replace(noisy, rows=noisy.rows.repartition(3), n_rows=10**8)
        )

    assert model.curve.train_rmse == pytest.approx(
        learner.fit(noisy).curve.train_rmse, rel=1e-9
    )
    unbinned_rmse = learning_curve(
        model.ensemble, assemble_features(noisy.valid_rows, noisy.features)
    )
    assert model.curve.valid_rmse[: model.curve.best_round] == pytest.approx(
        unbinned_rmse, rel=1e-12
    )


@pytest.mark.parametrize("with_squares", [True, False])
def test_fused_feature_histograms_match_separate_passes(with_squares):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 32, (5, 80_000), np.uint8)
    sample_mask = rng.random(80_000) < 0.9
    targets = (
        np.sin(bins[0] / 5) * (bins[3] > 9) + bins[4] / 30 + rng.normal(size=80_000)
    )

    def compute_histograms(tree, leaves):
        full_histograms, *partial_histograms = (
            block_histograms(
                tree,
                leaves,
                bins[:, rows],
                32,
                targets[rows],
                sample_mask[rows],
                with_squares,
            )
            for rows in (slice(None), slice(40_000), slice(40_000, None))
        )
        assert np.allclose(full_histograms, sum(partial_histograms))
        return full_histograms

    tree = grow_tree(compute_histograms, 3, 3, np.arange(5)[None], with_squares)
    assert len(tree) == 15 and tree["cell"][7:, 0].sum() == sample_mask.sum()
