"""Tests for tree model training and reporting jobs."""

from dataclasses import replace

import numpy as np
import pytest
from shelfcast.models.boosting import BoostedTrees, load_tree_nodes
from shelfcast.models.explaining import explain_scores
from shelfcast.models.learner import TrainingSet
from shelfcast.session import create_summary_df
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("trained")


def test_feature_contributions_match_hand_computed_values(spark, tmp_path):
    # The label is 8a + 2ab, so b only contributes when a = 1. Each of the two trees halves the residual.
    rows = [
        (n, n % 2, n // 2, 7, 8.0 * (n % 2) + 2 * (n == 3), "fit") for n in range(4)
    ]
    train_df = create_summary_df(
        spark, rows, "id int, a int, b int, unused int, label double, split_name string"
    )
    learner = BoostedTrees(
        depth=2,
        rate=0.5,
        max_rounds=2,
        min_leaf_rows=1,
        row_share=1,
        feature_share=1,
        head_start=0,
    )
    model = learner.fit(TrainingSet(0, train_df, ("a", "unused", "b"), n_rows=4))
    model.save(str(tmp_path))

    contributions_df = explain_scores(
        model, load_tree_nodes(spark, tmp_path), train_df, ["id"]
    )
    assert collect_sorted_rows(
        contributions_df, "id", "base_score", "contributions"
    ) == [
        (n, pytest.approx(4.5), pytest.approx([0.75 * a, 0, 0.75 * b]))
        for n, (a, b) in enumerate([(-4.5, 0), (4.5, -1), (-4.5, 0), (4.5, 1)])
    ]
