"""Tests for feature binning thresholds."""

from unittest.mock import patch

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import col, greatest, lit, sin, when

from shelfcast.models.boosting import BoostedTrees
from shelfcast.models.draws import find_thresholds
from shelfcast.models.learner import TrainingSet
from shelfcast.operators.features import assemble_features
from tests.support import capture_stages


def test_thresholds_match_mllib_without_metadata_count_stage(spark):
    df = (
        spark.range(30_000, numPartitions=2)
        .withColumn("x", sin("id"))
        .withColumn("label", col("x"))
    )
    thresholds = []
    stages = capture_stages(
        spark, lambda: thresholds.extend(find_thresholds(df, ["x"], 8, seed=1))
    )
    tree = DecisionTreeRegressor(maxDepth=8, maxBins=8, seed=1).fit(
        assemble_features(df, ["x"])
    )
    mllib_thresholds = [
        float(line.split("<= ")[1].rstrip(")"))
        for line in tree.toDebugString.splitlines()
        if "<=" in line
    ]

    assert np.array_equal(thresholds, [sorted(mllib_thresholds)])
    assert not any("DecisionTreeMetadata" in stage.name for stage in stages)


@pytest.mark.parametrize("seed", [1, -7])
def test_assembles_vectors_only_for_sampled_rows(spark, seed):
    clipped_sine = greatest(sin("id"), lit(0.0))
    df = spark.range(90_001, numPartitions=3).withColumns(
        {"x": clipped_sine, "label": clipped_sine}
    )
    with patch(
        "shelfcast.models.draws.assemble_features", wraps=assemble_features
    ) as assemble_spy:
        thresholds = find_thresholds(df, ["x"], 8, seed)
    tree = DecisionTreeRegressor(maxDepth=8, maxBins=8, seed=seed).fit(
        assemble_features(df, ["x"])
    )
    mllib_thresholds = [
        float(line.split("<= ")[1].rstrip(")"))
        for line in tree.toDebugString.splitlines()
        if "<=" in line
    ]

    assert np.array_equal(thresholds, [sorted(mllib_thresholds)])
    assert assemble_spy.call_args.args[0].count() < 11_000


def test_fit_fails_on_single_null_in_large_dataset(spark):
    columns = {
        "x": when(col("id") != 77, col("id")),
        "label": sin("id"),
        "split_name": lit("fit"),
    }
    df = spark.range(200_000, numPartitions=2).withColumns(columns)
    with pytest.raises(Py4JJavaError, match="must be finite"):
        BoostedTrees(max_rounds=1).fit(TrainingSet(0, df, ("x",), n_rows=200_000))
