"""Tests for the feature vectors passed to MLlib regressors."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, greatest, lit, sin, when

from shelfcast.models.alternatives import Regressor
from shelfcast.models.learner import TrainingSet
from shelfcast.operators.features import assemble_features


@pytest.fixture
def training(spark):
    features = {
        "wave": greatest(sin("id"), lit(0.0)),
        "kind": col("id") % 4.0,
        "flag": col("id") % 7 == 0,
    }
    df = spark.range(900, numPartitions=1).withColumns(
        features | {"split_name": lit("fit")}
    )
    label = col("wave") + col("kind") % 2 + col("flag").cast("int")
    return TrainingSet(0, df.withColumn("label", label), tuple(features), n_rows=900)


def make_random_forest():
    return RandomForestRegressor(numTrees=3, maxDepth=3, seed=1)


def trees(model):
    return model.toDebugString.splitlines()[1:]


def test_numeric_features_produce_same_forest_without_vector_assembler(training):
    with patch.object(
        VectorAssembler, "transform", side_effect=AssertionError("assembled")
    ):
        (model,) = Regressor(make_random_forest()).fit(training).fitted.stages
    assert trees(model) == trees(
        make_random_forest().fit(assemble_features(training.rows, training.features))
    )


def test_categorical_feature_metadata_is_preserved(training):
    df = training.rows.withMetadata(
        "kind", {"ml_attr": {"type": "nominal", "num_vals": 4}}
    )
    (model,) = (
        Regressor(make_random_forest()).fit(replace(training, rows=df)).fitted.stages
    )
    assert trees(model) == trees(
        make_random_forest().fit(assemble_features(df, training.features))
    )


def test_fit_raises_on_null_feature(training):
    df = training.rows.withColumn("wave", when(col("id") != 77, col("wave")))
    with pytest.raises(Exception, match="must not be null"):
        Regressor(make_random_forest()).fit(replace(training, rows=df))
