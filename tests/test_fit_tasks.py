"""Tests for core allocation across concurrent model fits."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col

from shelfcast.models.binned import BinnedDataset
from shelfcast.models.direct import DirectForecaster
from shelfcast.models.store import ModelStore
from shelfcast.operators.history import SalesHistory
from tests.datasets import day, frame, ramp


@pytest.mark.parametrize(
    ("millions", "n_fits", "expected"), [(8, 1, 6), (8, 3, 3), (48, 3, 12)]
)
def test_concurrent_fits_share_cores_with_bounded_partition_size(
    spark, millions, n_fits, expected
):
    df = spark.range(120, numPartitions=12).withColumn("label", col("id"))
    with (
        patch.object(SparkContext, "defaultParallelism", 6),
        BinnedDataset.of(
            df, ["id"], millions * 10**6, [np.array([50.5])], n_fits=n_fits
        ) as binned,
    ):
        assert (binned._present().getNumPartitions(), binned.count()) == (expected, 120)


def test_each_horizon_receives_concurrent_fit_count(spark, tmp_path):
    examples_df = SalesHistory.from_lines(frame(spark, ramp())).examples()
    with patch.object(
        DirectForecaster,
        "load_or_train",
        lambda self, training, origin: training.n_side_by_side,
    ):
        assert DirectForecaster(ModelStore(spark, tmp_path)).train(
            examples_df, day(-2)
        ) == [3, 3, 3]
