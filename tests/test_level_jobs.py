"""Tests for the closure serialization overhead of the Spark job run for each tree level."""

from unittest.mock import patch

import numpy as np
from pyspark import cloudpickle
from pyspark.sql.functions import col

from shelfcast.models.binned import BinnedDataset
from shelfcast.models.ensembles import TreeParams, tree_grower


def test_level_job_does_not_pickle_sampling_reading_or_packing_code(spark):
    pickled_names = set()
    reducer = cloudpickle.Pickler.reducer_override
    grow_tree = tree_grower(TreeParams(2, 1, 0.9, 1))

    def reducer_spy(pickler, value):
        pickled_names.add(getattr(value, "__name__", None))
        return reducer(pickler, value)

    df = spark.range(1001, numPartitions=3).withColumns(
        {"x": col("id") % 8, "label": col("id") % 16}
    )
    with BinnedDataset.of(df, ["x"], 10**7, [np.arange(7) + 0.5]) as dataset:
        with patch.object(cloudpickle.Pickler, "reducer_override", reducer_spy):
            for seed in range(2):
                dataset.add(grow_tree(dataset, seed), 0.5)
        first_error, second_error = dataset.squared_errors()

    assert second_error < first_error and dataset._n_tasks == 3
    assert pickled_names and pickled_names.isdisjoint(
        ["seeded_sample", "_read", "_packed_sum", "numpy", "pyarrow"]
    )
