"""Tests for feature binning."""

import pickle
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.models import binned


@pytest.mark.parametrize(
    ("n_thresholds", "n_searches"), [(0, 0), (31, 0), (127, 0), (300, 1)]
)
def test_binning_skips_binary_search_for_few_thresholds(n_thresholds, n_searches):
    rng = np.random.default_rng(6)
    thresholds = np.sort(rng.normal(size=n_thresholds))
    values = np.concatenate(
        [rng.normal(size=999), thresholds, np.nextafter(thresholds, 9), [-1e300, 1e300]]
    )
    batch = pa.record_batch({"label": values, "x": values})
    with patch.object(binned, "TaskContext") as mock_task_context, patch.object(
        np, "searchsorted", wraps=np.searchsorted
    ) as search_spy:
        mock_task_context.get().partitionId.return_value = 0
        (chunk,) = binned._to_binned_chunks([thresholds], 0, [batch])

    assert pickle.loads(chunk["piece"][0].as_py())["bins"].tolist() == [
        thresholds.searchsorted(values).tolist()
    ]
    assert search_spy.call_count == n_searches
