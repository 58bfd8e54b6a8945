"""Tests for serialization of per-task histogram sums."""

import zlib
from unittest.mock import patch

import numpy as np

from shelfcast.models import binned


def test_sums_serialize_compactly_and_losslessly_without_zlib():
    histograms = np.zeros((8, 19, 32, 3))
    histograms[:, :, :4, :2] = np.random.default_rng(8).normal(size=(8, 19, 4, 2))
    with patch.object(zlib, "compress", side_effect=AssertionError("deflated")):
        (serialized,) = binned._packed_sum(np.negative, [histograms, histograms])

    assert (
        np.array_equal(binned._deserialize(serialized), -2 * histograms)
        and len(serialized[0]) < histograms.nbytes / 5
    )
    assert not list(binned._packed_sum(np.negative, []))
