"""Feature bundling, which builds the histograms of several features in one pass over the rows.

Adjacent features, such as the lags of a series or the parts of a date, have few distinct bin combinations. Rows are
aggregated by combination, and each feature's histogram is then derived from that small table.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MIN_ROWS = 1 << 16
_ROWS_PER_COMBINATION = 64
_MAX_COMBINATIONS = 1 << 13


class FeatureBundle(NamedTuple):
    """Consecutive features from index ``first``. ``codes`` maps each row to its column of bins in ``combinations``."""

    first: int
    combinations: np.ndarray
    codes: np.ndarray


def bundle_features(bins: np.ndarray) -> list[FeatureBundle]:
    """Bundle runs of two or more features with low joint cardinality. ``bins`` has one row per feature."""
    if bins.shape[1] < _MIN_ROWS:
        return []
    max_combinations = min(bins.shape[1] // _ROWS_PER_COMBINATION, _MAX_COMBINATIONS)
    bundles = []
    start = 0
    while start < len(bins):
        bundles.append(_find_longest_bundle(bins, start, max_combinations))
        start += len(bundles[-1].combinations)
    return [bundle for bundle in bundles if len(bundle.combinations) > 1]


def _find_longest_bundle(
    bins: np.ndarray, start: int, max_combinations: int
) -> FeatureBundle:
    codes = bins[start]
    combinations = np.arange(int(bins[start].max()) + 1)[None]
    for feature_bins in bins[start + 1 :]:
        n_bins = int(feature_bins.max()) + 1
        if combinations.shape[1] * n_bins > len(feature_bins):
            break
        joint_codes = codes.astype(np.intp) * n_bins + feature_bins
        is_observed = np.bincount(joint_codes) > 0
        if np.count_nonzero(is_observed) > max_combinations:
            break
        prefix_codes, new_bins = np.divmod(np.flatnonzero(is_observed), n_bins)
        combinations = np.vstack([combinations[:, prefix_codes], new_bins])
        codes = (is_observed.cumsum() - 1).astype(np.uint16).take(joint_codes)
    return FeatureBundle(start, combinations.astype(bins.dtype, order="C"), codes)
