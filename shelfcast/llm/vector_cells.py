"""Product quantization that buckets similar vectors into shared cells, with few false candidates.

Each half of a vector has its own k-means centroids, and a cell is a pair of centroids, one per half. A few thousand
centroids therefore give millions of cells, which adapt to the data even when all vectors share a mean direction. Each
vector is assigned to enough of its nearest cells for calibration pairs exactly at the similarity threshold to collide.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_CELLS_PER_TILE = 32
_K_MEANS_ITERATIONS = 5
_CALIBRATION_PAIRS = 8192
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class CellQuantizer:
    """Assigns each vector to its ``copies`` nearest cells. ``centres`` holds the centroids of both vector halves."""

    centres: tuple[np.ndarray, np.ndarray]
    copies: int = 1

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_vectors: float,
        min_cosine: float,
        recall: float,
        tile_rows: int,
    ) -> CellQuantizer:
        """Fit a quantizer for ``n_vectors`` unit vectors on a sample, reaching ``recall`` on the calibration pairs."""
        n_centres = math.ceil(math.sqrt(_CELLS_PER_TILE * n_vectors / tile_rows))
        # Calibrate on held-out vectors: training vectors lie close to their centroids and would inflate the recall.
        train = sample[: (len(sample) + 1) // 2]
        holdout = sample[len(sample) // 2 :]
        quantizer = cls(
            tuple(
                _fit_k_means(half, n_centres)
                for half in np.array_split(train, 2, axis=1)
            )
        )
        pairs = _make_calibration_pairs(holdout, min_cosine)
        n_cells = math.prod(map(len, quantizer.centres))
        while quantizer.copies < n_cells:
            cell_ids = np.sort(
                np.hstack([quantizer.nearest(vectors) for vectors in pairs]), axis=1
            )
            if (cell_ids[:, 1:] == cell_ids[:, :-1]).any(axis=1).mean() >= recall:
                break
            quantizer = replace(
                quantizer, copies=min(math.ceil(1.2 * quantizer.copies), n_cells)
            )
        return quantizer

    def nearest(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the IDs of each unit vector's nearest cells, in ascending order."""
        return np.concatenate([self._nearest(batch) for batch in _chunks(unit_vectors)])

    def _nearest(self, unit_vectors: np.ndarray) -> np.ndarray:
        scores = list(
            map(_centroid_scores, np.array_split(unit_vectors, 2, axis=1), self.centres)
        )
        first, second = (
            _top_k_indices(half_scores, self.copies) for half_scores in scores
        )
        # Prune candidates: i * j cells are at least as near as the one pairing the i-th and j-th nearest centroids.
        i, j = np.nonzero(
            np.outer(*(np.arange(top_k.shape[1]) + 1 for top_k in (first, second)))
            <= self.copies
        )
        cell_scores = np.take_along_axis(
            scores[0], first[:, i], 1
        ) + np.take_along_axis(scores[1], second[:, j], 1)
        cell_ids = first[:, i] * len(self.centres[1]) + second[:, j]
        return np.sort(
            np.take_along_axis(cell_ids, _top_k_indices(cell_scores, self.copies), 1),
            axis=1,
        )


def _fit_k_means(points: np.ndarray, n_centres: int) -> np.ndarray:
    centres = points[:n_centres].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _centroid_scores(batch, centres).argmax(axis=1)
                for batch in _chunks(points)
            ]
        )
        sums = np.zeros_like(centres)
        counts = np.bincount(assignments, minlength=len(centres))
        np.add.at(sums, assignments, points)
        centres = sums[counts > 0] / counts[counts > 0, None].astype(points.dtype)
    return centres


def _make_calibration_pairs(
    sample: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated to similarity ``cosine``, in directions in which the sample varies."""
    rng = np.random.default_rng(0)
    anchor_idx, to_idx, from_idx = rng.integers(
        len(sample), size=(3, _CALIBRATION_PAIRS)
    )
    anchors = sample[anchor_idx]
    directions = sample[to_idx] - sample[from_idx]
    directions += 1e-4 * rng.standard_normal(anchors.shape, np.float32)
    directions -= anchors * (directions * anchors).sum(axis=1, keepdims=True)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True).clip(1e-30)
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * directions


def _centroid_scores(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return -0.5 times the squared distance to each centroid, up to a constant per point."""
    return points @ centres.T - (centres**2).sum(axis=1) / 2


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` highest scores, highest first."""
    indices = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
    return np.take_along_axis(
        indices, np.argsort(-np.take_along_axis(scores, indices, 1), axis=1), 1
    )


def _chunks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_ROWS_PER_BATCH, len(rows), _ROWS_PER_BATCH))
