"""Maximal-scoring segments of a sequence and their statistical significance."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """The slice ``start:end`` of a sequence and its total score."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments, left to right, in linear time (Ruzzo and Tompa, 1999).

    Equivalent to taking the highest-scoring segment and recursing on both sides until no positive score remains.
    """
    prefix_sums = np.concatenate(([0.0], np.cumsum(scores)))
    positive_idx = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    for idx, sum_before, sum_after in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
        strict=True,
    ):
        start, prev_idx = idx, len(candidates) - 1
        while prev_idx >= 0:
            prev = candidates[prev_idx]
            if prev.total_before < sum_before:
                if prev.total_after >= sum_after:
                    break
                start, sum_before = prev.start, prev.total_before
                del candidates[prev_idx:]
            prev_idx = prev.lower
        candidates.append(_Candidate(start, idx + 1, sum_before, sum_after, prev_idx))
    return [Segment(c.start, c.end, c.total_after - c.total_before) for c in candidates]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """The null distribution of segment scores in background text (Karlin and Altschul, 1990).

    A text of n tokens contains on average ``rate * n * exp(-decay * s)`` segments that score above s, so its maximum
    score follows a Gumbel distribution.
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, n_tokens: int, floor: float
    ) -> ExtremeValueDistribution:
        """Fit the distribution to segment scores of at least ``floor`` from ``n_tokens`` tokens of background text.

        A pseudo-observation at ``floor + 1`` keeps the fit defined when there are no such scores. It gives a decay
        of 1, the theoretical value for exact log-odds.
        """
        excess = np.append(scores[scores >= floor] - floor, 1.0)
        decay = 1 / excess.mean()
        return cls(
            float(len(excess) / max(n_tokens, 1) * np.exp(decay * floor)), float(decay)
        )

    def log_p_values(self, scores: np.ndarray, n_tokens: int) -> np.ndarray:
        """Return the log probability that a background text of ``n_tokens`` has a segment reaching each score."""
        log_expected = np.log(self.rate * max(n_tokens, 1)) - self.decay * scores
        clipped = np.clip(log_expected, -30, 30)
        return np.log(-np.expm1(-np.exp(clipped))) + np.minimum(
            log_expected - clipped, 0
        )
