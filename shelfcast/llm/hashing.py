"""Vectorised rolling hashes, minimizers and MinHash LSH banding."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.batches import sizes_to_offsets, expand_ranges

# The odd 64-bit constants of the SplitMix64 generator: its increment and its two multipliers.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_32_MASK = np.uint64(2**32 - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values, so that every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ values >> 27) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ values >> 31


def range_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a polynomial hash of each range of ``hashes``, using prefix sums for O(1) cost per range."""
    powers = np.cumprod(np.full(len(hashes) + 1, GOLDEN_GAMMA, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes) + 1, pow(GOLDEN_GAMMA, -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate(
        (np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1]))
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def shingle_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of each word range and their offsets. A range shorter than ``width`` is one shingle."""
    counts = np.maximum(ends - starts - width + 1, 1)
    range_idx, shingle_starts = expand_ranges(starts, counts)
    return range_hashes(
        hashes, shingle_starts, np.minimum(shingle_starts + width, ends[range_idx])
    ), sizes_to_offsets(counts)


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing the upper 32 bits.

    The choice depends only on the window's content, so identical windows select the same offset at any position.
    """
    minima = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        shift = min(span, width - span)
        minima = np.minimum(minima[:-shift], minima[shift:])
        span = span + shift
    return (minima & _LOW_32_MASK).view(np.int64)


@dataclass(frozen=True)
class Banding:
    """LSH banding of a MinHash signature of ``bands`` x ``rows`` values. Two sets collide if any whole band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the banding that minimises false positives while reaching ``recall`` at the threshold."""
        options = [
            cls(bands, rows)
            for rows in range(1, max_hashes + 1)
            for bands in range(1, max_hashes // rows + 1)
        ]
        feasible = [
            option for option in options if option.collision_chance(threshold) >= recall
        ]
        if not feasible:
            raise ValueError(
                f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {threshold}"
            )
        low_similarities = np.linspace(0, threshold, 200)
        return min(
            feasible, key=lambda option: option.collision_chance(low_similarities).sum()
        )

    def collision_chance(self, similarity: float | np.ndarray) -> float | np.ndarray:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return an LSH key per set and band. Set ``i`` is ``shingles[bounds[i]:bounds[i + 1]]``, never empty."""
        values = (shingles >> 32).astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        keys = np.empty((len(bounds) - 1, self.bands), np.uint64)
        for band, band_multipliers in enumerate(
            multipliers.reshape(self.bands, self.rows)
        ):
            key = np.full(len(keys), band << 32, np.uint64)
            for multiplier in band_multipliers:
                key = mix64(key + np.minimum.reduceat(values * multiplier, bounds[:-1]))
            keys[:, band] = key
        return keys.view(np.int64)
