"""Cosine similarity between tiles of vectors, prefiltered by int8 dot products with a rigorous error bound.

For unit vectors u and v with quantisation errors e(u) and e(v), the error of the quantised dot product is at most
e(u) + e(v) + e(u) e(v). A pair that is still below the threshold after adding this bound can be safely pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_MAX_CODE = 127
_ROWS_PER_BATCH = 128
_EXACT_VALUES_PER_BATCH = 1 << 18
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class EncodedTile:
    """Vectors quantised to int8 ``codes``. ``codes * scales`` is within L2 distance ``errors`` of the unit vector."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    def units(self) -> np.ndarray:
        """Dequantise the codes into approximate unit vectors."""
        return self.codes * self.scales[:, None].astype(np.float32)

    def possible_pairs(
        self, other: EncodedTile, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of pairs whose upper bound reaches ``min_cosine``. A self-comparison yields each pair once."""
        # Floating-point matrix multiplication is exact for integers as long as the sums fit in the mantissa.
        dtype = np.float32 if self.codes.shape[1] * _MAX_CODE**2 < 2**24 else np.float64
        other_codes = other.codes.astype(dtype)
        other_scales = other.scales.astype(dtype)
        thresholds = (
            min_cosine - _dot_product_error_bound(self.errors, other.errors.max())
        ) / self.scales
        for batch_start in range(0, len(self.codes), _ROWS_PER_BATCH):
            rows = slice(batch_start, batch_start + _ROWS_PER_BATCH)
            right_offset = batch_start if other is self else 0
            products = self.codes[rows].astype(dtype) @ other_codes[right_offset:].T
            products *= other_scales[right_offset:]
            flat_idx = np.flatnonzero(products >= thresholds[rows, None].astype(dtype))
            left, right = np.divmod(flat_idx, products.shape[1])
            left = left + batch_start
            right = right + right_offset
            upper_bounds = products.flat[flat_idx] * self.scales[
                left
            ] + _dot_product_error_bound(self.errors[left], other.errors[right])
            is_candidate = (upper_bounds >= min_cosine) & (
                (left < right) | (other is not self)
            )
            yield left[is_candidate], right[is_candidate]


@dataclass(frozen=True)
class QuantisedTile(EncodedTile):
    """An encoded tile that also stores the full-precision vectors."""

    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedTile:
        """Quantise finite, non-zero vectors with a per-vector scale."""
        # Scaling by a power of two is lossless and prevents overflow or underflow when squaring extreme values.
        vectors = np.ldexp(
            vectors.astype(np.float64),
            -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
        )
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / norms[:, None]
        scales = np.abs(unit_vectors).max(axis=1) / _MAX_CODE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
            vectors,
            norms,
        )

    def cosines(
        self, other: QuantisedTile, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarities of the given index pairs in double precision."""
        products = np.empty(len(left))
        batch_size = _EXACT_VALUES_PER_BATCH // self.vectors.shape[1] + 1
        for batch_start in range(0, len(left), batch_size):
            pairs = slice(batch_start, batch_start + batch_size)
            products[pairs] = np.einsum(
                "ij,ij->i", self.vectors[left[pairs]], other.vectors[right[pairs]]
            )
        return products / (self.norms[left] * other.norms[right])


def _dot_product_error_bound(
    left_error: np.ndarray, right_error: np.ndarray | float
) -> np.ndarray:
    return left_error + right_error + left_error * right_error + _ROUNDING_TOLERANCE
