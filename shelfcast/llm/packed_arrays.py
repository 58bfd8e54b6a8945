"""Compact binary serialisation of integer arrays, for values that are only decoded inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays with zstd, splitting them into byte planes first so small values compress well."""
    values = np.concatenate(arrays)
    width = (
        4 if -(2**31) <= values.min(initial=0) and values.max(initial=0) < 2**31 else 8
    )
    byte_planes = (
        values.astype(f"<i{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    )
    header = np.array([width, len(arrays), *map(len, arrays)], "<i4")
    return header.tobytes() + pa.compress(byte_planes, "zstd", asbytes=True)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decode the output of ``pack`` into int64 arrays."""
    width, n_arrays = np.frombuffer(packed, "<i4", 2).tolist()
    end_offsets = np.cumsum(np.frombuffer(packed, "<i4", n_arrays, offset=8))
    byte_planes = pa.decompress(
        packed[4 * (2 + n_arrays) :], width * end_offsets[-1], "zstd"
    )
    values = np.stack(
        np.frombuffer(byte_planes, np.uint8).reshape(width, -1), axis=1
    ).view(f"<i{width}")
    return np.split(values.ravel().astype(np.int64), end_offsets[:-1])
