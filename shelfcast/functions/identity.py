"""Hashes for checking whether existing results were computed from the same data and settings."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, rint, xxhash64

from shelfcast.functions.names import column_named

# Quantize to about six decimal places so that floating-point summation order does not affect the hash.
_STEPS_PER_UNIT = 1 << 20


def fingerprint(keys: Sequence[str], numeric_cols: Sequence[str]) -> Column:
    """Return an aggregate hash that is independent of row order and partitioning. Rows must be unique on ``keys``."""
    rounded = (
        rint(column_named(name).cast("double") * _STEPS_PER_UNIT)
        for name in numeric_cols
    )
    return bit_xor(xxhash64(*map(column_named, keys), *rounded))


def digest(payload: Any) -> str:
    """Return a short hash of a JSON-like value, suitable for use as a directory name."""
    return hashlib.sha256(
        json.dumps(payload, sort_keys=True, default=str).encode()
    ).hexdigest()[:20]
