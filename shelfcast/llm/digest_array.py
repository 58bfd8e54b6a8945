"""A read-only string map backed by memory-mapped files and sorted by 64-bit digest."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shelfcast.llm.batches import expand_ranges
from shelfcast.llm.mapped_files import open_mapped, publish_groups

SHARD_ENTRIES = 1_000_000

# Must match the seed of Spark's xxhash64, which computes the digests when the files are built.
_SEED = 42


class DigestArray:
    """A single shard of (``digest``, ``key``, ``value``) entries, sorted by digest."""

    def __init__(self, entries: pa.RecordBatch) -> None:
        self.digests = entries["digest"].to_numpy()
        self._keys = entries["key"]
        self._values = entries["value"]

    def probe(self, keys: pa.Array, digests: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the indices and values of the keys found. Full keys are compared to rule out hash collisions."""
        starts = np.searchsorted(self.digests, digests, "left")
        key_idx, entry_idx = expand_ranges(
            starts, np.searchsorted(self.digests, digests, "right") - starts
        )
        matches = np.flatnonzero(
            pc.equal(self._keys.take(entry_idx), keys.take(key_idx))
        )
        return key_idx[matches], self._values.take(entry_idx[matches])


@dataclass(frozen=True)
class DigestMap:
    """A handle to the shard files that Spark has distributed to every executor."""

    n_shards: int
    file_names: list[str]

    def look_up(self, keys: Sequence[bytes]) -> dict[bytes, dict]:
        """Return the stored value for each key, omitting missing keys."""
        digests = np.fromiter(
            map(xxhash.xxh64_intdigest, keys, repeat(_SEED)), np.uint64, len(keys)
        ).view(np.int64)
        key_array = pa.array(keys, pa.binary())
        shard_ids = digests % self.n_shards
        results = {}
        for name in self.file_names:
            shard = DigestArray(open_mapped(name))
            key_idx = np.flatnonzero(shard_ids == shard.digests[0] % self.n_shards)
            hits, values = shard.probe(key_array.take(key_idx), digests[key_idx])
            results.update(
                zip(
                    (keys[idx] for idx in key_idx[hits]),
                    values.to_pylist(),
                    strict=True,
                )
            )
        return results


def publish_map(
    entries: DataFrame, n_entries: int, shard_entries: int = SHARD_ENTRIES
) -> DigestMap:
    """Write the (``key``, ``value``) entries as sorted shards, in tasks, and distribute the files to every executor."""
    n_shards = n_entries // shard_entries + 1
    hashed = entries.select(
        xxhash64("key").alias("digest"), col("key").cast("binary"), "value"
    )
    shards = hashed.groupBy(pmod("digest", lit(n_shards)))
    return DigestMap(
        n_shards, publish_groups(shards, lambda shard: shard.sort_by("digest"))
    )
