"""Near-duplicate detection using SimHash fingerprints, compared with bit-sliced counters.

Fingerprints are deduplicated, then bucketed using the pigeonhole principle: when split into ``max_distance + k``
blocks, two fingerprints within that Hamming distance agree on at least ``k`` whole blocks, so they share a bucket for
some combination of ``k`` blocks. There are no false negatives. Oversized buckets are split into tiles, and each task
emits only the edges needed to connect its matches.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, posexplode, struct, xxhash64

from shelfcast.llm.batches import Columns, map_texts
from shelfcast.llm.components import (
    EDGE_SCHEMA,
    with_component_aggregates,
    build_star_edges,
)
from shelfcast.llm.rows import (
    ROW_KEY,
    key_to_doc_id,
    to_keyed_texts,
    materialise,
    join_findings,
)
from shelfcast.llm.tiles import compare_tile_pairs, assign_tile_pairs

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_ROWS = 1024

_BITS = 64
_ALL_LANES_MASK = np.uint64(2**_BITS - 1)
_SHINGLES_PER_BATCH = 2**16 - 1
_PLANES_BETWEEN_CHECKS = 8


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits; ``component_id`` is the
    smallest id in the connected component. Null texts and texts without words have fingerprint 0 and are matched
    normally. Duplicate rows are preserved. Null ids sort last, so a component's id is null only if all of its ids
    are null. ``tile_rows`` limits task memory without affecting the result. A very long text is hashed in full by a
    single task. Only ``doc_id`` and ``text`` are read.
    """
    return _assign_components(docs, shingle_words, max_distance, tile_rows).select(
        key_to_doc_id(col("id_key")).alias("doc_id"),
        "fingerprint",
        key_to_doc_id(col("first.id_key")).alias("component_id"),
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one row per ``find_simhash_groups`` component, choosing one with the smallest id."""
    components = _assign_components(docs, shingle_words, max_distance, tile_rows)
    canonical_keys = components.where(struct(*ROW_KEY) == col("first")).select(*ROW_KEY)
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    return (
        join_findings(docs, canonical_keys, "left_semi")
        .withColumn("copy", row_number)
        .where(col("copy") == 1)
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed long: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` forms one shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(HASH_SEED),
    )
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def find_hamming_pairs(
    queries: np.ndarray, stored: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all (query, stored) fingerprint pairs within Hamming distance ``radius``.

    Stored fingerprints are transposed into bit planes in blocks of 64: one word holds the same bit of each, so one
    operation updates 64 distances. Distances accumulate in vertical counters, two planes at a time, using a
    carry-save adder. Counters are initialised to overflow as soon as the radius is exceeded, and a block is pruned
    for a query once all 64 of its counters have overflowed.
    """
    n_blocks = -(-len(stored) // _BITS)
    planes = np.packbits(
        _unpack_bits(np.resize(stored, n_blocks * _BITS)).T.copy(), axis=1
    ).view(np.uint64)
    query_planes = (
        _unpack_bits(queries).T.astype(np.uint64, order="C") * _ALL_LANES_MASK
    )
    query_idx, block_idx = np.divmod(np.arange(len(queries) * n_blocks), n_blocks)

    width = max(1, radius.bit_length())
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(query_idx), _ALL_LANES_MASK if bias >> digit & 1 else 0, np.uint64)
        for digit in range(width)
    ]
    overflow = np.zeros(len(query_idx), np.uint64)
    for bit in range(0, _BITS, 2):
        diff_a, diff_b = (
            planes[plane][block_idx] ^ query_planes[plane][query_idx]
            for plane in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        counters[0], carry = (
            counters[0] ^ partial_sum,
            diff_a & diff_b | counters[0] & partial_sum,
        )
        for digit in range(1, width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        overflow |= carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(overflow != _ALL_LANES_MASK)
            query_idx, block_idx, overflow, *counters = (
                values[active] for values in (query_idx, block_idx, overflow, *counters)
            )

    match_idx, lanes = np.nonzero(_unpack_bits(~overflow))
    stored_idx = block_idx[match_idx] * _BITS + lanes
    in_bounds = stored_idx < len(stored)
    return query_idx[match_idx][in_bounds], stored_idx[in_bounds]


def bucket_masks(n_fingerprints: int, max_distance: int, tile_rows: int) -> list[int]:
    """Return bit masks such that two fingerprints within ``max_distance`` are equal under at least one mask.

    Uses the fewest masks that still partition ``n_fingerprints`` into buckets of about ``tile_rows`` rows.
    """
    for n_matching in count(1):
        n_blocks = max_distance + n_matching
        if n_blocks >= _BITS or n_fingerprints <= tile_rows * 2 ** (
            n_matching * _BITS // n_blocks
        ):
            blocks = [
                sum(1 << bit for bit in range(first_bit, _BITS, n_blocks))
                for first_bit in range(n_blocks)
            ]
            masks = [sum(subset) for subset in combinations(blocks, n_matching)]
            return np.array(masks, np.uint64).view(np.int64).tolist()


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``node``, ``other``) connecting the distinct ``node`` values within ``max_distance``."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    n_fingerprints = fingerprints.count()
    masks = bucket_masks(n_fingerprints, max_distance, tile_rows)
    keyed = fingerprints.select(
        "node",
        posexplode(array(*(col("node").bitwiseAND(mask) for mask in masks))).alias(
            "mask", "key"
        ),
    )
    # Combine small buckets into bins of about half a tile to fill the lanes of each comparison.
    bin_id = pmod(xxhash64("key"), lit(2 * n_fingerprints // tile_rows + 1))
    bucketed = keyed.select("node", (bin_id * len(masks) + col("mask")).alias("bucket"))
    return compare_tile_pairs(
        assign_tile_pairs(bucketed, lit(1 / tile_rows)),
        partial(_link_tile_pair, max_distance),
        EDGE_SCHEMA,
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each document's ``ROW_KEY``, ``fingerprint`` and the smallest key in its component as ``first``."""

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        values = [
            fingerprint(text, shingle_words) for text in batch["data"].to_pylist()
        ]
        return {
            "id_key": batch["id_key"],
            "text_key": batch["text_key"],
            "node": values,
        }

    fingerprints = materialise(
        map_texts(
            to_keyed_texts(docs),
            compute_fingerprints,
            "id_key long, text_key long, node long",
        )
    )
    nodes = materialise(
        fingerprints.groupBy("node").agg(F.min(struct(*ROW_KEY)).alias("own_first"))
    )
    edges = link_fingerprints(nodes, max_distance, tile_rows)
    labels = with_component_aggregates(
        nodes, edges, F.min("own_first").alias("first")
    ).select("node", "first")
    return fingerprints.join(labels, "node").withColumnRenamed("node", "fingerprint")


def _link_tile_pair(
    max_distance: int, left: pa.RecordBatch, right: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    queries = left["node"].to_numpy()
    stored = right["node"].to_numpy()
    query_idx, stored_idx = find_hamming_pairs(queries, stored, max_distance)
    return build_star_edges(queries[query_idx], stored[stored_idx])


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(words).view(np.uint8)).reshape(-1, _BITS)
