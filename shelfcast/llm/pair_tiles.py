"""Tiled counting of adjacent pairs (bigrams) of frequency-ranked ids.

Ids are partitioned into *bands* of consecutive ranks: narrow for frequent ids, wide for rare ids. A left band and a
right band form a *tile*, and a pair's *cell* is its flat index within that tile. Tiles of frequent ids are small and
dense, so they are counted with ``bincount``. The rest are large and sparse, so they are stored as sorted coordinates.

Each id is represented by a bit-packed *code*: its rank, followed by the bit width of an offset within its band.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, least, length, lit, shiftleft

from shelfcast.llm.batches import sizes_to_offsets

NO_CODE = -1
NO_STRIPE = -1

_WIDTH_BITS = 5
_WIDTH_MASK = (1 << _WIDTH_BITS) - 1
_FIRST_BAND_BITS = 7
_WIDEST_BAND_BITS = 15
_CELLS_PER_DENSE_ENTRY = 4


class CellCounts(NamedTuple):
    """Counts of non-empty cells, grouped by tile and sorted within each. ``places`` maps input entries to them."""

    tiles: np.ndarray
    cells: np.ndarray
    counts: np.ndarray
    places: np.ndarray


def encode_rank(rank: Column, count: Column, max_band_occurrences: int) -> Column:
    """Return the code for an id, given its zero-based ``rank`` and occurrence ``count``.

    The total count of the ids in a band is at most ``max_band_occurrences``, unless the band holds a single id.
    """
    bits_by_rank = greatest(length(F.bin(rank)) - 1, lit(_FIRST_BAND_BITS))
    bits_by_count = length(F.bin(floor(max_band_occurrences / count))) - 1
    return shiftleft(rank, _WIDTH_BITS) + least(
        bits_by_rank, bits_by_count, lit(_WIDEST_BAND_BITS)
    )


def assign_stripes(left_bands: np.ndarray, right_bands: np.ndarray) -> np.ndarray:
    """Return each tile's *stripe*: its left band's row, or its right band's column if the left band is a single id.

    This bounds each stripe by the occurrence count of one band. Tiles with two single-id bands get ``NO_STRIPE``.
    """
    column_stripes = np.where(right_bands & _WIDTH_MASK, 2 * right_bands + 1, NO_STRIPE)
    return np.where(left_bands & _WIDTH_MASK, 2 * left_bands, column_stripes)


def count_pairs(
    left: np.ndarray, right: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, CellCounts]:
    """Count pairs of indices into ``codes`` and return each tile's left and right bands with the cell counts."""
    bits = codes & _WIDTH_MASK
    ranks = codes >> _WIDTH_BITS
    offsets = ranks & (1 << bits) - 1
    bands, band_indices = _dictionary_encode(ranks >> bits << _WIDTH_BITS | bits)
    band_pairs, tiles = _dictionary_encode(
        band_indices[left] * len(bands) + band_indices[right]
    )
    left_bands = bands[band_pairs // len(bands)]
    right_bands = bands[band_pairs % len(bands)]
    cells = offsets[left] << bits[right] | offsets[right]
    return (
        left_bands,
        right_bands,
        count_cells(tiles, cells, tile_areas(left_bands, right_bands)),
    )


def tile_areas(left_bands: np.ndarray, right_bands: np.ndarray) -> np.ndarray:
    """Return the number of cells in each tile."""
    return 1 << (left_bands & _WIDTH_MASK) + (right_bands & _WIDTH_MASK)


def decode_pair_ranks(
    left_bands: np.ndarray, right_bands: np.ndarray, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode each cell into the ranks of its left and right ids."""
    left_bits = left_bands & _WIDTH_MASK
    right_bits = right_bands & _WIDTH_MASK
    return (
        left_bands >> _WIDTH_BITS << left_bits | cells >> right_bits,
        right_bands >> _WIDTH_BITS << right_bits | cells & (1 << right_bits) - 1,
    )


def count_cells(
    tiles: np.ndarray,
    cells: np.ndarray,
    areas: np.ndarray,
    weights: np.ndarray | None = None,
) -> CellCounts:
    """Aggregate entries by tile and cell. Memory use scales with the number of entries, regardless of ``areas``.

    Tiles are laid out contiguously in one address space, dense tiles first, so a single call can count many tiles.
    """
    is_dense = areas <= _CELLS_PER_DENSE_ENTRY * np.bincount(
        tiles, minlength=len(areas)
    )
    tile_order = np.argsort(~is_dense, kind="stable")
    tile_offsets = sizes_to_offsets(areas[tile_order])
    addresses = tile_offsets[np.argsort(tile_order)][tiles] + cells
    dense = np.flatnonzero(is_dense[tiles])
    sparse = np.flatnonzero(~is_dense[tiles])

    dense_counts = np.bincount(
        addresses[dense], None if weights is None else weights[dense]
    )
    dense_addresses = np.flatnonzero(dense_counts)
    sparse_addresses, sparse_inverse = np.unique(addresses[sparse], return_inverse=True)
    sparse_counts = np.bincount(
        sparse_inverse, None if weights is None else weights[sparse]
    )

    inverse = np.empty(len(addresses), np.int64)
    inverse[dense], inverse[sparse] = (np.cumsum(dense_counts > 0) - 1)[
        addresses[dense]
    ], len(dense_addresses) + sparse_inverse
    unique_addresses = np.concatenate((dense_addresses, sparse_addresses))
    tile_positions = np.repeat(
        np.arange(len(areas)), np.diff(np.searchsorted(unique_addresses, tile_offsets))
    )
    counts = np.concatenate((dense_counts[dense_addresses], sparse_counts)).astype(
        np.int64
    )
    return CellCounts(
        tile_order[tile_positions],
        unique_addresses - tile_offsets[tile_positions],
        counts,
        inverse,
    )


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)
