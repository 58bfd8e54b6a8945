"""Suffix array construction for one shard of texts."""

from __future__ import annotations

import numpy as np


def add_terminators(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a 0 terminator to each text and return the result with updated offsets. ``symbols`` must be positive."""
    return np.insert(symbols, offsets[1:], 0), offsets + np.arange(len(offsets))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, using prefix doubling.

    ``symbols`` must end in 0. Every 0 is a unique terminator, unequal even to another 0; terminators sort by
    position. Suffixes are first sorted by as many symbols as fit in one machine word. Each later pass doubles the
    prefix length and re-sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = min(8, max(1, (63 - size.bit_length()) // symbol_bits))
    padded = np.append(symbols, np.zeros(prefix_length, symbols.dtype))
    keys = np.zeros(size, np.int64)
    is_unterminated = np.ones(size, bool)
    for offset in range(prefix_length):
        next_symbols = padded[offset : offset + size] * is_unterminated
        keys = keys << symbol_bits | next_symbols
        is_unterminated = next_symbols != 0
    suffixes, is_group_start = _argsort_with_boundaries(keys)
    is_group_start |= ~is_unterminated[suffixes]

    order = np.empty(size, np.int32)
    ranks = np.empty(size, np.int32)
    rows = np.arange(size)
    while True:
        group_starts = np.maximum.accumulate(rows * is_group_start)
        order[rows], ranks[suffixes] = suffixes, group_starts
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        if len(tied) == 0:
            return order
        rows, suffixes = rows[tied], suffixes[tied]
        permutation, is_group_start = _argsort_with_boundaries(
            group_starts[tied] << size.bit_length() | ranks[suffixes + prefix_length]
        )
        suffixes = suffixes[permutation]
        prefix_length = 2 * prefix_length


def _argsort_with_boundaries(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of ``keys`` and a mask of the sorted keys that differ from their predecessor.

    Sorting values is several times faster than argsort, so the index is packed into the low bits when it fits.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits <= 63:
        packed = np.sort(keys << index_bits | np.arange(len(keys)))
        order = packed & (1 << index_bits) - 1
        keys = packed >> index_bits
    else:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
    return order, np.append(True, keys[1:] != keys[:-1])
