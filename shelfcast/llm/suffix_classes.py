"""Find all periodic runs in a sequence using union-find over its suffix array.

Suffixes with a longest common prefix (LCP) of at least ``n`` form an equivalence class. As in Kruskal's algorithm,
classes are merged along the edges between adjacent suffix array entries, in descending order of ``n``. When a merge
makes two positions adjacent within their class and they are at most ``n`` apart, the range from the first to ``n`` past
the second is periodic, with their distance as the period. This period is minimal: a shorter one would have placed
another position between them in an earlier merge.
"""

from __future__ import annotations

from array import array
from bisect import bisect
from collections.abc import Iterator
from itertools import chain
from math import inf
from operator import itemgetter

import numpy as np

from shelfcast.llm.batches import run_bounds
from shelfcast.llm.suffix_array import suffix_array

_CHUNK_POSITIONS = 1024


def periodic_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return one (start, length, minimal period) row per run, sorted by start and period.

    A run spans at least two periods and ``min_length`` symbols, and cannot be extended in either direction.
    ``symbols`` must end with the sentinel 0, which is never part of a run.
    """
    order = suffix_array(symbols)
    # A run shifted by its period matches itself for at least half of its length.
    edges = _find_common_prefix_edges(symbols, order, max(1, (min_length + 1) // 2))
    lcp = _common_prefixes(symbols, order[edges + 1], order[edges])
    is_candidate = _can_start_run(symbols, order, edges)
    edges = edges[is_candidate]
    lcp = lcp[is_candidate]

    ranks = np.union1d(edges, edges + 1)
    seeds = _iter_run_seeds(order[ranks], np.searchsorted(ranks, edges), lcp)
    starts, lengths, periods = (
        np.fromiter(chain.from_iterable(seeds), np.int64).reshape(-1, 3).T
    )
    runs = np.stack((starts, lengths, periods), axis=1)
    runs = runs[
        (lengths >= min_length) & _is_left_maximal(symbols, starts, starts + periods)
    ]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


class OrderedPositions:
    """A sorted set of positions, stored in chunks to keep insertion cheap as the set grows."""

    __slots__ = ("_chunks", "size")

    def __init__(self, position: int) -> None:
        self._chunks = [array("q", (position,))]
        self.size = 1

    def absorb(self, other: OrderedPositions) -> Iterator[tuple[int, int]]:
        """Merge ``other`` into this set, yielding the adjacent pairs that have one position from each set."""
        incoming = [-inf, *chain.from_iterable(other._chunks), inf]
        for prev_incoming, position, next_incoming in zip(
            incoming, incoming[1:], incoming[2:]
        ):
            predecessor, successor = self._insert(position)
            if predecessor > prev_incoming:
                yield predecessor, position
            if successor < next_incoming:
                yield position, successor
        self.size += other.size

    def _insert(self, position: int) -> tuple[float, float]:
        chunks = self._chunks
        chunk_idx = max(bisect(chunks, position, key=itemgetter(0)) - 1, 0)
        chunk = chunks[chunk_idx]
        offset = bisect(chunk, position)
        next_chunk_min = (
            chunks[chunk_idx + 1][0] if chunk_idx + 1 < len(chunks) else inf
        )
        neighbours = chunk[offset - 1] if offset else -inf, (
            chunk[offset] if offset < len(chunk) else next_chunk_min
        )
        chunk.insert(offset, position)
        if len(chunk) > _CHUNK_POSITIONS:
            chunks[chunk_idx : chunk_idx + 1] = (
                chunk[: len(chunk) // 2],
                chunk[len(chunk) // 2 :],
            )
        return neighbours


def _iter_run_seeds(
    positions: np.ndarray, edges: np.ndarray, lcp: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Union nodes ``edge`` and ``edge + 1`` in descending LCP order, yielding the resulting candidate runs.

    In repetitive text every word is a node, so nodes are stored in flat arrays and sets are allocated lazily on merge.
    """
    parents = np.arange(len(positions)).data
    node_positions = positions.data
    classes = {}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    def pop_members(node: int) -> OrderedPositions:
        return classes.pop(node, None) or OrderedPositions(node_positions[node])

    merge_order = np.argsort(-lcp, kind="stable")
    for edge, prefix_length in zip(
        edges[merge_order].data, lcp[merge_order].data, strict=True
    ):
        large_root = find_root(edge)
        small_root = find_root(edge + 1)
        large_set = pop_members(large_root)
        small_set = pop_members(small_root)
        if large_set.size < small_set.size:
            large_root, small_root, large_set, small_set = (
                small_root,
                large_root,
                small_set,
                large_set,
            )
        for left, right in large_set.absorb(small_set):
            if right - left <= prefix_length:
                yield left, right - left + prefix_length, right - left
        parents[small_root], classes[large_root] = large_root, large_set


def _find_common_prefix_edges(
    symbols: np.ndarray, order: np.ndarray, min_lcp: int
) -> np.ndarray:
    """Return the indices of suffix array entries whose LCP with the next entry is at least ``min_lcp``."""
    edges = np.arange(len(order) - 1)
    for offset in range(min_lcp):
        edges = edges[
            _symbols_match(symbols, order[edges] + offset, order[edges + 1] + offset)
        ]
    return edges


def _common_prefixes(
    symbols: np.ndarray, suffixes: np.ndarray, predecessors: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array.

    A pair that is another pair shifted right by one has an LCP one shorter. Only the remaining pairs are compared, in
    windows of doubling width; their LCPs sum to at most about ``n log n``.
    """
    by_position = np.argsort(suffixes)
    suffixes = suffixes[by_position].astype(np.int64)
    predecessors = predecessors[by_position].astype(np.int64)
    is_irreducible = (np.diff(suffixes, prepend=-2) != 1) | (
        np.diff(predecessors, prepend=-2) != 1
    )
    ends = suffixes[is_irreducible]
    distances = (predecessors - suffixes)[is_irreducible]

    pending, width = np.arange(len(ends)), 8
    while len(pending):
        window = ends[pending, None] + np.arange(width)
        matches = _symbols_match(symbols, window, window + distances[pending, None])
        all_match = matches.all(axis=1)
        ends[pending] += np.where(all_match, width, matches.argmin(axis=1))
        pending, width = pending[all_match], 2 * width

    lcp = np.empty(len(suffixes), np.int64)
    lcp[by_position] = ends[np.cumsum(is_irreducible) - 1] - suffixes
    return lcp


def _can_start_run(
    symbols: np.ndarray, order: np.ndarray, edges: np.ndarray
) -> np.ndarray:
    """Flag edges whose final class can start a run, i.e. its members are not all preceded by the same symbol."""
    bounds = run_bounds(edges - np.arange(len(edges)))
    left_maximal = _is_left_maximal(symbols, order[edges], order[edges + 1])
    return np.repeat(np.logical_or.reduceat(left_maximal, bounds[:-1]), np.diff(bounds))


def _is_left_maximal(
    symbols: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    return (np.minimum(first, second) == 0) | ~_symbols_match(
        symbols, first - 1, second - 1
    )


def _symbols_match(
    symbols: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    first_symbols = symbols.take(first, mode="clip")
    return (first_symbols == symbols.take(second, mode="clip")) & (first_symbols != 0)
