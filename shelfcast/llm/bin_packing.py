"""Bin packing over a histogram of item sizes, so the cost depends on bin capacity rather than item count."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A layout shared by ``bins`` identical bins. ``content`` holds ordered ``(size, item count)`` pairs."""

    content: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack a size-to-count histogram: apply dominance reduction, then best-fit decreasing to the remaining items."""
    if not all(1 <= size <= capacity for size in histogram):
        raise ValueError(f"sizes must be from 1 to {capacity}")
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins that belong to some optimal packing, and the remaining items (Martello and Toth, 1990).

    A set of up to three items is fixed as a bin if it dominates every other feasible set containing its first item.
    Removing items only removes alternatives, so a dominant set stays dominant and is repeated until its items run
    out. Removal can also make new sets dominant, so the sizes are rescanned until nothing changes.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns: list[BinPattern] = []
    while True:
        n_fixed_before = len(fixed_patterns)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[size]
                and (dominant_set := _find_dominant_set(counts, size, capacity))
                is not None
            ):
                content = Counter([size, *dominant_set])
                n_bins = int(
                    min(
                        counts[item_size] // copies
                        for item_size, copies in content.items()
                    )
                )
                counts[list(content)] -= n_bins * np.array(list(content.values()))
                fixed_patterns.append(BinPattern(tuple(content.items()), n_bins))
        if len(fixed_patterns) == n_fixed_before:
            return fixed_patterns, {
                size: int(counts[size]) for size in np.flatnonzero(counts).tolist()
            }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Place each item, largest first, in the fullest bin that fits it. Identical bins are filled in bulk."""
    open_bins: list[tuple[int, BinPattern]] = []
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(open_bins, size, key=lambda entry: entry[0])
            is_new = best_idx == len(open_bins)
            space, (content, available) = (
                (capacity, BinPattern((), remaining))
                if is_new
                else open_bins.pop(best_idx)
            )
            # A bin remains the best fit for this size until it has no space for another item.
            copies = min(space // size, remaining)
            n_bins = min(available, remaining // copies)
            insort(
                open_bins,
                (space - copies * size, BinPattern((*content, (size, copies)), n_bins)),
            )
            if not is_new and n_bins < available:
                insort(open_bins, (space, BinPattern(content, available - n_bins)))
            remaining -= n_bins * copies
    return [pattern for _, pattern in open_bins]


def _find_dominant_set(
    counts: np.ndarray, size: int, capacity: int
) -> list[int] | None:
    """Return the sizes that are provably optimal to pack with an item, or None if no small dominant set is found."""
    space = capacity - size
    other_counts = counts[: space + 1].copy()
    if size <= space:
        other_counts[size] -= 1
    if other_counts[space]:
        return [space]
    # The checks below need at most four items of each size.
    candidates = np.repeat(np.arange(space + 1), np.minimum(other_counts, 4))
    if len(candidates) < 2 or candidates[:2].sum() > space:
        return candidates[-1:].tolist()
    if len(candidates) > 2 and candidates[:3].sum() <= space:
        return None

    # At most two more items fit. Pair each candidate with the largest preceding candidate that fits with it.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    larger = candidates[pair_idx >= 0]
    smaller = candidates[pair_idx[pair_idx >= 0]]
    largest = int(candidates[-1])
    exceeds_largest = larger + smaller > largest
    if not exceeds_largest.any():
        return [largest]
    if pair_idx[-1] >= 0 and smaller[exceeds_largest].max() <= smaller[-1]:
        return [largest, int(smaller[-1])]
    return None
