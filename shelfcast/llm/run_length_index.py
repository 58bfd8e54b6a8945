"""A run-length compressed Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries."""

from __future__ import annotations

import numpy as np

from shelfcast.llm.suffix_array import suffix_array, add_terminators


class RunLengthIndex:
    """An r-index over one shard of byte strings (Gagie, Navarro and Prezza, 2018).

    In addition to the text, it stores a few integers per BWT run. The more repetitive the strings, the fewer runs
    there are.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        """Index the strings ``data[offsets[i]:offsets[i + 1]]``. At least one string is required."""
        self._bounds = offsets
        self._symbols, _ = add_terminators(data.astype(np.int16) + 1, offsets)
        suffixes = suffix_array(self._symbols)
        bwt = self._symbols[suffixes - 1]

        self._first_rows = np.flatnonzero(np.append(True, bwt[1:] != bwt[:-1]))
        self._last_rows = np.append(self._first_rows[1:], len(bwt)) - 1
        self._first_samples, self._last_samples = (
            suffixes[self._first_rows],
            suffixes[self._last_rows],
        )

        # The LF mapping keeps each run's rows contiguous and orders the runs by symbol.
        self._by_symbol = np.argsort(bwt[self._first_rows], kind="stable")
        run_lengths = (self._last_rows - self._first_rows + 1)[self._by_symbol]
        self._step_back = np.empty_like(self._first_rows)
        self._step_back[self._by_symbol] = np.cumsum(run_lengths) - run_lengths
        self._step_back -= self._first_rows

    @property
    def n_runs(self) -> int:
        """The number of runs in the BWT."""
        return len(self._first_rows)

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte, the length of the longest substring starting there that also occurs elsewhere.

        All strings are streamed through the index together, from last byte to first. A suffix's longest match is in
        the row above or below its own. Within a run that neighbour is preceded by the same byte, so the match grows
        by one. The neighbour changes only at a run boundary, where the suffix array samples identify the new one.
        """
        boundary_above, boundary_below = self._matches_across_run_ends()
        sizes = np.diff(self._bounds)
        rows = np.argsort(
            -sizes, kind="stable"
        )  # The terminator of string i is in row i.
        positions = self._bounds[1:][rows]
        negated_sizes = -sizes[rows]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        match_lengths = np.empty(self._bounds[-1], np.int32)
        for n_active in np.searchsorted(negated_sizes, -np.arange(sizes.max())):
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            runs = np.searchsorted(self._last_rows, rows)
            lcp_above = np.where(
                rows == self._first_rows[runs],
                boundary_above[runs],
                lcp_above[:n_active] + 1,
            )
            lcp_below = np.where(
                rows == self._last_rows[runs],
                boundary_below[runs],
                lcp_below[:n_active] + 1,
            )
            match_lengths[positions] = np.maximum(lcp_above, lcp_below)
            rows = rows + self._step_back[runs]
        return match_lengths

    def _matches_across_run_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the common prefix length of each run's first and last suffix with its neighbour after LF mapping."""
        prev_runs = self._by_symbol[:-1]
        next_runs = self._by_symbol[1:]
        lcp = self._common_prefixes(
            self._last_samples[prev_runs] - 1, self._first_samples[next_runs] - 1
        )
        lcp_above, lcp_below = np.zeros((2, self.n_runs), np.int32)
        lcp_above[next_runs], lcp_below[prev_runs] = lcp, lcp
        return lcp_above, lcp_below

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(left), np.int32)
        pairs = np.arange(len(left))
        depth = 0
        while len(pairs):
            symbols = self._symbols[left + depth]
            match_idx = np.flatnonzero(
                (symbols == self._symbols[right + depth]) & (symbols != 0)
            )
            left = left[match_idx]
            right = right[match_idx]
            pairs = pairs[match_idx]
            depth = depth + 1
            lengths[pairs] = depth
        return lengths
