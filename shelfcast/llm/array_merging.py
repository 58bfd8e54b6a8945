"""Vectorized byte-pair encoding (BPE) merges over ragged arrays of sequences."""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.batches import sizes_to_offsets

_NO_MERGE = np.iinfo(np.uint32).max
_SEPARATOR = -1
_FULL_SCANS = 128


def byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping of byte-level BPE. Invisible characters are remapped to U+0100 and up."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


@dataclass(frozen=True)
class MergeTable:
    """Array representation of a byte-level BPE vocabulary and its merge rules.

    Attributes:
        inner_symbols: Symbol id of each byte.
        final_symbols: Symbol id of each byte when it ends a sequence.
        pairs: Merge pairs in rank order, each encoded as ``left << 32 | right``.
        merged: Symbol id produced by each merge.
    """

    inner_symbols: np.ndarray
    final_symbols: np.ndarray
    pairs: pd.Index
    merged: np.ndarray

    @classmethod
    def from_model(cls, model: Mapping[str, Any]) -> MergeTable:
        """Build a table from the ``model`` section of a tokenizer JSON file. Raise ``ValueError`` if unsupported."""
        if model.get("type") != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError(
                "counting needs a BPE model without dropout, a subword prefix or ignored merges"
            )
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        byte_tokens = [
            [char + ending for char in byte_alphabet()] for ending in ("", suffix)
        ]
        if not all(token in vocab for tokens in byte_tokens for token in tokens):
            raise ValueError("counting needs a vocabulary that has every byte")

        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        triples = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        left, right, merged = np.array(triples, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged))
        creation_rank = np.full(max(vocab.values()) + 1, -1)
        np.maximum.at(creation_rank, merged, ranks)
        pairs = pd.Index(left << 32 | right)
        # Without this check, a merge could create a lower-ranked pair, so equal pairs could not be merged in one pass.
        if (
            not pairs.is_unique
            or (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any()
        ):
            raise ValueError(
                "counting needs merges that are listed once, and after those that make their parts"
            )
        inner, final = (
            np.array([vocab[token] for token in tokens], np.int32)
            for tokens in byte_tokens
        )
        return cls(inner, final, pairs, merged.astype(np.int32))

    def count_symbols(self, sequences: pa.Array) -> np.ndarray:
        """Return the number of symbols in each byte string after applying all merges.

        Each iteration merges all occurrences of each sequence's lowest-ranked pair, left to right, and drops finished
        sequences from the arrays. A sequence's lowest rank strictly increases, so the iteration count is bounded by
        the number of merges. Ordinary words finish in a few iterations. Sequences still active after ``_FULL_SCANS``
        iterations fall back to an algorithm that applies merges in the same order without full scans.
        """
        counts = pc.binary_length(sequences).to_numpy().astype(np.int64)
        active = np.flatnonzero(counts)
        sizes = counts[active]
        ends = np.cumsum(counts[active]) - 1
        data = np.frombuffer(
            b"".join(sequences.to_numpy(zero_copy_only=False)), np.uint8
        )
        symbols = self.inner_symbols[data]
        symbols[ends] = self.final_symbols[data[ends]]
        ranks = self._ranks(symbols, np.roll(symbols, -1))

        for _ in range(_FULL_SCANS):
            if not len(active):
                return counts
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks != _NO_MERGE
            counts[active] = sizes

            keep_mask = np.repeat(can_merge, sizes)
            positions = np.flatnonzero(
                keep_mask & (ranks == np.repeat(min_ranks, sizes))
            )
            positions = _drop_overlapping_pairs(positions, positions + 1)
            symbols[positions] = self.merged[ranks[positions]]
            keep_mask[positions + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[positions] = True

            active = active[can_merge]
            sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)[can_merge]
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            is_merged = is_merged[keep_idx]
            changed_idx = np.flatnonzero(is_merged[:-1] | is_merged[1:])
            ranks[changed_idx] = self._ranks(
                symbols[changed_idx], symbols[changed_idx + 1]
            )
        counts[active] = self._finish_in_place(symbols, sizes)
        return counts

    def _finish_in_place(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the final sizes of sequences that need thousands of iterations, such as 1 MB of unspaced letters.

        Symbols are merged in place in a doubly linked list, and candidate positions are held in a bucket queue keyed
        by pair rank. Each iteration touches only its own candidates, so the total cost is roughly linear in the
        length of the sequences.
        """
        offsets = sizes_to_offsets(sizes)
        symbols = np.insert(symbols, offsets, _SEPARATOR)
        prev_idx = np.arange(len(symbols)) - 1
        next_idx = np.arange(len(symbols)) + 1
        ranks = np.full(len(symbols), _NO_MERGE, np.uint32)
        buckets = defaultdict(lambda: array("q"))

        def enqueue(places: np.ndarray) -> None:
            ranks[places] = self._ranks(symbols[places], symbols[next_idx[places]])
            places = places[ranks[places] != _NO_MERGE]
            for rank, position in zip(ranks[places].data, places.data, strict=True):
                buckets[rank].append(position)

        enqueue(np.arange(len(symbols) - 1))
        for rank in filter(buckets.__contains__, range(len(self.merged))):
            positions = np.sort(np.frombuffer(buckets.pop(rank), np.int64))
            positions = positions[ranks[positions] == rank]
            positions = _drop_overlapping_pairs(positions, next_idx[positions])
            right_idx = next_idx[positions]
            symbols[positions], symbols[right_idx], ranks[right_idx] = (
                self.merged[rank],
                _SEPARATOR,
                _NO_MERGE,
            )
            next_idx[positions], prev_idx[next_idx[right_idx]] = (
                next_idx[right_idx],
                positions,
            )
            enqueue(np.union1d(prev_idx[positions], positions))
        return np.diff(
            sizes_to_offsets(symbols != _SEPARATOR)[offsets + np.arange(len(offsets))]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Unknown pairs get index -1, which wraps to ``_NO_MERGE`` as uint32."""
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )


def _drop_overlapping_pairs(places: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair in each chain of overlapping pairs, such as those in a run of identical symbols."""
    indices = np.arange(len(places))
    run_starts = np.maximum.accumulate(indices * (places != np.roll(right_idx, 1)))
    return places[(indices - run_starts) % 2 == 0]
