"""Batch pre-tokenization for a byte-level tokenizer, processing each distinct chunk of text only once."""

from __future__ import annotations

import re
import string
from itertools import chain, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfcast.llm.array_merging import byte_alphabet
from shelfcast.llm.batches import sizes_to_offsets

# In each pair of sets, a character from the first followed by one from the second is always a pre-token boundary.
_VISIBLE_ASCII = string.ascii_letters + string.digits + string.punctuation
_SPLIT_BOUNDARIES = ((_VISIBLE_ASCII, " \n"), (string.ascii_letters, ".,;:!?"))

_PLAIN_WORD_PATTERN = "^ ?[A-Za-z]+$"
_PROBE_STRINGS = (
    "Word",
    "aB",
    "'s",
    "42",
    ".",
    "?",
    ")",
    " ",
    "\n",
    "é",
    "\N{NO-BREAK SPACE}",
)


class Chunks(NamedTuple):
    """Dictionary-encoded text chunks. Text ``i`` consists of ``distinct[places[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    places: np.ndarray
    bounds: np.ndarray


class PreTokens(NamedTuple):
    """The byte strings to merge, the source chunk index of each, and the number of special tokens in each chunk."""

    values: pa.Array
    owners: np.ndarray
    n_special: np.ndarray


def split_into_chunks(texts: pa.Array) -> Chunks:
    """Split binary texts at guaranteed pre-token boundaries, producing mostly single words and punctuation marks."""
    joined = b"".join(texts.to_pylist())
    text_bounds = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    left_masks, right_masks = (
        np.frombuffer(joined.translate(_build_boundary_table(side)), np.uint8)
        for side in zip(*_SPLIT_BOUNDARIES)
    )
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[1:-1] = left_masks[:-1] & right_masks[1:]
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(joined)],
    )
    encoded = chunks.dictionary_encode()
    return Chunks(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(offsets, text_bounds),
    )


class PreTokenizer:
    """Applies a tokenizer's special tokens, normalizer and splitting pattern.

    Processing is delegated to the tokenizer's library so that its Unicode tables apply. Only words of ASCII letters,
    whose result is known in advance, take a fast path. Tokenizers whose pre-tokens span chunk boundaries are rejected.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        added_tokens = list(tokenizer.get_added_tokens_decoder().values())
        special_tokens = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        has_split_tokens = len(
            split_into_chunks(pa.array(special_tokens, pa.binary())).places
        ) > len(special_tokens)
        if has_split_tokens or any(
            token.normalized or token.single_word or token.lstrip or token.rstrip
            for token in added_tokens
        ):
            raise ValueError(
                "counting needs added tokens that are single words, matched as they are written"
            )
        if tokenizer.pre_tokenizer is None:
            raise ValueError(
                "counting needs a tokenizer that splits texts into pre-tokens"
            )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._bytes = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
        probe_output = b"".join(self._pre_tokens(" A"))
        self._keeps_space = b" " in probe_output
        self._keeps_case = b"A" in probe_output
        self._require_sound_seams()

    def split(self, chunks: pa.Array) -> PreTokens:
        """Split chunks of valid UTF-8 into pre-tokens."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = chunks.filter(is_plain).cast(pa.large_string())
        words = words if self._keeps_space else pc.ascii_ltrim(words, " ")
        words = words if self._keeps_case else pc.ascii_lower(words)

        fallback_chunks = (
            chunks.filter(~is_plain)
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
        )
        segments_by_chunk = list(map(self._special.split, fallback_chunks))
        pre_tokens = [
            list(chain.from_iterable(map(self._pre_tokens, segments)))
            for segments in segments_by_chunk
        ]
        n_special = np.zeros(len(chunks), np.int64)
        n_special[~is_plain] = [len(segments) - 1 for segments in segments_by_chunk]

        values = [
            words.cast(pa.large_binary()),
            pa.array(chain.from_iterable(pre_tokens), pa.large_binary()),
        ]
        chunk_indices = np.flatnonzero(is_plain), np.repeat(
            np.flatnonzero(~is_plain), list(map(len, pre_tokens))
        )
        return PreTokens(
            pa.concat_arrays(values), np.concatenate(chunk_indices), n_special
        )

    def _pre_tokens(self, text: str) -> list[bytes]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [
            token.translate(self._bytes).encode("latin-1")
            for token, _ in self._splitter.pre_tokenize_str(normalized)
        ]

    def _require_sound_seams(self) -> None:
        probe = " ".join(
            [string.ascii_letters, *map("".join, product(_PROBE_STRINGS, repeat=3))]
        )
        chunks = split_into_chunks(pa.array([probe.encode()]))
        pre_tokens = self.split(chunks.distinct.take(chunks.places))
        if pre_tokens.values.take(
            np.argsort(pre_tokens.owners, kind="stable")
        ).to_pylist() != self._pre_tokens(probe):
            raise ValueError(
                "counting needs a tokenizer that ends its pre-tokens before white space and punctuation"
            )


def _build_boundary_table(character_sets: tuple[str, ...]) -> bytes:
    """Return a byte translation table that sets bit ``n`` for the characters in the ``n``-th set."""
    return bytes(
        sum(1 << n for n, chars in enumerate(character_sets) if chr(byte) in chars)
        for byte in range(256)
    )
