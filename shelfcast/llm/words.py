"""Vectorized word tokenization for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.batches import sizes_to_offsets

_SPACE = ord(" ")


def make_translation_table(separators: str, lower_case: bool = True) -> bytes:
    """Return a byte translation table that maps the ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes(range(256)).lower() if lower_case else bytes(range(256))
    return table.translate(bytes.maketrans(separators.encode(), b" " * len(separators)))


# Every table treats non-ASCII characters as part of a token.
ALPHANUMERIC = make_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)
ALPHABETIC = make_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalpha())
)
VERBATIM = make_translation_table(string.whitespace, lower_case=False)


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of several texts in one flat array. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    values: pa.LargeBinaryArray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        """Tokenize binary texts with a translation table. ``starts`` and ``sizes`` are in bytes within each text."""
        joined = b" ".join([b"", *texts.to_pylist(), b""]).translate(translation_table)
        in_token = np.frombuffer(joined, np.uint8) != _SPACE
        edges = np.flatnonzero(in_token[1:] != in_token[:-1])
        starts = edges[0::2].copy()
        sizes = edges[1::2] - edges[0::2]
        text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        bounds = np.searchsorted(starts, text_starts)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(sizes)),
            pa.py_buffer(joined.translate(None, b" ")),
        ]
        values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        return cls(
            values, starts - np.repeat(text_starts[:-1], np.diff(bounds)), sizes, bounds
        )

    def where(self, mask: np.ndarray) -> TokenizedTexts:
        """Filter the tokens by a boolean mask."""
        if mask.all():
            return self
        bounds = sizes_to_offsets(mask)[self.bounds]
        return TokenizedTexts(
            self.values.filter(mask), self.starts[mask], self.sizes[mask], bounds
        )

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the tokens, returning the vocabulary and each token's index into it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def folded(self) -> tuple[pa.Array, np.ndarray]:
        """Like ``distinct``, but normalize tokens to Unicode lowercase strings and trim surrounding punctuation.

        The texts must be valid UTF-8.
        """
        vocabulary, indices = self.distinct()
        lowered = pc.utf8_lower(vocabulary.cast(pa.large_string()))
        encoded = pc.utf8_trim(
            lowered, "“”„‘’‚«»‹›¡¿…–—\N{NO-BREAK SPACE}"
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()[indices]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        vocabulary, indices = self.distinct()
        hashes = map(
            xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(vocabulary))[indices]
