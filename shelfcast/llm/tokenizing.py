"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import string
import struct
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfcast.llm.batches import Columns, map_texts, share
from shelfcast.llm.rows import doc_id, valid_text_bytes
from shelfcast.llm.words import VERBATIM, TokenizedTexts
from shelfcast.sources.tables import require_columns

ID_BYTES = 4

_CACHE_BYTES = 64 << 20

# Latin-1 letters and trailing punctuation. Normalization and pre-tokenization dominate tokenizer runtime. For words
# made of these letters both can be precomputed per letter, so such words are passed directly to the tokenizer's model.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_CLOSING_MARKS = ".,;:!?"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (32-bit, little-endian) for each piece.

    ``end_id`` is appended to each document's token ids. Documents with more than ``capacity`` ids are split into
    full-size pieces and a remainder. A null or empty text yields one piece containing only ``end_id``. Rows are
    processed independently, so duplicate rows and null ids need no special handling. Long texts are not truncated.
    Only ``doc_id`` and ``text`` are read.

    ``by_word`` requires a tokenizer that discards whitespace and splits on whitespace and punctuation. Each distinct
    word is then tokenized once per worker and cached, which produces the same ids several times faster.
    """
    require_columns(docs, ["doc_id", "text"])
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word:
        _require_word_tokenizer(tokenizer_json)
    encoder = share(
        docs.sparkSession,
        (CachedWordEncoder if by_word else TextEncoder)(tokenizer_json),
    )
    return map_texts(
        docs.select(doc_id(), valid_text_bytes().alias("data")),
        partial(_encode_pieces, encoder, capacity, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


class TextEncoder:
    """An encoder that loads its tokenizer lazily on first use."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text."""
        encodings = (
            self.tokenizer.encode(text.decode(), add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [_pack_ids(encoding.ids) for encoding in encodings]


class CachedWordEncoder(TextEncoder):
    """An encoder that caches token ids per word. When broadcast, the cache persists for the worker's lifetime."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text."""
        words = TokenizedTexts.split(texts, VERBATIM)
        sep = pa.scalar(b"", pa.large_binary())
        vocabulary, indices = words.distinct()
        word_parts = pa.concat_arrays(
            self._divide(vocabulary.cast(pa.large_string()))
        ).dictionary_encode()
        ids = self._ids_of(word_parts.dictionary).take(word_parts.indices)
        ids_by_word = pc.binary_join_element_wise(
            ids[: len(vocabulary)], ids[len(vocabulary) :], sep
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(words.bounds, ids_by_word.take(indices)), sep
        ).to_pylist()

    def _divide(self, words: pa.Array) -> list[pa.Array]:
        """Split plain words into letters and trailing punctuation. Other words stay intact, with an empty suffix."""
        is_plain = pc.match_substring_regex(
            words, f"^[{_PLAIN_LETTERS}]+[{_CLOSING_MARKS}]*$"
        )
        letters = pc.ascii_rtrim(words, _CLOSING_MARKS)
        if self._spellings[ord("A")] == self._spellings[ord("a")]:
            letters = pc.ascii_lower(letters)
        return [
            pc.if_else(is_plain, letters, words),
            pc.if_else(is_plain, pc.utf8_ltrim(words, _PLAIN_LETTERS), ""),
        ]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, tokenizing and caching any cache misses."""
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            self._words, self._ids = (
                self._words[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(cache_misses)])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        model = self.tokenizer.model
        translation_table = self._spellings
        plain_mask = pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        ids = (
            (
                [
                    token.id
                    for token in model.tokenize(word.translate(translation_table))
                ]
                if is_plain
                else self.tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word, is_plain in zip(
                words.to_numpy(zero_copy_only=False), plain_mask.tolist(), strict=True
            )
        )
        return pa.array(map(_pack_ids, ids), pa.large_binary())

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from each plain letter to its normalized, pre-tokenized form."""
        normalizer = self.tokenizer.normalizer
        splitter = self.tokenizer.pre_tokenizer
        normalized = (
            map(normalizer.normalize_str, _PLAIN_LETTERS)
            if normalizer
            else _PLAIN_LETTERS
        )
        pre_tokenized = (
            (splitter.pre_tokenize_str(letter)[0][0] for letter in normalized)
            if splitter
            else normalized
        )
        return dict(zip(map(ord, _PLAIN_LETTERS), pre_tokenized, strict=True))


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _require_word_tokenizer(tokenizer_json: str) -> None:
    cases = (
        f"Word{mark} word{mark}{mark} it's 42{space}"
        for mark in _CLOSING_MARKS
        for space in string.whitespace
    )
    probe = pa.array(
        [f" {_PLAIN_LETTERS}  {' '.join(_PLAIN_LETTERS)} {''.join(cases)}".encode()]
    )
    if CachedWordEncoder(tokenizer_json).encode(probe) != TextEncoder(
        tokenizer_json
    ).encode(probe):
        raise ValueError(
            "by_word needs a tokenizer that ends its tokens at white space and punctuation"
        )


def _encode_pieces(
    encoder: Broadcast[TextEncoder], capacity: int, end_id: int, batch: pa.RecordBatch
) -> Columns:
    packed_end_id = _pack_ids([end_id])
    max_piece_bytes = capacity * ID_BYTES
    row_indices, piece_indices, pieces = [], [], []
    for row_idx, tokens in enumerate(encoder.value.encode(batch["data"])):
        ids = tokens + packed_end_id
        for piece_idx, start in enumerate(range(0, len(ids), max_piece_bytes)):
            row_indices.append(row_idx)
            piece_indices.append(piece_idx)
            pieces.append(ids[start : start + max_piece_bytes])
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "piece": piece_indices,
        "start": [piece_idx * capacity for piece_idx in piece_indices],
        "length": [len(piece) // ID_BYTES for piece in pieces],
        "ids": pieces,
    }
