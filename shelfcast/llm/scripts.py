"""Word tokenization for any script, including non-ASCII punctuation and scripts written without spaces."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.batches import sizes_to_offsets, expand_ranges
from shelfcast.llm.words import TokenizedTexts

_IN_WORD, _SEPARATOR, _UNSPACED = range(3)

# Unicode character name prefixes of scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    "CJK",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)


def split_any_script(
    texts: pa.Array, rule: bytes, with_ngrams: bool = False
) -> TokenizedTexts:
    """Tokenize valid UTF-8 like ``TokenizedTexts.split``, also splitting on non-ASCII punctuation and whitespace.

    With ``with_ngrams``, unspaced scripts and pictographs are tokenized into character unigrams and bigrams.
    """
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    text_offsets = sizes_to_offsets(pc.binary_length(texts))
    starts = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
    characters = _gather_byte_ranges(data, starts, sizes).dictionary_encode()
    char_classes = np.array(
        [
            _classify_character(char.decode())
            for char in characters.dictionary.to_pylist()
        ],
        int,
    )[characters.indices]
    is_unspaced = (char_classes == _UNSPACED) & with_ngrams
    is_delimiter = (char_classes == _SEPARATOR) | is_unspaced

    space_delimited = data.copy()
    space_delimited[expand_ranges(starts[is_delimiter], sizes[is_delimiter])[1]] = ord(
        " "
    )
    tokens = TokenizedTexts.split(_binary_array(space_delimited, text_offsets), rule)
    if not is_unspaced.any():
        return tokens

    starts = starts[is_unspaced]
    sizes = sizes[is_unspaced]
    bigram_idx = np.flatnonzero(
        (starts[1:] == (starts + sizes)[:-1]) & ~np.isin(starts[1:], text_offsets)
    )
    starts = np.append(starts, starts[bigram_idx])
    sizes = np.append(sizes, sizes[bigram_idx] + sizes[bigram_idx + 1])
    values = pa.concat_arrays([tokens.values, _gather_byte_ranges(data, starts, sizes)])
    starts = np.append(tokens.starts + text_offsets[tokens.owners()], starts)
    sizes = np.append(tokens.sizes, sizes)
    order = np.argsort(starts, kind="stable")
    token_offsets = np.searchsorted(starts[order], text_offsets)
    return TokenizedTexts(
        values.take(order),
        starts[order] - np.repeat(text_offsets[:-1], np.diff(token_offsets)),
        sizes[order],
        token_offsets,
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if (
        category[0] in "PZ"
        or category in ("Cc", "Sc", "Sm")
        or character == "\N{ZERO WIDTH SPACE}"
    ):
        return _SEPARATOR
    return (
        _UNSPACED
        if category == "So"
        or unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
        else _IN_WORD
    )


def _gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return _binary_array(data[expand_ranges(starts, sizes)[1]], sizes_to_offsets(sizes))


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
