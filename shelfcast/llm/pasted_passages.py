"""The paragraph deduplication step that finds verbatim passages not aligned with paragraph boundaries.

A *window* is a run of ``size`` words. Its *anchor* is its MinHash: the minimum hash of its shingles of half that size.
Consecutive windows that select the same shingle form an *excerpt*. Identical windows have the same anchor, so:

1. An excerpt with a unique anchor contains no duplicate windows.
2. Among excerpts with identical words, all but the first are removed entirely.
3. The remaining excerpts collide if they share an anchor. Only these are reread and compared window by window.

A pasted passage is therefore removed from its first word to its last, and repeats shorter than a window are kept.
"""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    monotonically_increasing_id,
    struct,
)

from shelfcast.llm.batches import (
    sizes_to_offsets,
    expand_ranges,
    build_struct_lists,
    run_bounds,
    make_text_udf,
)
from shelfcast.llm.hashing import minimizers, range_hashes
from shelfcast.llm.rows import ROW_KEY, materialise
from shelfcast.llm.words import ALPHANUMERIC, TokenizedTexts

LOCATION_COLUMNS = [*ROW_KEY, "start", "end"]
EXCERPTS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, anchor: bigint, digest: bigint>>"
)

_WINDOWS_SCHEMA = "array<struct<start: bigint, end: bigint, digest: bigint>>"
_CONTENT_KEY = ["anchor", "digest"]
_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))


def extract_excerpts(
    texts: pa.Array, words: TokenizedTexts, hashes: np.ndarray, size: int
) -> pa.ListArray:
    """Return each text's excerpts as ``EXCERPTS_SCHEMA``, given the tokenized texts and their word hashes."""
    text_indices = words.owners()
    shingle_words = (size + 1) // 2
    shingle_starts = np.arange(len(hashes) - shingle_words + 1)
    shingles = range_hashes(hashes, shingle_starts, shingle_starts + shingle_words)
    end_text_indices = text_indices[size - 1 :]
    window_starts = np.flatnonzero(
        text_indices[: len(end_text_indices)] == end_text_indices
    )
    anchor_indices = minimizers(shingles, size - shingle_words + 1)[window_starts]

    bounds = run_bounds(anchor_indices)
    word_starts = window_starts[bounds[:-1]]
    word_ends = window_starts[bounds[1:] - 1] + size
    fields = {
        "start": words.starts[word_starts],
        "end": _word_ends_with_punctuation(texts, words, word_ends - 1),
        "anchor": shingles[anchor_indices[bounds[:-1]]].view(np.int64),
        "digest": range_hashes(hashes, word_starts, word_ends).view(np.int64),
    }
    return build_struct_lists(fields, text_indices[word_starts], len(texts))


def deduplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    """Return the excerpts that may contain duplicate text, with their ``LOCATION_COLUMNS`` and ``anchor``.

    An exact duplicate has the first occurrence's location as ``kept``. An excerpt that collides with a different one
    has a ``rank`` in corpus order instead. Every step is a partial aggregate or a join that Spark can split, so a
    passage can occur in any number of documents.
    """
    candidates = materialise(_filter_shared_anchors(excerpts))
    distinct = materialise(
        candidates.groupBy(*_CONTENT_KEY).agg(
            F.min(struct(*LOCATION_COLUMNS)).alias("kept")
        )
    )
    duplicates = candidates.join(distinct, _CONTENT_KEY).where(
        struct(*LOCATION_COLUMNS) != col("kept")
    )
    colliding = _filter_shared_anchors(distinct.select("anchor", "kept.*"))
    ranked = materialise(
        colliding.orderBy(*LOCATION_COLUMNS).withColumn(
            "rank", monotonically_increasing_id()
        )
    )
    return duplicates.drop("digest").unionByName(ranked, allowMissingColumns=True)


def find_shared_windows(colliding: DataFrame, size: int) -> DataFrame:
    """Return the span each excerpt shares with an earlier excerpt, with the earlier one's location as ``kept``.

    ``colliding`` is a materialised table of the excerpts that have a ``rank``, with their bytes as ``data``.
    """
    windows_udf = make_text_udf(partial(_extract_windows, size), _WINDOWS_SCHEMA)
    excerpt_windows = materialise(
        colliding.select("rank", "anchor", windows_udf("data").alias("windows"))
    )
    windows = excerpt_windows.select("rank", "anchor", inline("windows"))

    counts = windows.groupBy(*_CONTENT_KEY).agg(
        F.min("rank").alias("first"), count("*").alias("uses")
    )
    duplicates = windows.join(
        materialise(counts.where(col("uses") > 1)), _CONTENT_KEY
    ).where(col("rank") > col("first"))
    # All windows of an excerpt overlap at its anchor, so the windows two excerpts share form a contiguous span.
    spans = duplicates.groupBy("rank", "first").agg(
        F.min("start").alias("low"), F.max("end").alias("high")
    )
    originals = colliding.select(
        col("rank").alias("first"), struct(*LOCATION_COLUMNS).alias("kept")
    )
    start = col("start") + col("low")
    end = col("start") + col("high")
    located_spans = (
        materialise(spans)
        .join(colliding.select("rank", *LOCATION_COLUMNS), "rank")
        .join(originals, "first")
    )
    return located_spans.select(
        *ROW_KEY, start.alias("start"), end.alias("end"), "kept"
    )


def _filter_shared_anchors(excerpts: DataFrame) -> DataFrame:
    shared_anchors = (
        excerpts.groupBy("anchor").count().where(col("count") > 1).select("anchor")
    )
    return excerpts.join(materialise(shared_anchors), "anchor", "left_semi")


def _extract_windows(size: int, excerpts: pa.Array) -> pa.ListArray:
    words = TokenizedTexts.split(excerpts, ALPHANUMERIC)
    excerpt_indices, window_starts = expand_ranges(
        words.bounds[:-1], words.counts() - size + 1
    )
    fields = {
        "start": words.starts[window_starts],
        "end": _word_ends_with_punctuation(excerpts, words, window_starts + size - 1),
        "digest": range_hashes(
            words.hashes(), window_starts, window_starts + size
        ).view(np.int64),
    }
    return build_struct_lists(fields, excerpt_indices, len(excerpts))


def _word_ends_with_punctuation(
    texts: pa.Array, words: TokenizedTexts, word_indices: np.ndarray
) -> np.ndarray:
    """Return each selected word's end offset within its text, including any trailing ASCII punctuation."""
    is_punct = np.frombuffer(
        b" ".join([*texts.to_pylist(), b""]).translate(_IS_PUNCTUATION), bool
    )
    text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)[
        np.searchsorted(words.bounds, word_indices, "right") - 1
    ]
    ends = text_starts + words.starts[word_indices] + words.sizes[word_indices]
    has_trailing_punct = is_punct[ends]
    punct_ends = np.flatnonzero(is_punct[:-1] > is_punct[1:]) + 1
    ends[has_trailing_punct] = punct_ends[
        np.searchsorted(punct_ends, ends[has_trailing_punct])
    ]
    return ends - text_starts
