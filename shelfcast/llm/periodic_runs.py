"""Detect and collapse consecutively repeated text, as found in degenerate model output and spam.

A *run* is a maximal span of words in which words one *period* apart are identical, and which contains its smallest
period at least twice. Words are separated by ASCII whitespace and compared exactly.

Each document is searched independently and in full, for periods of any length, so no shuffle is needed. A very long
text is processed by one task, using memory proportional to its length. Null and empty texts have no words and no runs.
Duplicate rows and null ids get no special handling, and an empty table gives an empty result.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shelfcast.llm.batches import Columns, build_struct_lists, map_texts, make_text_udf
from shelfcast.llm.rows import doc_id, text_bytes
from shelfcast.llm.suffix_array import add_terminators
from shelfcast.llm.suffix_classes import periodic_runs
from shelfcast.llm.words import VERBATIM, TokenizedTexts
from shelfcast.sources.tables import require_columns

MIN_RUN_WORDS = 12

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_dropped long, runs array<struct<start: long, length: long, period: long>>, "
    "collapsed binary"
)


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all ``runs`` of at least ``min_words`` words, sorted by ``start`` and period.

    Word positions are zero-based, and runs may overlap or be nested. A word is dropped if it falls after the first
    period of any run containing it; ``n_dropped`` counts these words, and ``collapsed`` joins the rest with single
    spaces. Only the ``doc_id`` and ``text`` columns are read.
    """
    require_columns(docs, ["doc_id", "text"])
    report = map_texts(
        docs.select(doc_id(), text_bytes().alias("data")),
        partial(_build_run_report, min_words),
        _RESULT_SCHEMA,
    )
    return report.withColumn("collapsed", col("collapsed").cast("string"))


def remove_periodic_repeats(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Return the documents with each run truncated to its first period.

    The whitespace before a dropped word is removed with it. Everything else is unchanged, including null texts and
    all other columns.
    """
    require_columns(docs, ["text"])
    cleaned_text = make_text_udf(partial(_remove_repeats, min_words), "binary")(
        text_bytes()
    )
    return docs.withColumn(
        "text", when(col("text").isNotNull(), cleaned_text.cast("string"))
    )


class _PeriodicRuns(NamedTuple):
    """The runs in a batch of texts. ``is_dropped`` has one entry per word; ``owners`` and ``fields`` one per run."""

    words: TokenizedTexts
    is_dropped: np.ndarray
    owners: np.ndarray
    fields: Columns


def _find_runs(texts: pa.Array, min_words: int) -> _PeriodicRuns:
    words = TokenizedTexts.split(texts, VERBATIM)
    vocabulary, word_ids = words.distinct()
    # Give each text a disjoint symbol range so that suffixes of different texts never share a prefix.
    symbols, bounds = add_terminators(
        words.owners() * len(vocabulary) + word_ids + 1, words.bounds
    )
    positions, lengths, periods = periodic_runs(symbols, min_words).T
    text_indices = np.searchsorted(bounds, positions, "right") - 1

    starts = positions - text_indices
    size = len(word_ids) + 1
    coverage = np.cumsum(
        np.bincount(starts + periods, minlength=size)
        - np.bincount(starts + lengths, minlength=size)
    )
    fields = {
        "start": positions - bounds[text_indices],
        "length": lengths,
        "period": periods,
    }
    return _PeriodicRuns(words, coverage[:-1] > 0, text_indices, fields)


def _build_run_report(min_words: int, batch: pa.RecordBatch) -> Columns:
    runs = _find_runs(batch["data"], min_words)
    retained_words = runs.words.where(~runs.is_dropped)
    separator = pa.scalar(b" ", pa.large_binary())
    return {
        "doc_id": batch["doc_id"],
        "n_words": runs.words.counts(),
        "n_dropped": runs.words.counts() - retained_words.counts(),
        "runs": build_struct_lists(runs.fields, runs.owners, len(batch)),
        "collapsed": pc.binary_join(
            pa.LargeListArray.from_arrays(retained_words.bounds, retained_words.values),
            separator,
        ),
    }


def _remove_repeats(min_words: int, texts: pa.Array) -> list[bytes]:
    runs = _find_runs(texts, min_words)
    results = texts.to_pylist()
    ends = runs.words.starts + runs.words.sizes
    for text_index in np.unique(runs.owners):
        word_slice = slice(*runs.words.bounds[text_index : text_index + 2])
        keep_mask = np.repeat(
            ~runs.is_dropped[word_slice], np.diff(ends[word_slice], prepend=0)
        )
        text = results[text_index]
        results[text_index] = (
            np.frombuffer(text, np.uint8, len(keep_mask))[keep_mask].tobytes()
            + text[len(keep_mask) :]
        )
    return results
