"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every suffix of every
benchmark item is then looked up by binary search, giving its longest exact match in the shard and all occurrences of
its first ``window`` words. Tasks write the benchmark as blocks of bounded size, which every executor memory-maps and
searches against each shard's suffix array. The corpus is therefore read once and never shuffled.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shelfcast.llm.batches import (
    Columns,
    expand_ranges,
    flat_map_texts,
    build_struct_lists,
    map_texts,
    make_text_udf,
)
from shelfcast.llm.mapped_files import open_mapped, publish_groups
from shelfcast.llm.rows import doc_id, key_to_doc_id, to_keyed_texts, text_bytes
from shelfcast.llm.spans import covered_length
from shelfcast.llm.suffix_array import suffix_array, add_terminators
from shelfcast.llm.words import ALPHANUMERIC, TokenizedTexts
from shelfcast.sources.tables import require_columns

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

_BYTES_PER_ITEM = 16
_MATCHES_SCHEMA = "doc_id long, n_words long, matches array<struct<start: long, end: long, item_id: {}>>"
_LONGEST_MATCH_SCHEMA = (
    "item_id {}, item_word long, length long, id_key long, doc_word long"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's overlap with the benchmark items (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. The output columns are
    ``doc_id``, ``n_words``, ``matches`` (per item, the maximal word spans covered by its windows), ``n_hit`` (the
    number of words in any match), the sorted matching ``item_ids``, and ``contaminated``.

    Null texts have no words and match nothing. Duplicate documents each get a row. A duplicate ``item_id`` is listed
    once; a null one still produces matches but is omitted from ``item_ids``. A very long text gets its own shard. No
    other columns are read.
    """
    require_columns(docs, ["doc_id", "text"])
    match_fn = partial(
        _find_window_matches, _publish_blocks(benchmark, window, block_bytes)
    )
    matches = map_texts(
        docs.select(doc_id(), text_bytes().alias("data")),
        match_fn,
        _format_schema(_MATCHES_SCHEMA, benchmark),
    )
    return matches.withColumn("matches", sort_array(array_distinct("matches"))).select(
        "doc_id",
        "n_words",
        "matches",
        covered_length(col("matches")).alias("n_hit"),
        sort_array(array_distinct(array_compact("matches.item_id"))).alias("item_ids"),
        (size("matches") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns. Null and empty texts are kept."""
    require_columns(docs, ["text"])
    is_clean = make_text_udf(
        partial(_compute_clean_mask, _publish_blocks(benchmark, window, block_bytes)),
        "boolean",
    )
    return docs.where(is_clean(text_bytes()))


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each benchmark suffix's longest exact match in the corpus, for tuning the window or auditing leakage.

    ``item_id`` and ``item_word`` identify the suffix, ``length`` is the match length in words, and ``doc_id`` and
    ``doc_word`` locate one occurrence. Word offsets are 0-based. Suffixes whose first word never occurs are omitted.
    """
    match_fn = partial(
        _find_longest_shard_matches,
        _publish_blocks(benchmark, WINDOW_WORDS, block_bytes),
    )
    matches = flat_map_texts(
        to_keyed_texts(docs), match_fn, _format_schema(_LONGEST_MATCH_SCHEMA, benchmark)
    )
    best_match = F.min(
        struct((-col("length")).alias("shortfall"), "id_key", "doc_word")
    ).alias("best")
    return (
        matches.groupBy("item_id", "item_word")
        .agg(best_match)
        .select(
            "item_id",
            "item_word",
            (-col("best.shortfall")).alias("length"),
            key_to_doc_id(col("best.id_key")).alias("doc_id"),
            "best.doc_word",
        )
    )


class _BenchmarkSuffixes(NamedTuple):
    """A benchmark block encoded as word ids. The last four arrays have one entry per suffix."""

    item_ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    item_words: np.ndarray
    window_sizes: np.ndarray


class _SearchResult(NamedTuple):
    """Per benchmark suffix: the longest match's length and suffix array row, and the row range matching its window."""

    longest: np.ndarray
    longest_rows: np.ndarray
    window_rows: np.ndarray
    window_counts: np.ndarray


class _CorpusShard:
    """A suffix array over one shard of documents.

    Words outside the benchmark vocabulary can never match, so they are encoded as terminators, like document ends.
    """

    def __init__(self, texts: pa.Array, block_names: Sequence[str]) -> None:
        words = TokenizedTexts.split(texts, ALPHANUMERIC)
        self.blocks = list(map(_open_block, block_names))
        self.n_words = words.counts()
        vocabulary, word_ids = words.distinct()
        in_benchmark = np.zeros(len(vocabulary), bool)
        for block in self.blocks:
            in_benchmark |= pc.is_in(vocabulary, block.vocabulary).to_numpy(
                zero_copy_only=False
            )
        self._vocabulary = vocabulary.filter(in_benchmark)
        self._symbols, self._bounds = add_terminators(
            (np.cumsum(in_benchmark) * in_benchmark)[word_ids], words.bounds
        )
        self.suffixes = suffix_array(self._symbols)

    def search(self, block: _BenchmarkSuffixes) -> _SearchResult:
        """Binary search for all of a block's suffixes at once, narrowing their row ranges one word at a time."""
        shard_symbols = np.append(
            0,
            pc.index_in(block.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
            + 1,
        )
        result = _SearchResult(*np.zeros((4, len(block.starts)), int))
        active, depth = np.arange(len(block.starts)), 0
        low = np.zeros_like(active)
        high = np.full_like(active, len(self.suffixes))
        while len(active):
            targets = shard_symbols[block.symbols[block.starts[active] + depth]]
            low = self._first_row_from(targets, low, high, depth)
            high = self._first_row_from(targets + 1, low, high, depth)
            has_match = (targets != 0) & (low < high)
            active = active[has_match]
            low = low[has_match]
            high = high[has_match]
            depth = depth + 1
            result.longest[active], result.longest_rows[active] = depth, low
            is_full = block.window_sizes[active] == depth
            (
                result.window_rows[active[is_full]],
                result.window_counts[active[is_full]],
            ) = (low[is_full], (high - low)[is_full])
        return result

    def window_runs(
        self, block: _BenchmarkSuffixes
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Merge each item's matching windows into maximal spans and return their item ids, starts and ends."""
        result = self.search(block)
        windows = np.stack(
            (block.items, block.window_sizes, result.window_rows, result.window_counts)
        )
        items, sizes, first_rows, counts = np.unique(
            windows[:, result.window_counts > 0], axis=1
        )
        window_idx, rows = expand_ranges(first_rows, counts)
        order = np.lexsort((self.suffixes[rows], items[window_idx]))
        items = items[window_idx][order]
        starts = self.suffixes[rows][order]
        ends = starts + sizes[window_idx][order]

        is_span_start, is_span_end = np.ones((2, len(items)), bool)
        is_span_start[1:] = is_span_end[:-1] = (items[1:] != items[:-1]) | (
            starts[1:] > ends[:-1]
        )
        return (
            block.item_ids.take(items[is_span_start]),
            starts[is_span_start],
            ends[is_span_end],
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map shard positions to document indices and word offsets within those documents."""
        doc_idx = np.searchsorted(self._bounds, positions, "right") - 1
        return doc_idx, positions - self._bounds[doc_idx]

    def _first_row_from(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return each range's lower bound: the first row whose symbol at ``depth`` is at least the target."""
        low, high, active = low.copy(), high.copy(), np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self._symbols[self.suffixes[mid] + depth] < targets[active]
            low[active[is_below]], high[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            active = active[low[active] < high[active]]
        return low


def _publish_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> list[str]:
    """Publish the benchmark as block files and return their names. An empty placeholder item ensures at least one."""
    require_columns(benchmark, ["item_id", "text"])
    placeholder = benchmark.sparkSession.range(1).select(lit(None), lit(b""))
    items = (
        benchmark.select("item_id", text_bytes().alias("data"))
        .union(placeholder)
        .distinct()
    )
    n_blocks = (
        items.agg(F.sum(length("data") + _BYTES_PER_ITEM)).first()[0] // block_bytes + 1
    )
    blocks = items.groupBy(pmod(xxhash64("item_id", "data"), lit(n_blocks)))
    return publish_groups(blocks, partial(_build_block, window))


def _build_block(window: int, items: pa.Table) -> pa.Table:
    """Build the items' ``_BenchmarkSuffixes`` and return it as a single-row table of list columns."""
    words = TokenizedTexts.split(items["data"].combine_chunks(), ALPHANUMERIC)
    vocabulary, word_ids = words.distinct()
    symbols, bounds = add_terminators(word_ids + 1, words.bounds)
    item_idx, starts = expand_ranges(bounds[:-1], words.counts())
    word_offsets = starts - bounds[item_idx]
    item_sizes = words.counts()[item_idx]
    window_sizes = np.minimum(window, item_sizes)
    window_sizes[word_offsets + window_sizes > item_sizes] = 0
    block = _BenchmarkSuffixes(
        items["item_id"].combine_chunks(),
        vocabulary,
        symbols,
        starts,
        item_idx,
        word_offsets,
        window_sizes,
    )
    return pa.table(
        [pa.ListArray.from_arrays([0, len(values)], values) for values in block],
        block._fields,
    )


def _open_block(name: str) -> _BenchmarkSuffixes:
    item_ids, vocabulary, *numeric_arrays = (
        column.values for column in open_mapped(name).columns
    )
    return _BenchmarkSuffixes(
        item_ids, vocabulary, *(array.to_numpy() for array in numeric_arrays)
    )


def _format_schema(schema: str, benchmark: DataFrame) -> str:
    return schema.format(benchmark.schema["item_id"].dataType.simpleString())


def _find_window_matches(block_names: Sequence[str], batch: pa.RecordBatch) -> Columns:
    shard = _CorpusShard(batch["data"], block_names)
    item_ids, *span_bounds = zip(*map(shard.window_runs, shard.blocks))
    starts, ends = map(np.concatenate, span_bounds)
    order = np.argsort(starts)
    doc_idx, word_offsets = shard.locate(starts[order])
    item_ids = pa.concat_arrays(item_ids).take(order)
    fields = {
        "start": word_offsets,
        "end": word_offsets + (ends - starts)[order],
        "item_id": item_ids,
    }
    return {
        "doc_id": batch["doc_id"],
        "n_words": shard.n_words,
        "matches": build_struct_lists(fields, doc_idx, len(batch)),
    }


def _compute_clean_mask(block_names: Sequence[str], texts: pa.Array) -> np.ndarray:
    shard = _CorpusShard(texts, block_names)
    is_clean = np.ones(len(texts), bool)
    for _, starts, _ in map(shard.window_runs, shard.blocks):
        is_clean[shard.locate(starts)[0]] = False
    return is_clean


def _find_longest_shard_matches(
    block_names: Sequence[str], batch: pa.RecordBatch
) -> Iterator[Columns]:
    shard = _CorpusShard(batch["data"], block_names)
    for block in shard.blocks:
        result = shard.search(block)
        matched = np.flatnonzero(result.longest)
        doc_idx, word_offsets = shard.locate(
            shard.suffixes[result.longest_rows[matched]]
        )
        yield {
            "item_id": block.item_ids.take(block.items[matched]),
            "item_word": block.item_words[matched],
            "length": result.longest[matched],
            "id_key": batch["id_key"].take(doc_idx),
            "doc_word": word_offsets,
        }
