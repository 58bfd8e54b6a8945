"""Exact substring deduplication with run-length indexes.

A *window* is a substring of ``min_length`` bytes. A byte is repeated if it lies in a window that also occurs elsewhere,
in the same document or another. The corpus is too large for a single index, so it is sharded by content:

1. Each window is assigned an *anchor*, a shorter substring selected by content alone. Consecutive windows with the
   same anchor form a *passage*. Equal windows lie in passages with equal anchors, so a passage whose anchor occurs
   once cannot match, and its text is never shuffled.
2. Identical passages are deduplicated and counted, keyed by the 64-bit hashes of the anchor and the passage.
3. Passages are partitioned into shards by anchor. Each shard builds a run-length index and streams its passages
   through it; a matching statistic of ``min_length`` or more marks a window as repeated.
4. An anchor with too many distinct passages for one shard is split by repeating from step 1 with longer anchors.
   The final pass uses whole windows as anchors, which eliminates any remaining skew.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, length, lit, struct

from shelfcast.llm.batches import (
    Columns,
    sizes_to_offsets,
    map_groups,
    map_texts,
    run_bounds,
    take_columns,
)
from shelfcast.llm.hashing import GOLDEN_GAMMA, minimizers
from shelfcast.llm.rows import (
    ROW_KEY,
    doc_id,
    to_keyed_texts,
    materialise,
    text_bytes,
    join_findings,
)
from shelfcast.llm.run_length_index import RunLengthIndex
from shelfcast.llm.spans import remove_byte_spans, read_spans, remove_document_spans

MIN_LENGTH = 200
PASSAGES_PER_ANCHOR = 1000

_SHARD_BYTES = 1 << 19
_WINDOWS_PER_BATCH = 1 << 15
_PERIODIC_WINDOWS = 1024

# A text is a document or, in passes with longer anchors, a passage that starts ``offset`` bytes into the document.
_TEXT_KEY = [*ROW_KEY, "offset"]
_PASSAGE_SCHEMA = "id_key long, text_key long, offset long, start long, end long, anchor long, digest long, places int"
_MATCH_SPAN_SCHEMA = "id_key long, text_key long, start long, end long"


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    passages_per_anchor: int = PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, maximal repeated byte ``spans`` and remaining bytes (``kept``).

    Every occurrence is marked, including the first, and occurrences may overlap. Matches never cross documents. Null
    text is treated as empty, and texts under ``min_length`` bytes have no spans. Duplicate rows count as separate
    occurrences; null or duplicate ids have no effect. ``passages_per_anchor`` limits task memory without affecting
    the result. A very long text is split into passages by a single task and searched in full. Only ``doc_id`` and
    ``text`` are read.
    """
    spans = _collect_spans_by_document(docs, min_length, passages_per_anchor)
    data = text_bytes("row.text")
    n_bytes = length(data).cast("long")
    return (
        join_findings(docs.select(doc_id(), "text"), spans)
        .select(
            "row.doc_id",
            n_bytes.alias("n_bytes"),
            remove_byte_spans(data, col("spans")).alias("cut"),
        )
        .select("doc_id", "n_bytes", "cut.spans", "cut.kept")
    )


def remove_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    passages_per_anchor: int = PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Return the documents with the spans from ``find_repeated_spans`` removed from ``text``.

    Partially repeated characters are removed entirely. Documents left with only whitespace are dropped. Documents
    without spans, including those with null or empty text, are returned unchanged.
    """
    return remove_document_spans(
        docs, _collect_spans_by_document(docs, min_length, passages_per_anchor)
    )


def _collect_spans_by_document(
    docs: DataFrame, min_length: int, passages_per_anchor: int
) -> DataFrame:
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = to_keyed_texts(docs).withColumn("offset", lit(0).cast("long"))
    span_dfs = []
    doc_span_cols = [
        (col("offset") + col(name)).alias(name) for name in ("start", "end")
    ]
    for anchor_length in sorted(
        {-(-min_length // 3), min_length - min_length // 12, min_length}
    ):
        passages = _find_passages_with_repeated_anchor(texts, min_length, anchor_length)
        distinct_passages = materialise(_deduplicate_passages(passages))
        duplicates = distinct_passages.where(col("copies") > 1)
        span_dfs.append(
            passages.join(duplicates, ["anchor", "digest"], "left_semi").select(
                *ROW_KEY, *doc_span_cols
            )
        )

        unresolved = materialise(
            read_spans(texts, _find_unresolved_passages(distinct_passages), _TEXT_KEY)
        )
        unresolved = unresolved.withColumn("offset", col("offset") + col("start"))
        is_skewed = (col("variants") > passages_per_anchor) & lit(
            anchor_length < min_length
        )
        shards = unresolved.where(~is_skewed).select("anchor", *_TEXT_KEY, "data")
        matches = map_groups(
            shards,
            ["anchor"],
            partial(_find_long_match_spans, min_length),
            _MATCH_SPAN_SCHEMA,
            _SHARD_BYTES,
        )
        span_dfs.append(materialise(matches))
        texts = unresolved.where(is_skewed).select(*_TEXT_KEY, "data")
        if texts.isEmpty():
            break
    spans = collect_list(struct("start", "end")).alias("spans")
    return materialise(reduce(DataFrame.union, span_dfs).groupBy(*ROW_KEY).agg(spans))


def _find_passages_with_repeated_anchor(
    texts: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Return the positions and hashes of passages whose anchor occurs more than once."""
    passages = materialise(
        map_texts(
            texts,
            partial(_extract_passages, min_length, anchor_length),
            _PASSAGE_SCHEMA,
        )
    )
    repeated_anchors = (
        passages.groupBy("anchor")
        .agg(F.sum("places").alias("places"))
        .where(col("places") > 1)
    )
    return materialise(
        passages.drop("places").join(
            materialise(repeated_anchors), "anchor", "left_semi"
        )
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    first_occurrence = F.min(struct(*_TEXT_KEY, "start", "end")).alias("first")
    deduplicated = passages.groupBy("anchor", "digest").agg(
        count("*").alias("copies"), first_occurrence
    )
    return deduplicated.select("anchor", "digest", "copies", "first.*")


def _find_unresolved_passages(distinct_passages: DataFrame) -> DataFrame:
    """Return all passages of anchors that have a non-duplicated passage, with the count per anchor as ``variants``."""
    anchor_stats = distinct_passages.groupBy("anchor").agg(
        count("*").alias("variants"), F.min("copies").alias("fewest")
    )
    unresolved = distinct_passages.join(
        materialise(anchor_stats.where(col("fewest") == 1)), "anchor"
    )
    return unresolved.select("anchor", "variants", *_TEXT_KEY, "start", "end")


def _extract_passages(
    min_length: int, anchor_length: int, batch: pa.RecordBatch
) -> Columns:
    texts = batch["data"].to_pylist()
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    starts, anchor_starts = _find_anchor_changes(
        data, offsets, min_length, anchor_length
    )
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data))[: len(starts)] + min_length - 1,
        offsets[text_idx + 1],
    )
    is_valid = ends - starts >= min_length
    starts = starts[is_valid]
    ends = ends[is_valid]
    text_idx = text_idx[is_valid]
    anchor_starts = anchor_starts[is_valid]
    anchors = _hash_ranges(data, anchor_starts, anchor_starts + anchor_length)

    # In periodic text the anchor position advances every few bytes while its value stays the same. Merge such passages.
    blocks = (starts - offsets[text_idx]) // _PERIODIC_WINDOWS
    runs = reduce(np.union1d, map(run_bounds, (anchors, text_idx, blocks)))
    starts = starts[runs[:-1]]
    ends = ends[runs[1:] - 1]
    text_idx = text_idx[runs[:-1]]
    return {
        **take_columns(batch, _TEXT_KEY, text_idx),
        "start": starts - offsets[text_idx],
        "end": ends - offsets[text_idx],
        "anchor": anchors[runs[:-1]],
        "digest": _hash_ranges(data, starts, ends),
        "places": np.diff(runs),
    }


def _find_anchor_changes(
    data: bytes, offsets: np.ndarray, min_length: int, anchor_length: int
) -> np.ndarray:
    """Return the window and anchor start positions wherever a text begins or a new anchor is selected.

    A window's anchor is its minimizer: the candidate whose first eight bytes have the lowest hash.
    """
    prefixes = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    anchor_mask = np.uint64((1 << 8 * min(8, anchor_length)) - 1)
    n_candidates = min_length - anchor_length + 1
    n_windows = len(data) - min_length + 1
    results = [np.empty((2, 0), np.int64)]
    for start in range(0, n_windows, _WINDOWS_PER_BATCH):
        end = min(start + _WINDOWS_PER_BATCH, n_windows)
        anchor_starts = (
            minimizers(
                (prefixes[start : end + n_candidates - 1] & anchor_mask)
                * np.uint64(GOLDEN_GAMMA),
                n_candidates,
            )
            + start
        )
        is_boundary = anchor_starts != np.append(
            results[-1][1, -1] if start else -1, anchor_starts[:-1]
        )
        is_boundary[offsets[slice(*np.searchsorted(offsets, (start, end)))] - start] = (
            True
        )
        if is_boundary.any():
            results.append(
                np.stack(
                    (np.flatnonzero(is_boundary) + start, anchor_starts[is_boundary])
                )
            )
    return np.concatenate(results, axis=1)


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    substrings = map(data.__getitem__, map(slice, starts.data, ends.data))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, substrings), np.uint64, len(starts)
    ).view(np.int64)


def _find_long_match_spans(
    min_length: int, shard: pa.RecordBatch, _anchor_bounds: np.ndarray
) -> Columns:
    passages = shard["data"].to_pylist()
    offsets = sizes_to_offsets([len(passage) for passage in passages])
    index = RunLengthIndex(np.frombuffer(b"".join(passages), np.uint8), offsets)
    windows = np.flatnonzero(index.matching_statistics() >= min_length)
    passage_idx = np.searchsorted(offsets, windows, "right") - 1
    runs = run_bounds(windows + passage_idx - np.arange(len(windows)))
    first_windows = windows[runs[:-1]]
    last_windows = windows[runs[1:] - 1]
    passage_idx = passage_idx[runs[:-1]]
    shifts = shard["offset"].to_numpy()[passage_idx] - offsets[passage_idx]
    return {
        **take_columns(shard, ROW_KEY, passage_idx),
        "start": first_windows + shifts,
        "end": last_windows + shifts + min_length,
    }
