"""Exact and near-duplicate paragraph removal using MinHash LSH.

1. Extract paragraphs: lines, runs of short lines and whole short texts. Deduplicate those with identical words.
2. Distinct paragraphs become candidates if their MinHash signatures match in any band.
3. Link candidates if the exact Jaccard similarity of their shingles meets the threshold. Each is first compared with
   its bucket's pivot, which resolves a group of near-duplicates in linear time. Those that do not match the pivot
   are compared with the whole bucket, in tiles.
4. In each connected component, keep the paragraph that ends first and remove those that start after it.

A passage pasted into the middle of a line, or of a run of short lines, does not align with paragraph boundaries.
``pasted_passages`` detects these from the same scan, and their later occurrences are removed too.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from shelfcast.llm.batches import (
    Columns,
    sizes_to_offsets,
    build_struct_lists,
    map_texts,
    make_text_udf,
)
from shelfcast.llm.components import (
    EDGE_SCHEMA,
    with_component_aggregates,
    build_star_edges,
)
from shelfcast.llm.hashing import Banding, shingle_hashes
from shelfcast.llm.pasted_passages import (
    EXCERPTS_SCHEMA,
    LOCATION_COLUMNS,
    extract_excerpts,
    deduplicate_excerpts,
    find_shared_windows,
)
from shelfcast.llm.rows import (
    ROW_KEY,
    doc_id,
    key_to_doc_id,
    to_keyed_texts,
    materialise,
    materialise_result,
    text_bytes,
    join_findings,
)
from shelfcast.llm.spans import (
    covered_length,
    remove_byte_spans,
    read_spans,
    remove_document_spans,
)
from shelfcast.llm.tiles import compare_tile_pairs, assign_tile_pairs
from shelfcast.llm.words import ALPHANUMERIC, TokenizedTexts

_PARAGRAPHS_SCHEMA = "array<struct<start: bigint, end: bigint, digest: binary, n_words: bigint, bands: array<bigint>>>"
_DEDUP_UNITS_SCHEMA = f"id_key long, text_key long, paragraphs {_PARAGRAPHS_SCHEMA}, excerpts {EXCERPTS_SCHEMA}"
_END_SORT_KEY = [*ROW_KEY, "end", "start"]
_SCAN_BYTES = 1 << 20
_TYPICAL_WORDS = 256
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class ParagraphSettings:
    """Configuration for paragraph deduplication.

    A paragraph is a line, a run of consecutive lines under ``short_line_words`` words each, or a run of lines under
    ``min_words`` each. It needs ``min_words`` words in total, by default one shingle, since shorter ones recur by
    chance. A text too short to contain a passage also counts as one paragraph, even if it has just one word.

    Similarity is the Jaccard index of the sets of ``shingle_words``-word shingles. Bands are tuned, using at most
    ``max_hashes`` hashes, so that a pair exactly at ``min_similarity`` collides with probability ``recall``; more
    similar pairs are more likely to collide. Independently of paragraphs, every run of ``passage_words`` words that
    also starts at an earlier position is a duplicate. ``tile_rows`` limits task memory and does not affect the result.
    """

    min_words: int = 5
    shingle_words: int = 5
    min_similarity: float = 0.8
    recall: float = 0.99
    max_hashes: int = 64
    tile_rows: int = 1024
    passage_words: int = 50
    short_line_words: int = 25

    def __post_init__(self) -> None:
        if (
            min(
                self.min_words,
                self.shingle_words,
                self.tile_rows,
                self.passage_words,
                self.short_line_words,
            )
            < 1
        ):
            raise ValueError(
                "min_words, shingle_words, tile_rows, passage_words and short_line_words must be positive"
            )

    @property
    def banding(self) -> Banding:
        """The LSH banding tuned for these settings."""
        return Banding.tuned(self.min_similarity, self.recall, self.max_hashes)


def find_duplicate_paragraphs(
    docs: DataFrame, settings: ParagraphSettings = ParagraphSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, remaining ``text``, ``n_removed`` byte count and removed byte ``spans``.

    ``n_as_paragraphs`` counts the bytes in duplicate paragraphs, and ``n_as_passages`` those covered only by passages.

    The first member of each cluster is kept, ordered by id (nulls last) and then by position. Duplicates within a
    document are removed too. Null texts and texts without words are returned unchanged. Rows with the same id and
    text are treated as one document, and each gets the same result. A very long text is split into paragraphs by a
    single task and searched in full. No other column is read.
    """
    removal_result = remove_byte_spans(text_bytes("row.text"), col("spans"))
    paragraph_spans = sort_array(F.filter("spans", lambda span: span["is_paragraph"]))
    n_as_paragraphs = coalesce(covered_length(paragraph_spans), lit(0)).alias(
        "n_as_paragraphs"
    )
    return (
        join_findings(
            docs.select(doc_id(), "text"), _collect_spans_by_document(docs, settings)
        )
        .select(
            "row.doc_id",
            col("row.text").isNotNull().alias("has_text"),
            removal_result.alias("cut"),
            n_as_paragraphs,
        )
        .select(
            "doc_id",
            when(col("has_text"), col("cut.kept").cast("string")).alias("text"),
            covered_length(col("cut.spans")).alias("n_removed"),
            "cut.spans",
            "n_as_paragraphs",
        )
        .withColumn("n_as_passages", col("n_removed") - col("n_as_paragraphs"))
    )


def remove_duplicate_paragraphs(
    docs: DataFrame, settings: ParagraphSettings = ParagraphSettings()
) -> DataFrame:
    """Remove the spans reported by ``find_duplicate_paragraphs`` and drop documents that are left blank."""
    return remove_document_spans(docs, _collect_spans_by_document(docs, settings))


def find_paragraph_removals(
    docs: DataFrame, settings: ParagraphSettings = ParagraphSettings()
) -> DataFrame:
    """Return each removed paragraph or passage (``doc_id``, ``start``, ``end``) with its retained occurrence."""
    return _find_removals(docs, settings).select(
        key_to_doc_id(col("id_key")).alias("doc_id"),
        "start",
        "end",
        key_to_doc_id(col("kept.id_key")).alias("kept_doc_id"),
        col("kept.start").alias("kept_start"),
        col("kept.end").alias("kept_end"),
    )


def _collect_spans_by_document(
    docs: DataFrame, settings: ParagraphSettings
) -> DataFrame:
    spans = collect_set(struct("start", "end", "is_paragraph")).alias("spans")
    return materialise_result(
        docs.sparkSession,
        lambda: _find_removals(docs, settings).groupBy(*ROW_KEY).agg(spans),
    )


def _find_removals(docs: DataFrame, settings: ParagraphSettings) -> DataFrame:
    """Return each duplicate's ``LOCATION_COLUMNS``, its original's location as ``kept``, and ``is_paragraph``."""
    spark = docs.sparkSession
    texts = to_keyed_texts(docs)
    units = materialise(
        map_texts(
            texts,
            partial(_extract_dedup_units, settings, settings.banding),
            _DEDUP_UNITS_SCHEMA,
            _SCAN_BYTES,
        )
    )
    paragraphs, excerpts = (
        units.select(*ROW_KEY, inline(column)) for column in ("paragraphs", "excerpts")
    )
    excerpt_candidates = materialise_result(
        spark, lambda: deduplicate_excerpts(excerpts)
    )
    paragraph_candidates, bucket_members = _find_candidates(paragraphs)

    # Fetch the bytes of both colliding paragraphs and colliding excerpts in a single join.
    is_excerpt = col("rank").isNotNull()
    spans_to_read = paragraph_candidates.where(col("collisions") > 0).select(
        "node", "n_words", "first.*"
    )
    spans_to_read = spans_to_read.unionByName(
        excerpt_candidates.where(is_excerpt).drop("kept"), allowMissingColumns=True
    )
    colliding = materialise(read_spans(texts, spans_to_read, ROW_KEY))

    shared_spans = materialise_result(
        spark,
        lambda: find_shared_windows(
            colliding.where(is_excerpt), settings.passage_words
        ),
    )
    passages = (
        excerpt_candidates.where(~is_excerpt)
        .select(*LOCATION_COLUMNS, "kept")
        .unionByName(shared_spans)
    )
    edges = _link_similar_paragraphs(
        colliding.where(~is_excerpt), bucket_members, settings
    )
    duplicates = _find_non_first_occurrences(paragraphs, paragraph_candidates, edges)
    return duplicates.withColumn("is_paragraph", lit(True)).unionByName(
        passages.withColumn("is_paragraph", lit(False))
    )


def _find_candidates(paragraphs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct paragraphs with multiple ``copies`` or any ``collisions``, and the LSH bucket members."""
    shared_columns = (first(name).alias(name) for name in ("n_words", "bands"))
    deduplicated = paragraphs.groupBy("digest").agg(
        *shared_columns,
        count("*").alias("copies"),
        F.min(struct(*_END_SORT_KEY)).alias("first"),
    )
    nodes = materialise(deduplicated.withColumn("node", monotonically_increasing_id()))
    bucket_members = _get_bucket_members(nodes)
    collisions = bucket_members.groupBy("node").agg(count("*").alias("collisions"))
    candidates = nodes.drop("bands").join(collisions, "node", "left")
    return (
        materialise(candidates.where((col("copies") > 1) | (col("collisions") > 0))),
        bucket_members,
    )


def _find_non_first_occurrences(
    paragraphs: DataFrame, candidates: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the location of each paragraph after the first in its cluster, with the first's location as ``kept``.

    A run or a text can be similar to one of its own lines without duplicating it, so paragraphs that overlap ``kept``
    are retained.
    """
    clustered = with_component_aggregates(
        candidates.select("node", "digest", "copies", "first"),
        edges,
        F.min("first").alias("kept"),
        F.sum("copies").alias("members"),
    )
    repeated = clustered.where(col("members") > 1).select("digest", "kept")
    is_after_kept = struct(*ROW_KEY, col("start").alias("end")) >= col(
        "kept"
    ).dropFields("start")
    kept_location = struct(
        *(col("kept")[name].alias(name) for name in LOCATION_COLUMNS)
    )
    return (
        paragraphs.join(repeated, "digest")
        .where(is_after_kept)
        .select(*LOCATION_COLUMNS, kept_location.alias("kept"))
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of each non-singleton ``bucket``, with the bucket's ``size`` and its pivot as ``other``."""
    postings = nodes.select("node", explode("bands").alias("bucket"))
    buckets = postings.groupBy("bucket").agg(
        F.min("node").alias("other"), count("*").alias("size")
    )
    return materialise(
        postings.join(materialise(buckets.where(col("size") > 1)), "bucket")
    )


def _link_similar_paragraphs(
    colliding: DataFrame, bucket_members: DataFrame, settings: ParagraphSettings
) -> DataFrame:
    """Return edges that put every colliding pair that meets the similarity threshold in the same component."""
    shingle_sets_udf = make_text_udf(
        partial(_shingle_sets, settings.shingle_words), "array<bigint>"
    )
    shingles = materialise(
        colliding.select("node", shingle_sets_udf("data").alias("shingles"))
    )

    non_pivots = bucket_members.where(col("node") != col("other"))
    pairs = non_pivots.select("node", "other").distinct()
    pairs = pairs.join(shingles, "node").join(
        shingles.toDF("other", "other_shingles"), "other"
    )
    n_shared = size(array_intersect("shingles", "other_shingles"))
    similarity = n_shared / (size("shingles") + size("other_shingles") - n_shared)
    pivot_edges = materialise(
        pairs.where(similarity >= settings.min_similarity).select("node", "other")
    )

    tile_members = non_pivots.where(col("size") > 2)
    tile_members = tile_members.join(
        pivot_edges.withColumn("linked", lit(True)), ["node", "other"], "left"
    )
    tile_members = materialise(
        tile_members.join(colliding.select("node", "n_words"), "node").drop(
            "other", "size"
        )
    )
    row_weight = greatest(lit(1), col("n_words") / _TYPICAL_WORDS) / settings.tile_rows
    tile_pairs = assign_tile_pairs(
        tile_members, row_weight, settled=col("linked").isNotNull()
    ).join(shingles, "node")
    return pivot_edges.union(
        compare_tile_pairs(
            tile_pairs, partial(_link_tile_pair, settings.min_similarity), EDGE_SCHEMA
        )
    )


def _extract_dedup_units(
    settings: ParagraphSettings, banding: Banding, batch: pa.RecordBatch
) -> Columns:
    """Return each document's paragraphs with their band keys, and its excerpts."""
    words = TokenizedTexts.split(batch["data"], ALPHANUMERIC)
    hashes = words.hashes()
    text_indices = words.owners()
    word_starts, word_ends, byte_starts, byte_ends = _paragraph_ranges(
        batch["data"], words, text_indices, settings
    )

    band_keys = banding.keys(
        *shingle_hashes(hashes, word_starts, word_ends, settings.shingle_words)
    )
    hash_slices = map(
        hashes.data.__getitem__, map(slice, word_starts.tolist(), word_ends.tolist())
    )
    fields = {
        "start": byte_starts,
        "end": byte_ends,
        "digest": pa.array(map(xxhash.xxh3_128_digest, hash_slices), pa.binary()),
        "n_words": word_ends - word_starts,
        "bands": pa.ListArray.from_arrays(
            np.arange(len(band_keys) + 1) * banding.bands, band_keys.ravel()
        ),
    }
    return {
        **{name: batch[name] for name in ROW_KEY},
        "paragraphs": build_struct_lists(
            fields, text_indices[word_starts], batch.num_rows
        ),
        "excerpts": extract_excerpts(
            batch["data"], words, hashes, settings.passage_words
        ),
    }


def _paragraph_ranges(
    texts: pa.Array,
    words: TokenizedTexts,
    text_indices: np.ndarray,
    settings: ParagraphSettings,
) -> np.ndarray:
    """Return the word range and byte range of each paragraph, sorted by starting word index."""
    text_sizes = pc.binary_length(texts).to_numpy()
    word_counts = words.counts()
    text_ranges = np.stack(
        (words.bounds[:-1], words.bounds[1:], np.zeros_like(text_sizes), text_sizes)
    )
    lines = _line_ranges(texts, words, text_indices)
    runs = (
        _short_line_run_ranges(lines, text_indices, limit)
        for limit in (settings.min_words, settings.short_line_words)
    )
    segments = np.hstack((lines, *runs))
    is_short_text = (word_counts > 0) & (word_counts < settings.passage_words)
    ranges = np.hstack(
        (
            text_ranges[:, is_short_text],
            segments[:, segments[1] - segments[0] >= settings.min_words],
        )
    )
    return ranges[
        :,
        np.unique(ranges[0] * (len(text_indices) + 1) + ranges[1], return_index=True)[
            1
        ],
    ]


def _line_ranges(
    texts: pa.Array, words: TokenizedTexts, text_indices: np.ndarray
) -> np.ndarray:
    """Return the word range and byte range, including the line break, of each line that contains a word."""
    text_sizes = pc.binary_length(texts).to_numpy()
    text_starts = sizes_to_offsets(text_sizes + 1)
    joined = np.frombuffer(b"\n".join([*texts.to_pylist(), b""]), np.uint8)
    line_bounds = np.append(0, np.flatnonzero(joined == ord("\n")) + 1)
    word_bounds = np.searchsorted(words.starts + text_starts[text_indices], line_bounds)
    nonempty = np.flatnonzero(np.diff(word_bounds))
    line_to_text = text_indices[word_bounds[nonempty]]
    starts = line_bounds[nonempty] - text_starts[line_to_text]
    ends = line_bounds[nonempty + 1] - text_starts[line_to_text]
    return np.stack(
        (
            word_bounds[nonempty],
            word_bounds[nonempty + 1],
            starts,
            np.minimum(ends, text_sizes[line_to_text]),
        )
    )


def _short_line_run_ranges(
    lines: np.ndarray, text_indices: np.ndarray, limit: int
) -> np.ndarray:
    """Return the word range and byte range of each run of a text's consecutive lines under ``limit`` words each."""
    word_starts, word_ends, byte_starts, byte_ends = lines[
        :, lines[1] - lines[0] < limit
    ]
    is_run_start = np.ones(len(word_starts), bool)
    is_run_start[1:] = (word_starts[1:] != word_ends[:-1]) | (
        text_indices[word_starts[1:]] != text_indices[word_starts[:-1]]
    )
    is_run_end = np.roll(is_run_start, -1)
    return np.stack(
        (
            word_starts[is_run_start],
            word_ends[is_run_end],
            byte_starts[is_run_start],
            byte_ends[is_run_end],
        )
    )


def _shingle_sets(width: int, paragraphs: pa.Array) -> list[np.ndarray]:
    words = TokenizedTexts.split(paragraphs, ALPHANUMERIC)
    shingles, bounds = shingle_hashes(
        words.hashes(), words.bounds[:-1], words.bounds[1:], width
    )
    return [
        np.unique(hashes) for hashes in np.split(shingles.view(np.int64), bounds[1:-1])
    ]


def _link_tile_pair(
    min_similarity: float, left: pa.RecordBatch, right: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Link similar paragraphs in two tiles, counting shared shingles by multiplying incidence matrices."""
    shingle_sets = (
        left["shingles"]
        if left is right
        else pa.concat_arrays([left["shingles"], right["shingles"]])
    )
    sizes = pc.list_value_length(shingle_sets).to_numpy()
    _, shingle_ids, counts = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]

    left_rows = slice(0, left.num_rows)
    right_rows = slice(len(sizes) - right.num_rows, None)
    n_shared = np.zeros((left.num_rows, right.num_rows))
    n_columns = np.count_nonzero(counts > 1)
    for offset in range(0, n_columns, _SHINGLES_PER_BATCH):
        incidence = np.zeros(
            (len(sizes), min(_SHINGLES_PER_BATCH, n_columns - offset)), np.float32
        )
        in_batch = (columns >= offset) & (columns < offset + _SHINGLES_PER_BATCH)
        incidence[rows[in_batch], columns[in_batch] - offset] = 1
        n_shared += incidence[left_rows] @ incidence[right_rows].T
    matches = np.nonzero(
        n_shared / (sizes[left_rows, None] + sizes[right_rows] - n_shared)
        >= min_similarity
    )
    return build_star_edges(
        left["node"].to_numpy()[matches[0]], right["node"].to_numpy()[matches[1]]
    )
