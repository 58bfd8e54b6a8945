"""Exact counts of all frequent phrases (n-grams) in a corpus.

The corpus is split into *blocks* of a few MB, each dictionary-encoded as a sequence of *local ids* that identify words
within that block only. Frequent words are ranked, each block receives the ranks of its local ids, and adjacent ranks
are counted in pair tiles. The frequent pairs are then ranked and replace the words. Two adjacent pairs form a trigram,
so the same step works for every length, and a phrase is counted only if both its prefix and its suffix are frequent.

No vocabulary is broadcast. A block emits one reference (``mentions``) per distinct word or pair, and receives a lookup
of the frequent ones' ranks. This limits skew: even a very common word or phrase produces at most one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    desc,
    element_at,
    inline,
    monotonically_increasing_id,
    posexplode,
    when,
)

from shelfcast.llm.batches import (
    Columns,
    sizes_to_offsets,
    expand_ranges,
    build_struct_lists,
    map_groups,
    map_texts,
    run_bounds,
)
from shelfcast.llm.packed_arrays import pack, unpack
from shelfcast.llm.pair_tiles import (
    NO_CODE,
    NO_STRIPE,
    CellCounts,
    count_cells,
    count_pairs,
    decode_pair_ranks,
    encode_rank,
    assign_stripes,
    tile_areas,
)
from shelfcast.llm.rows import materialise, settling_in_turn
from shelfcast.llm.words import TokenizedTexts, make_translation_table
from shelfcast.operators.numbering import add_row_numbers
from shelfcast.session import temporary_settings

BLOCK_BYTES = 8 << 20
BAND_OCCURRENCES = 1 << 21

# Phrases never span these characters.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_DELIMITER_TRANSLATION = bytes.maketrans(
    _PHRASE_DELIMITERS, b"." * len(_PHRASE_DELIMITERS)
)
_WORD_RULE = make_translation_table(" \t")

# The sentinel local id that marks a phrase boundary.
_GAP_SLOT = 0
_PACKED_BATCH_BYTES = 1 << 20

_WORD_BLOCK_SCHEMA = (
    "lang string, n_words long, data binary, words array<binary>, counts array<int>"
)
_PAIR_BLOCK_SCHEMA = (
    "block long, data binary, stripes array<struct<stripe: long, tiles: binary>>"
)
_PAIR_COUNTS_SCHEMA = (
    "tally long, pairs array<struct<left: long, right: long, count: long>>, "
    "mentions array<struct<block: long, packed: binary>>"
)

# Each block is a row of several MB. Parquet would otherwise buffer hundreds of them before checking their size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class PhraseCounts:
    """Word totals and frequent phrase counts per ``lang``.

    Attributes:
        sizes: The total word count, ``n_words``.
        by_length: The frequent phrases of 1, 2, 3, ... words: their ``rank`` by frequency within the table, their
            ``words`` and ``count``, and the counts of their prefixes (``heads``, shortest first) and suffixes
            (``tails``, longest first). For two or more words, ``left`` and ``right`` are the ranks of the phrase
            without its last word and without its first word, respectively.
    """

    sizes: DataFrame
    by_length: list[DataFrame]


def count_phrases(
    texts: DataFrame,
    min_count: int,
    max_words: int,
    block_bytes: int = BLOCK_BYTES,
    band_occurrences: int = BAND_OCCURRENCES,
) -> PhraseCounts:
    """Count the phrases that occur at least ``min_count`` times in rows of non-null ``lang`` and ``data``.

    ``block_bytes`` limits how much text a task holds at a time, and ``band_occurrences`` how many tile entries.
    Neither affects the result.
    """
    with temporary_settings(
        texts.sparkSession, _LARGE_ROW_PARQUET_OPTIONS
    ), settling_in_turn(texts.sparkSession) as replace_blocks:
        word_blocks = map_texts(
            texts, _build_word_blocks, _WORD_BLOCK_SCHEMA, block_bytes
        )
        blocks = replace_blocks(
            word_blocks.withColumn("block", monotonically_increasing_id())
        )
        word_totals = materialise(
            blocks.groupBy("lang").agg(F.sum("n_words").alias("n_words"))
        )

        exploded = blocks.select(
            "block",
            "lang",
            posexplode(arrays_zip("words", "counts")).alias("place", "entry"),
        )
        word = col("entry.words").cast("string").alias("word")
        count = col("entry.counts").alias("count")
        entries, key_columns = exploded.select("block", "place", "lang", word, count), [
            "lang",
            "word",
        ]
        ranked, pair_counts = _rank_frequent(entries, key_columns, min_count), None
        unigram_columns = {
            "words": array("word"),
            "heads": array("count"),
            "tails": array("count"),
        }
        by_length = [ranked.withColumns(unigram_columns).drop("word")]

        for length in range(2, max_words + 1):
            code = encode_rank(col("rank"), col("count"), band_occurrences).alias(
                "code"
            )
            encoded, has_next_pass = (
                entries.join(ranked.select(*key_columns, code), key_columns),
                length < max_words,
            )
            lookups = materialise(
                _build_word_code_lookups(encoded)
                if pair_counts is None
                else _build_pair_code_lookups(pair_counts, encoded)
            )
            # A block without a lookup has no frequent entries, so it cannot produce any more phrases.
            active_blocks = blocks.select("block", "data").join(
                lookups.hint("merge"), "block"
            )
            build_blocks = partial(_build_pair_blocks, has_next_pass)
            blocks = replace_blocks(
                map_texts(
                    active_blocks, build_blocks, _PAIR_BLOCK_SCHEMA, _PACKED_BATCH_BYTES
                )
            )

            pair_counts = materialise(
                _aggregate_tile_counts(blocks, min_count, has_next_pass)
            )
            exploded = pair_counts.select(
                "tally", posexplode("pairs").alias("place", "pair")
            )
            entries, key_columns = exploded.select("tally", "place", "pair.*"), [
                "left",
                "right",
            ]
            ranked = _rank_frequent(entries, key_columns, min_count)
            by_length.append(materialise(_pairs_to_phrases(ranked, by_length[-1])))
    return PhraseCounts(word_totals, by_length)


def _rank_frequent(
    entries: DataFrame, key_columns: list[str], min_count: int
) -> DataFrame:
    frequent = (
        entries.groupBy(*key_columns)
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= min_count)
    )
    return add_row_numbers(
        materialise(frequent).orderBy(desc("count"), *key_columns), "rank"
    )


def _collect_codes(encoded: DataFrame, group_key: str) -> DataFrame:
    """Collect ``place`` and ``code`` per group. Entries are unique, so map-side aggregation would not reduce them."""
    entries = encoded.select(group_key, "place", "code").repartition(group_key)
    return entries.groupBy(group_key).agg(
        *(collect_list(name).alias(name) for name in ("place", "code"))
    )


def _build_word_code_lookups(encoded: DataFrame) -> DataFrame:
    """Return each block's lookups as ``answers``: packed arrays of its frequent local ids and their codes."""

    def pack_lookups(positions: pa.Array, codes: pa.Array) -> pa.Array:
        rows = zip(positions.to_numpy(False), codes.to_numpy(False), strict=True)
        return pa.array(
            [[pack(row_positions + 1, row_codes)] for row_positions, row_codes in rows],
            pa.list_(pa.binary()),
        )

    lookups = arrow_udf(pack_lookups, "array<binary>")("place", "code")
    return _collect_codes(encoded, "block").select("block", lookups.alias("answers"))


def _build_pair_code_lookups(pair_counts: DataFrame, encoded: DataFrame) -> DataFrame:
    """Like ``_build_word_code_lookups``, but for pairs.

    Each pair's code is joined to its ``tally`` row once, then fanned out to all blocks that contain the pair.
    """

    def fan_out_codes(
        references: pa.Array, positions: pa.Array, codes: pa.Array
    ) -> pa.Array:
        packed_lookups = []
        for row_refs, row_positions, row_codes in zip(
            references, positions.to_numpy(False), codes.to_numpy(False), strict=True
        ):
            block_refs = list(map(unpack, row_refs.as_py()))
            code_by_position = np.full(
                1 + max(pair_positions.max() for _, pair_positions in block_refs),
                NO_CODE,
            )
            code_by_position[row_positions] = row_codes
            packed_lookups.append(
                [
                    pack(local_ids, code_by_position[pair_positions])
                    for local_ids, pair_positions in block_refs
                ]
            )
        return pa.array(packed_lookups, pa.list_(pa.binary()))

    lookups = arrow_udf(fan_out_codes, "array<binary>")(
        "mentions.packed", "place", "code"
    ).alias("answer")
    block_lookups = pair_counts.join(
        _collect_codes(encoded, "tally").hint("merge"), "tally"
    ).select("mentions.block", lookups)
    per_block = (
        block_lookups.select(inline(arrays_zip("block", "answer")))
        .repartition("block")
        .groupBy("block")
    )
    return per_block.agg(collect_list("answer").alias("answers"))


def _aggregate_tile_counts(
    blocks: DataFrame, min_count: int, goes_on: bool
) -> DataFrame:
    """Return a ``tally`` row per batch of stripes, with its frequent ``pairs`` and block references (``mentions``)."""
    # A cell of two very common ids occurs in every block, so group it by block and let Spark sum the partial counts.
    group_key = when(col("stripe") == NO_STRIPE, NO_STRIPE - col("block")).otherwise(
        col("stripe")
    )
    stripes = blocks.select("block", inline("stripes")).withColumn("stripe", group_key)
    return map_groups(
        stripes,
        ["stripe"],
        partial(_sum_stripe_counts, min_count, goes_on),
        _PAIR_COUNTS_SCHEMA,
        _PACKED_BATCH_BYTES,
    )


def _pairs_to_phrases(pairs: DataFrame, subphrases: DataFrame) -> DataFrame:
    prefixes = subphrases.select(col("rank").alias("left"), "lang", "words", "heads")
    suffixes = subphrases.select(
        col("rank").alias("right"), element_at("words", -1).alias("last_word"), "tails"
    )
    phrase_columns = {
        "words": array_append("words", col("last_word")),
        "heads": array_append("heads", col("count")),
        "tails": array_prepend("tails", col("count")),
    }
    return (
        pairs.join(prefixes, "left")
        .join(suffixes, "right")
        .withColumns(phrase_columns)
        .drop("last_word")
    )


def _build_word_blocks(batch: pa.RecordBatch) -> Columns:
    """Build one dictionary-encoded block per language in the batch."""
    langs = batch["lang"].unique()
    local_ids, vocabularies = zip(
        *(
            _dictionary_encode_words(
                batch["data"].filter(pc.equal(batch["lang"], lang))
            )
            for lang in langs
        )
    )
    counts = [np.bincount(ids)[1:] for ids in local_ids]
    bounds = sizes_to_offsets([len(vocabulary) for vocabulary in vocabularies])
    return {
        "lang": langs,
        "n_words": [word_counts.sum() for word_counts in counts],
        "data": list(map(pack, local_ids)),
        "words": pa.ListArray.from_arrays(
            bounds, pa.concat_arrays(vocabularies).cast(pa.binary())
        ),
        "counts": pa.ListArray.from_arrays(
            bounds, np.concatenate(counts).astype(np.int32)
        ),
    }


def _dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return local ids and the vocabulary. Phrase boundaries become ".", which comes first and so is ``_GAP_SLOT``."""
    joined = (
        b".".join([b"", *texts.to_pylist()])
        .translate(_DELIMITER_TRANSLATION)
        .replace(b".", b" . ")
    )
    vocabulary, local_ids = TokenizedTexts.split(
        pa.array([joined], pa.large_binary()), _WORD_RULE
    ).distinct()
    return local_ids, vocabulary[1:]


def _build_pair_blocks(goes_on: bool, batch: pa.RecordBatch) -> Columns:
    """Count each block's pairs. If another pass follows (``goes_on``), re-encode it with one id per distinct pair."""
    columns = {"block": batch["block"], "data": [], "stripes": []}
    for data, lookups in zip(batch["data"], batch["answers"], strict=True):
        (local_ids,) = unpack(data.as_py())
        codes = np.full(local_ids.max() + 1, NO_CODE)
        for lookup_ids, lookup_codes in map(unpack, lookups.as_py()):
            codes[lookup_ids] = lookup_codes
        is_frequent = (codes != NO_CODE)[local_ids]
        is_pair = is_frequent[:-1] & is_frequent[1:]
        starts = np.flatnonzero(is_pair)
        left_bands, right_bands, cell_counts = count_pairs(
            local_ids[starts], local_ids[starts + 1], codes
        )

        pair_ids = np.full(len(is_pair), _GAP_SLOT, np.int32)
        pair_ids[starts] = cell_counts.places + 1
        # Only one boundary marker is needed after each run of pairs, so blocks shrink with every pass.
        columns["data"].append(
            pack(pair_ids[is_pair | np.roll(is_pair, 1)]) if goes_on else b""
        )
        columns["stripes"].append(
            list(_pack_stripes(left_bands, right_bands, cell_counts))
        )
    return columns


def _pack_stripes(
    left_bands: np.ndarray, right_bands: np.ndarray, cell_counts: CellCounts
) -> Iterator[tuple[int, bytes]]:
    """Yield a block's packed tiles for each stripe. Cells are sorted, so delta encoding them saves space."""
    bounds = run_bounds(cell_counts.tiles)
    starts = bounds[:-1]
    sizes = np.diff(bounds)
    tiles = cell_counts.tiles[bounds[:-1]]
    stripes = assign_stripes(left_bands[tiles], right_bands[tiles])
    stripe_order = np.argsort(stripes)
    for start, end in pairwise(run_bounds(stripes[stripe_order])):
        indices = stripe_order[start:end]
        _, entries = expand_ranges(starts[indices], sizes[indices])
        tile_metadata = (
            left_bands[tiles[indices]],
            right_bands[tiles[indices]],
            starts[indices] + 1,
            sizes[indices],
        )
        yield stripes[indices[0]], pack(
            *tile_metadata,
            np.diff(cell_counts.cells[entries], prepend=0),
            cell_counts.counts[entries],
        )


def _sum_stripe_counts(
    min_count: int, goes_on: bool, batch: pa.RecordBatch, _: np.ndarray
) -> Columns:
    """Sum whole stripes across blocks. Single-cell tiles have only partial counts here, so they skip ``min_count``."""
    *tile_metadata, deltas, weights = zip(*map(unpack, batch["tiles"].to_pylist()))
    part_left_bands, part_right_bands, start_ids, sizes = map(
        np.concatenate, tile_metadata
    )
    (left_bands, right_bands), part_to_tile = np.unique(
        np.stack((part_left_bands, part_right_bands)), axis=1, return_inverse=True
    )
    part_indices, local_ids = expand_ranges(start_ids, sizes)
    cells = np.concatenate(list(map(np.cumsum, deltas)))
    areas = tile_areas(left_bands, right_bands)
    totals = count_cells(
        part_to_tile[part_indices], cells, areas, np.concatenate(weights)
    )

    keep_mask = (totals.counts >= min_count) | (areas == 1)[totals.tiles]
    tiles = totals.tiles[keep_mask]
    left, right = decode_pair_ranks(
        left_bands[tiles], right_bands[tiles], totals.cells[keep_mask]
    )
    pairs = build_struct_lists(
        {"left": left, "right": right, "count": totals.counts[keep_mask]},
        np.zeros(len(left)),
        1,
    )

    entries = np.flatnonzero(keep_mask[totals.places] & goes_on)
    block_ids = np.repeat(batch["block"].to_numpy(), list(map(len, tile_metadata[0])))[
        part_indices[entries]
    ]
    local_ids, positions = (
        local_ids[entries],
        (np.cumsum(keep_mask) - 1)[totals.places[entries]],
    )
    references = [
        (block_ids[start], pack(local_ids[start:end], positions[start:end]))
        for start, end in pairwise(run_bounds(block_ids))
    ]
    return {"tally": batch["stripe"][:1], "pairs": pairs, "mentions": [references]}
