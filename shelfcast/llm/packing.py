"""Bin packing of document pieces into training sequences, without splitting them further.

Pieces of equal length are interchangeable, so packing is planned for the whole corpus from the length histogram,
which has at most one row per possible length. The plan maps the n-th piece of each length to a sequence and offset.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.bin_packing import BinPattern, plan_bins
from shelfcast.llm.rows import materialise
from shelfcast.operators.numbering import add_row_numbers
from shelfcast.session import create_summary_df
from shelfcast.sources.tables import require_columns

SEQUENCE_TOKENS = 4096

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length is an error.
    Other columns pass through, and existing ``sequence_id`` and ``offset`` columns are replaced. Every row gets its own
    slot, including duplicates and rows with null ids. Ties on length are broken by id, so the result is deterministic.
    """
    require_columns(pieces, ["doc_id", "piece", "length"])
    pieces = materialise(pieces.drop("sequence_id", "offset"))
    lengths = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = dict(pieces.groupBy(lengths).count().collect())
    slots = create_summary_df(
        pieces.sparkSession,
        _assign_rank_ranges(plan_bins(histogram, capacity), histogram),
        _SLOT_SCHEMA,
    )

    packed = (
        _rank_by_length(pieces)
        .join(broadcast(slots), "length")
        .where("first_rank <= rank AND rank < end_rank")
    )
    return packed.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id`` in offset order, with the matching ``doc_ids`` and ``lengths``."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    metadata_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.length").alias(
        "lengths"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids.alias("ids"), *metadata_cols)
    )


def _assign_rank_ranges(
    patterns: Iterable[BinPattern], histogram: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield one ``_SLOT_SCHEMA`` row per pattern entry, assigning it a rank range among the pieces of its length."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate(map(histogram.get, lengths), initial=0), strict=False)
    )
    sequence_id = 0
    for entries, n_bins in patterns:
        offset = 0
        for length, pieces_per_bin in entries:
            yield length, next_rank[length], next_rank[
                length
            ] + n_bins * pieces_per_bin, sequence_id, pieces_per_bin, offset
            next_rank[length] += n_bins * pieces_per_bin
            offset += length * pieces_per_bin
        sequence_id += n_bins


def _rank_by_length(pieces: DataFrame) -> DataFrame:
    """Return each materialised piece as a ``row`` struct with its ``length`` and zero-based ``rank``, shortest first.

    The final sort key is the row's position in the files, which avoids partition skew from frequent lengths, frequent
    ids and duplicate rows. These positions are stable across task retries.
    """
    rows = pieces.select(
        struct("*").alias("row"),
        col("length").cast("long"),
        monotonically_increasing_id().alias("place"),
    ).withColumn("content", xxhash64(col("row").cast("string")))
    sorted_rows = rows.orderBy("length", "row.doc_id", "row.piece", "content", "place")
    return add_row_numbers(sorted_rows.select("row", "length"), "rank")
