"""Pairwise comparison within buckets, tiled to keep task size bounded regardless of bucket skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfcast.llm.batches import Columns, map_groups
from shelfcast.llm.rows import materialise

TileComparator = Callable[[pa.RecordBatch, pa.RecordBatch], Sequence[np.ndarray]]

_TILE_PAIR_KEY = ["bucket", "low_tile", "high_tile"]


def assign_tile_pairs(
    members: DataFrame, weight: Column, settled: Column | None = None
) -> DataFrame:
    """Hash-partition each ``bucket`` into tiles by ``node``, and replicate each row for every pair its tile is in.

    ``weight`` is the fraction of a tile that a row occupies, so a small bucket fits in one tile and is not replicated.
    Rows marked ``settled`` do not need to be compared with each other, so pairs of settled tiles are skipped.
    """
    members = members.withColumn(
        "is_settled", lit(False) if settled is None else settled
    )
    is_settled = col("is_settled")
    tile_counts = members.groupBy("bucket").agg(
        ceil(F.sum(when(is_settled, 0).otherwise(weight))).alias("open_tiles"),
        ceil(F.sum(when(is_settled, weight).otherwise(0))).alias("settled_tiles"),
    )
    open_tiles = col("open_tiles")
    settled_tiles = col("settled_tiles")
    row_hash = xxhash64("node", "bucket")
    tile = when(is_settled, open_tiles + pmod(row_hash, settled_tiles)).otherwise(
        pmod(row_hash, open_tiles)
    )
    n_pairs = when(is_settled, open_tiles).otherwise(open_tiles + settled_tiles)
    return (
        members.join(materialise(tile_counts.where(open_tiles > 0)), "bucket")
        .withColumn("tile", tile)
        .withColumn("partner", explode(sequence(lit(0), n_pairs - 1)))
        .withColumns(
            {
                "low_tile": least("tile", "partner"),
                "high_tile": greatest("tile", "partner"),
            }
        )
        .drop("is_settled", "open_tiles", "settled_tiles", "partner")
    )


def compare_tile_pairs(
    tiled_df: DataFrame, comparator: TileComparator, schema: str
) -> DataFrame:
    """Apply ``comparator`` to each pair of tiles. It must return one array per column of ``schema``.

    When a tile is paired with itself, both arguments are the same object.
    """
    column_names = StructType.fromDDL(schema).names

    def compare_pair(pair: pa.RecordBatch) -> Sequence[np.ndarray]:
        low = pair["low_tile"][0].as_py()
        high = pair["high_tile"][0].as_py()
        if low == high:
            return comparator(pair, pair)
        is_low = pair["tile"].to_numpy() == low
        return (
            comparator(pair.filter(is_low), pair.filter(~is_low))
            if is_low.any() and not is_low.all()
            else ()
        )

    def compare_batch(batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        results = list(
            filter(
                None,
                (compare_pair(batch[start:end]) for start, end in pairwise(bounds)),
            )
        )
        columns = (
            map(np.concatenate, zip(*results, strict=True))
            if results
            else ([] for _ in column_names)
        )
        return dict(zip(column_names, columns, strict=True))

    return map_groups(tiled_df, _TILE_PAIR_KEY, compare_batch, schema)
