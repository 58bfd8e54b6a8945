"""Near-duplicate detection for embeddings, using tiled int8 matrix products with rigorous error bounds.

Exact duplicates are removed first, and each distinct vector is quantised once. The codes are assigned to their nearest
cells, and large cells are split into tiles. Each task multiplies the codes of two tiles. A pair is a candidate if the
error bound cannot rule it out and its vectors share no lower-numbered cell. Only candidates are joined to their full
vectors and verified in double precision. Tasks return counts and a spanning forest rather than the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from shelfcast.llm.batches import share
from shelfcast.llm.components import EDGE_SCHEMA, with_component_aggregates, union_roots
from shelfcast.llm.quantised_tiles import EncodedTile, QuantisedTile
from shelfcast.llm.rows import materialise
from shelfcast.llm.tiles import compare_tile_pairs, assign_tile_pairs
from shelfcast.llm.vector_cells import CellQuantizer
from shelfcast.sources.tables import require_columns

MIN_COSINE = 0.9
RECALL = 0.999
TILE_ROWS = 2048
SAMPLE_ROWS = 10_000

# An int8 code is a quarter the size of its vector, so each pass shuffles roughly the size of the input.
_COPIES_PER_PASS = 4
_PASS_HASH_RANGE = 1 << 30
_ENCODED_VECTOR_SCHEMA = "struct<codes: binary, scale: double, error: double>"
_DIGEST_COLUMNS = ["first_hash", "second_hash"]
_TILE_ASSIGNMENT_COLUMNS = ("node", "cell", "bucket", "tile", "low_tile", "high_tile")


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    tile_rows: int = TILE_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``) by linking pairs with cosine similarity of at least ``min_cosine``.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of other rows directly linked),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether the row has that id). Pairs
    below the threshold are never linked. Regardless of input size, cells are fitted on at most ``sample_rows`` vectors
    and tuned to reach ``recall`` on trial pairs exactly at the threshold; more similar pairs have higher recall. A
    ``recall`` of 1 compares all tile pairs, at a cost quadratic in the number of tiles. Vectors whose dimension is too
    rare to appear in the sample are also compared exhaustively.

    Vectors that are null, empty or all zero, or that contain a null or non-finite value, are never linked; nor are
    vectors of different dimensions. Duplicate rows are linked to each other. A null id is never used as a component id
    and is not kept. No other columns are read.
    """
    require_columns(vectors, ["vec_id", "embedding"])
    if not (0 < min_cosine <= 1 and 0 < recall <= 1):
        raise ValueError("min_cosine and recall must be above 0 and at most 1")
    hashed = _with_digest(
        vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    )
    deduped = materialise(_deduplicate_valid_vectors(hashed))

    encoded = materialise(
        deduped.select(
            "node",
            arrow_udf(_encode, _ENCODED_VECTOR_SCHEMA)("embedding").alias("coded"),
        )
    )
    quantizers = (
        _fit_cells(encoded, min_cosine, recall, tile_rows, sample_rows)
        if recall < 1
        else {}
    )
    edges = _find_similarity_edges(
        deduped, materialise(_assign_cells(encoded, quantizers)), min_cosine, tile_rows
    )
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = with_component_aggregates(
        deduped.drop("embedding"), edges, F.min("first_id").alias("component_id")
    )
    labelled = components.join(degrees, "node", "left")

    component_id = coalesce("component_id", "vec_id")
    return hashed.join(labelled, _DIGEST_COLUMNS, "left").select(
        "vec_id",
        (coalesce("n_links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _with_digest(df: DataFrame) -> DataFrame:
    """Add a 128-bit digest of the vector as a join key. It includes the array size because xxhash64 skips nulls."""
    hash_inputs = size("embedding"), col("embedding")
    return df.withColumns(
        {name: xxhash64(lit(name), *hash_inputs) for name in _DIGEST_COLUMNS}
    )


def _deduplicate_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one row per distinct finite, non-zero vector, with a ``node`` id, ``copies`` and ``first_id``."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    by_digest = df.where(
        is_finite & exists("embedding", lambda value: value != 0)
    ).groupBy(*_DIGEST_COLUMNS)
    return by_digest.agg(
        first("embedding").alias("embedding"),
        count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    ).withColumn("node", monotonically_increasing_id())


def _encode(vectors: pa.Array) -> pa.Array:
    codes, (scales, errors) = np.empty(len(vectors), object), np.empty(
        (2, len(vectors))
    )
    for _, mask in _iter_dimension_masks(pc.list_value_length(vectors)):
        tile = _quantise(vectors.filter(mask))
        codes[mask], scales[mask], errors[mask] = (
            list(map(bytes, tile.codes)),
            tile.scales,
            tile.errors,
        )
    return pa.StructArray.from_arrays(
        [pa.array(codes, pa.binary()), scales, errors], ["codes", "scale", "error"]
    )


def _decode(encoded: pa.StructArray) -> EncodedTile:
    codes, scales, errors = encoded.flatten()
    matrix = np.frombuffer(
        b"".join(codes.to_numpy(zero_copy_only=False)), np.int8
    ).reshape(len(encoded), -1)
    return EncodedTile(matrix, scales.to_numpy(), errors.to_numpy())


def _quantise(vectors: pa.Array) -> QuantisedTile:
    return QuantisedTile.of(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _iter_dimension_masks(dims: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    return ((dim, dims.to_numpy() == dim) for dim in dims.unique().to_pylist())


def _iter_unit_vectors_by_dimension(
    encoded: pa.StructArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for dim, mask in _iter_dimension_masks(pc.binary_length(encoded.field("codes"))):
        yield dim, mask, _decode(encoded.filter(mask)).units()


def _fit_cells(
    encoded: DataFrame,
    min_cosine: float,
    recall: float,
    tile_rows: int,
    sample_rows: int,
) -> dict[int, CellQuantizer]:
    """Fit one quantizer per vector dimension on a deterministic sample: the vectors with the lowest hashes."""
    sample = (
        encoded.orderBy(xxhash64("coded"))
        .limit(sample_rows)
        .toArrow()["coded"]
        .combine_chunks()
    )
    n_vectors = encoded.count()
    return {
        dim: CellQuantizer.fit(
            unit_vectors, mask.mean() * n_vectors, min_cosine, recall, tile_rows
        )
        for dim, mask, unit_vectors in _iter_unit_vectors_by_dimension(sample)
    }


def _assign_cells(
    encoded: DataFrame, quantizers: dict[int, CellQuantizer]
) -> DataFrame:
    """Add each vector's assigned ``cells`` in ascending order. Dimensions without a quantizer use a single cell."""
    shared = share(encoded.sparkSession, quantizers)

    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        assignments = np.empty(len(vectors), object)
        for dim, mask, unit_vectors in _iter_unit_vectors_by_dimension(vectors):
            cell_ids = (
                shared.value[dim].nearest(unit_vectors)
                if dim in shared.value
                else np.zeros((len(unit_vectors), 1))
            )
            assignments[mask] = np.fromiter(cell_ids.astype(np.int32), object)
        return pa.array(assignments, pa.list_(pa.int32()))

    return encoded.withColumn(
        "cells", arrow_udf(find_nearest_cells, "array<int>")("coded")
    )


def _find_similarity_edges(
    deduped: DataFrame, indexed: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Find candidate pairs from the quantised codes, then verify them against the full vectors."""
    members = indexed.select(
        "node", length("coded.codes").alias("length"), explode("cells").alias("cell")
    )
    members = members.select("node", "cell", xxhash64("length", "cell").alias("bucket"))
    candidates = _find_candidates_in_passes(
        assign_tile_pairs(members, lit(1 / tile_rows)), indexed, min_cosine
    )
    with_vectors = candidates.join(
        deduped.select("node", "embedding", "copies"), "node"
    ).join(indexed.drop("coded"), "node")
    return materialise(
        compare_tile_pairs(
            with_vectors,
            partial(_link_tile_pair, min_cosine),
            f"{EDGE_SCHEMA}, n_links long",
        )
    )


def _find_candidates_in_passes(
    assignments: DataFrame, indexed: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the tile assignments of vectors in a candidate pair, processing a subset of the tile pairs per pass.

    Each pass releases its shuffle files before the next starts, so the codes on disk do not grow with the number of
    cells and tiles a vector is replicated to. Assignments are stored sorted by ``turn``, so each pass can skip the
    Parquet pages of other passes.
    """
    pass_hash = pmod(xxhash64("bucket", "low_tile", "high_tile"), lit(_PASS_HASH_RANGE))
    pass_key = col("turn")
    assignments = materialise(
        assignments.withColumn("turn", pass_hash).sortWithinPartitions(pass_key)
    )
    n_passes = math.ceil(
        max(assignments.count(), 1) / (_COPIES_PER_PASS * max(indexed.count(), 1))
    )
    bounds = (i * _PASS_HASH_RANGE // n_passes for i in range(n_passes + 1))
    pass_dfs = (
        assignments.where(pass_key.between(start, end - 1)).join(indexed, "node")
        for start, end in pairwise(bounds)
    )
    candidate_fn = partial(_find_tile_candidates, min_cosine)
    schema = ", ".join(f"{name} long" for name in _TILE_ASSIGNMENT_COLUMNS)
    return reduce(
        DataFrame.union,
        (materialise(compare_tile_pairs(df, candidate_fn, schema)) for df in pass_dfs),
    )


class _TilePair:
    """Two tiles of one cell, with their rows concatenated in ``members``. A self-paired tile is included only once."""

    def __init__(
        self,
        left: pa.RecordBatch,
        right: pa.RecordBatch,
        load_tile: Callable[[pa.RecordBatch], EncodedTile],
    ) -> None:
        self.left = load_tile(left)
        self.right = self.left if left is right else load_tile(right)
        self.members = left if left is right else pa.concat_batches([left, right])
        self.first_right = len(self.members) - len(right)

    def possible_pairs(
        self, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ``members`` indices of candidate pairs, skipping pairs that share a lower-numbered cell."""
        current_cell = self.members["cell"][0].as_py()
        cells = (
            self.members["cells"].flatten().to_numpy().reshape(len(self.members), -1)
        )
        for left, right in self.left.possible_pairs(self.right, min_cosine):
            right = right + self.first_right
            for column in cells.T:
                if not (is_earlier := column[left] < current_cell).any():
                    break
                is_new_pair = ~(
                    is_earlier
                    & (cells.take(right, axis=0) == column[left, None]).any(axis=1)
                )
                left = left[is_new_pair]
                right = right[is_new_pair]
            yield left, right


def _find_tile_candidates(
    min_cosine: float, left_rows: pa.RecordBatch, right_rows: pa.RecordBatch
) -> list[np.ndarray]:
    """Return the tile assignment columns for the rows of two tiles that belong to a candidate pair."""
    pair = _TilePair(left_rows, right_rows, lambda rows: _decode(rows["coded"]))
    is_candidate = np.zeros(len(pair.members), bool)
    for left, right in pair.possible_pairs(min_cosine):
        is_candidate[left] = is_candidate[right] = True
    return [
        pair.members[name].to_numpy()[is_candidate] for name in _TILE_ASSIGNMENT_COLUMNS
    ]


def _link_tile_pair(
    min_cosine: float, left_rows: pa.RecordBatch, right_rows: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Verify candidate pairs and return each linked node, its local component root and its number of linked rows."""
    pair = _TilePair(left_rows, right_rows, lambda rows: _quantise(rows["embedding"]))
    nodes = pair.members["node"].to_numpy()
    copies = pair.members["copies"].to_numpy()
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for left, right in pair.possible_pairs(min_cosine):
        linked = (
            pair.left.cosines(pair.right, left, right - pair.first_right) >= min_cosine
        )
        left, right = left[linked], right[linked]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = union_roots(roots, left, right)
    linked = np.flatnonzero(n_links)
    return nodes[linked], nodes[roots[linked]], n_links[linked]
