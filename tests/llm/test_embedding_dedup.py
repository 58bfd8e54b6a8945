"""Tests for embedding near-duplicate detection."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfcast.llm.embedding_dedup import find_embedding_duplicates
from shelfcast.llm.jobs import embedding_groups
from shelfcast.llm.jobs_sql import EMBEDDING_GROUPS_SQL
from shelfcast.llm.quantised_tiles import QuantisedTile
from shelfcast.llm.vector_cells import CellQuantizer
from shelfcast.session import create_summary_df
from tests.llm import brute_force
from tests.support import assert_same_table, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_near_threshold(size, dimensions, n_centres=6):
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(n_centres, dimensions))[
        rng.integers(n_centres, size=size)
    ]
    return (centres + rng.normal(size=(size, dimensions)) / 3) * rng.uniform(
        0.1, 10, (size, 1)
    )


def cosines(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_similarity_bound_keeps_all_matches_and_prunes_distant_pairs(dimensions):
    vectors = make_vectors_near_threshold(300, dimensions)
    vectors[::7, 0] *= 50
    tile = QuantisedTile.of(vectors)
    similarities = cosines(vectors)
    candidates = [
        pair
        for left, right in tile.possible_pairs(tile, 0.9)
        for pair in zip(left, right)
    ]
    assert tile.codes.dtype == np.int8 and len(set(candidates)) == len(candidates)
    assert set(zip(*np.nonzero(np.triu(similarities >= 0.9, 1)))) <= set(candidates)
    assert min(similarities[pair] for pair in candidates) > 0.7


@pytest.mark.parametrize(
    "options", [{}, {"tile_rows": 40}, {"tile_rows": 40, "recall": 1}]
)
def test_links_and_components_match_brute_force_for_any_tile_size(spark, options):
    vectors = make_vectors_near_threshold(300, 32, n_centres=40)
    vectors = np.concatenate(
        (vectors, vectors[[5] * 150], vectors[[9]] + np.linspace(0, 0.01, 100)[:, None])
    )
    adjacency = (cosines(vectors) >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    components = brute_force.components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    vectors_df = create_summary_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result_df = find_embedding_duplicates(vectors_df, **options)
    assert collect_sorted_rows(result_df) == [
        (n, adjacency[n].sum(), components[n], n == components[n])
        for n in range(len(vectors))
    ]


@pytest.mark.parametrize("n_vectors", [10**5, 10**9])
def test_pairs_at_threshold_share_a_cell_for_any_corpus_size(n_vectors):
    rng = np.random.default_rng(1)
    quantizer = CellQuantizer.fit(
        QuantisedTile.of(rng.normal(size=(8192, 64))).units(),
        n_vectors,
        0.9,
        0.99,
        2048,
    )
    base, orthogonal = np.linalg.qr(rng.normal(size=(2000, 64, 2))).Q.transpose(2, 0, 1)
    similar = 0.9 * base + math.sqrt(1 - 0.9**2) * orthogonal
    base_cells, similar_cells, orthogonal_cells = (
        quantizer.nearest(QuantisedTile.of(vectors).units())
        for vectors in (base, similar, orthogonal)
    )
    assert (base_cells[:, :, None] == similar_cells[:, None]).any(
        axis=(1, 2)
    ).mean() > 0.98
    assert (base_cells[:, :, None] == orthogonal_cells[:, None]).any(
        axis=2
    ).mean() < 3 * 2048 / n_vectors + 1e-4


def test_nonzero_mean_does_not_skew_cells_or_reduce_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(20_000, 64)) + 1
    vectors[:3000] = vectors[3000:6000] + rng.normal(size=(3000, 64)) * 0.68
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_counts = np.concatenate(
        [
            (block @ unit_vectors.T >= 0.9).sum(axis=1) - 1
            for block in np.split(unit_vectors, 20)
        ]
    )
    vectors_df = create_summary_df(spark, enumerate(vectors), VECTOR_SCHEMA)
    exact_counts, approx_counts = (
        np.array(
            collect_sorted_rows(
                find_embedding_duplicates(vectors_df, **options), "vec_id", "n_links"
            )
        )[:, 1]
        for options in ({"recall": 1}, {})
    )
    # Nearly all of these pairs are just above the threshold, where cell-based search has the lowest recall.
    assert (
        exact_counts == expected_counts
    ).all() and 2000 < expected_counts.sum() < 4000
    assert (
        approx_counts <= expected_counts
    ).all() and approx_counts.sum() >= 0.995 * expected_counts.sum()

    cell_ids = CellQuantizer.fit(
        unit_vectors[-8192:].astype(np.float32), len(unit_vectors), 0.9, 0.999, 512
    ).nearest(unit_vectors)
    assert (
        cell_ids.shape[1] < 40
        and np.bincount(cell_ids.ravel())[cell_ids].mean() < 2 * 512
    )


@pytest.mark.parametrize("tile_rows", [2, 2048])
def test_invalid_vectors_have_no_links_and_threshold_is_inclusive(spark, tile_rows):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0] * 4,
        [0.0] * 4,
        *([1.0, 0.0, 0.0, value] for value in [None, math.nan, math.inf] * 2),
    ]
    valid_rows = [
        (20, [1.0, 0.0, 0.0, 0.0]),
        (21, [9.0, 3.0, 3.0, 1.0]),
        (22, [1.0, 0.0]),
        (23, [0.0, 1e300]),
        (23, [0.0, 1e300]),
        (None, [-0.0, 1e-300]),
    ]
    vectors_df = create_summary_df(
        spark, [*enumerate(invalid_vectors), *valid_rows], VECTOR_SCHEMA
    ).withColumn("bucket", col("vec_id"))
    assert collect_sorted_rows(
        find_embedding_duplicates(vectors_df, tile_rows=tile_rows)
    ) == [
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        *((20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)),
        *((23, 2, 23, True), (23, 2, 23, True), (None, 2, 23, False)),
    ]
    assert find_embedding_duplicates(vectors_df.limit(0)).count() == 0


def test_null_elements_are_not_ignored_when_matching_vectors(spark):
    vectors = [
        [1.0, 2.0],
        [1.0, 2.0],
        [1.0, None, 2.0],
        [None, 1.0, 2.0],
        [1.0, 2.0, None],
        [1.0, 2.0, None],
    ]
    result_df = find_embedding_duplicates(
        create_summary_df(spark, enumerate(vectors), VECTOR_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        *((n, 0, n, True) for n in range(2, 6)),
    ]


def test_job_matches_sql_on_sample_embeddings(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_same_table(
            embedding_groups(spark, sample_dir),
            connection.sql(EMBEDDING_GROUPS_SQL).to_arrow_table(),
        )
