"""Tests for SimHash fingerprinting and near-duplicate grouping."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.components import connected_components
from shelfcast.llm.jobs import simhash_groups
from shelfcast.llm.simhash import (
    bucket_masks,
    drop_simhash_duplicates,
    find_simhash_groups,
    fingerprint,
    link_fingerprints,
    find_hamming_pairs,
)
from shelfcast.session import create_summary_df
from tests.llm import brute_force
from tests.llm.corpora import sort_rows, make_edge_case_rows, read_table_rows
from tests.support import collect_sorted_rows


def make_fingerprint_clusters(seed, n_clusters, size, max_bit_flips):
    """Generate distinct signed fingerprints clustered around random centres."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(n_clusters)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for _ in range(size)
    )
    return np.unique(
        np.array([rng.choice(centres) ^ mask for mask in flip_masks], np.uint64)
    ).view(np.int64)


@settings(deadline=None)
@given(st.text("aBÉ \t\n\x0b\x1c\xa0", max_size=40))
def test_fingerprint_matches_brute_force(text):
    assert fingerprint(text.encode()) % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 40])
def test_bit_sliced_comparison_finds_exactly_the_pairs_within_hamming_radius(radius):
    queries = make_fingerprint_clusters(1, 3, 70, 8)
    candidates = make_fingerprint_clusters(1, 3, 200, 5)
    distances = np.bitwise_count((queries[:, None] ^ candidates).view(np.uint64))
    assert sorted(zip(*find_hamming_pairs(queries, candidates, radius))) == sorted(
        zip(*np.nonzero(distances <= radius))
    )


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10**5, 5), (10**9, 15), (10**11, 35)]
)
def test_near_duplicates_share_a_bucket_for_any_corpus_size(n_fingerprints, n_masks):
    masks = bucket_masks(n_fingerprints, 4, 1024)
    rng = random.Random(0)
    assert len(masks) == n_masks
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(differing_bits & mask == 0 for mask in masks)


def test_tiling_oversized_buckets_preserves_connected_components(spark):
    fingerprints = make_fingerprint_clusters(2, 2, 400, 6).tolist()
    matching_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    links_df = link_fingerprints(
        create_summary_df(spark, zip(fingerprints), "node long"), 4, tile_rows=16
    )
    expected = brute_force.components(fingerprints, matching_pairs)
    assert collect_sorted_rows(connected_components(links_df)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    actual = [
        (doc_id, value % 2**64, component)
        for doc_id, value, component in find_simhash_groups(odd_docs).collect()
    ]
    fingerprints = [
        (doc_id, brute_force.simhash(text)) for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, value, doc_id if value else 1) for doc_id, value in fingerprints
    )
    assert find_simhash_groups(no_docs).count() == 0


def test_deduplication_keeps_exactly_one_row_per_group(odd_docs):
    deduplicated_df = drop_simhash_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (-8, 1, 4, 5, 6, 7, 7, 9, 10, None)
    ]


def test_job_matches_brute_force_on_sample_documents(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: brute_force.simhash(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    components = brute_force.simhash_components(fingerprints, 4)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert collect_sorted_rows(simhash_groups(spark, sample_dir)) == expected
