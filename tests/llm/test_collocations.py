"""Tests for collocation mining against a brute-force phrase count. The test texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfcast.llm import jobs
from shelfcast.llm.collocations import find_collocations, score_phrases
from shelfcast.llm.packed_arrays import pack, unpack
from shelfcast.llm.pair_tiles import (
    NO_STRIPE,
    count_cells,
    count_pairs,
    decode_pair_ranks,
    encode_rank,
    assign_stripes,
    tile_areas,
)
from shelfcast.llm.phrase_counts import PhraseCounts
from shelfcast.session import create_summary_df
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_rows, read_table_rows
from tests.support import collect_sorted_rows

TEXT_SCHEMA = "lang string, text string"


def test_count_cells_handles_dense_and_sparse_tiles():
    rng = np.random.default_rng(1)
    areas = np.array([1 << 30, 16, 1, 1 << 20, 64, 8])
    tiles = rng.integers(0, 5, 3000)
    cells = rng.integers(0, 40, 3000) ** 5 % areas[tiles]
    weights = rng.integers(1, 9, 3000)
    result = count_cells(tiles, cells, areas, weights)

    expected = Counter()
    for tile, cell, weight in zip(tiles, cells, weights):
        expected[tile, cell] += weight
    assert dict(zip(zip(result.tiles, result.cells), result.counts)) == expected
    assert (result.tiles[result.places] == tiles).all() and (
        result.cells[result.places] == cells
    ).all()


def test_stripe_load_does_not_exceed_band_limit(spark):
    samples = np.random.default_rng(2).zipf(1.3, 100_000)
    _, inverse, counts = np.unique(samples, return_inverse=True, return_counts=True)
    ranks = np.argsort(np.argsort(-counts, kind="stable"))[inverse]
    ranked_df = create_summary_df(
        spark, enumerate(np.bincount(ranks).tolist()), "rank long, count long"
    )
    codes = np.sort(
        ranked_df.select(encode_rank(col("rank"), col("count"), 500)).toArrow()[0]
    )

    left_bands, right_bands, result = count_pairs(ranks[:-1], ranks[1:], codes)
    pairs = decode_pair_ranks(
        left_bands[result.tiles], right_bands[result.tiles], result.cells
    )
    assert dict(zip(zip(*pairs), result.counts)) == Counter(zip(ranks[:-1], ranks[1:]))
    loads = np.bincount(result.tiles, result.counts)
    is_single_cell = tile_areas(left_bands, right_bands) == 1
    stripes = assign_stripes(left_bands, right_bands)
    assert ((stripes == NO_STRIPE) == is_single_cell).all()
    assert (
        np.bincount(stripes[~is_single_cell], loads[~is_single_cell]).max()
        <= 500
        < loads[is_single_cell].max()
    )


@pytest.mark.parametrize(
    "arrays", [[[]], [[1, -1], [], [2**31 - 1, -(2**31)]], [[2**31], [0, -(2**63)]]]
)
def test_pack_unpack_round_trip(arrays):
    assert [
        array.tolist()
        for array in unpack(pack(*(np.array(values, np.int64) for values in arrays)))
    ] == arrays


def test_collocations_match_hand_computed_example(spark):
    rows = [
        (
            "en",
            "New\tYork city. new york CITY, new york city; new york city! new york\nnew",
        ),
        (None, "ha ha ha ha"),
    ]
    # "new york" and "york city" are subsumed: the longer phrase covers 4 of 5 and 4 of 4 occurrences, respectively.
    assert collect_sorted_rows(
        find_collocations(create_summary_df(spark, rows, TEXT_SCHEMA), min_count=2)
    ) == [
        ("en", 1, "new york city", 4, 6, 4, 15, 800_000),
        ("und", 1, "ha ha", 3, 4, 4, 4, 750_000),
        ("und", 2, "ha ha ha", 2, 4, 3, 4, 571_428),
    ]


def test_small_blocks_and_bands_match_brute_force_with_skew_and_ties(spark):
    rng = random.Random(3)
    words = [
        "the",
        "The",
        "of",
        "É",
        "é",
        "～",
        "🍵",
        "a\0b",
        "x\xa0y",
        ",",
        "\v",
        *(f"w{n}" for n in range(60)),
    ]
    weights = [40, 10, 20, *[4] * 8, *[1] * 60]
    langs = ["en", "en", "", "und", None]
    rows = [
        (rng.choice(langs), " ".join(rng.choices(words, weights, k=90)))
        for _ in range(150)
    ]
    rows += [("en", "one two three four five six seven")] * 75
    settings = {"min_count": 3, "max_words": 5, "top": 400}

    result_df = find_collocations(
        create_summary_df(spark, rows, TEXT_SCHEMA),
        **settings,
        block_bytes=2000,
        band_occurrences=300,
    )
    assert collect_sorted_rows(result_df) == brute_force.collocations(rows, **settings)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    expected = brute_force.collocations(
        [(None, text) for _, text in make_edge_case_rows()], min_count=2
    )
    assert collect_sorted_rows(find_collocations(odd_docs, min_count=2)) == expected
    assert collect_sorted_rows(find_collocations(no_docs)) == []
    with pytest.raises(ValueError, match="max_words"):
        find_collocations(odd_docs, max_words=1)


def test_scores_stay_exact_beyond_64_bits(spark):
    count, left, right = 2**62 - 1, 2**63 - 1, 2**62
    schema = "lang string, words array<string>, count long, heads array<long>, tails array<long>"
    pairs_df = create_summary_df(
        spark, [("en", ["a", "b"], count, [left, count], [count, right])], schema
    )
    scored_df = score_phrases(PhraseCounts(None, [None, pairs_df]), 80)
    assert collect_sorted_rows(scored_df, "score") == [
        (2_000_000 * count // (left + right),)
    ]


def test_job_matches_brute_force_on_sample_documents(spark, sample_dir):
    result_df = jobs.phrase_collocations(spark, sample_dir)
    expected = brute_force.collocations(
        (row["lang"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    )
    assert result_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert collect_sorted_rows(result_df) == expected and len(expected) > 100
