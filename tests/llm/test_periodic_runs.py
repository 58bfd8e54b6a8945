"""Test periodic run detection against a brute-force search over all periods, using synthetic texts."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs, suffix_classes
from shelfcast.llm.periodic_runs import find_periodic_runs, remove_periodic_repeats
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    read_table_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows

REPEATED_UNITS = st.lists(
    st.tuples(st.lists(st.integers(1, 3), min_size=1, max_size=7), st.integers(1, 6)),
    max_size=8,
)


def find_runs(symbols, min_length):
    return list(
        map(
            tuple,
            suffix_classes.periodic_runs(np.array([*symbols, 0]), min_length).tolist(),
        )
    )


def expected_row(doc_id, text):
    words = brute_force.encoded(text).split()
    runs, retained_words = brute_force.periodic_runs(words)
    return (
        doc_id,
        len(words),
        len(words) - len(retained_words),
        runs,
        b" ".join(retained_words).decode(),
    )


@settings(max_examples=400, deadline=None)
@given(REPEATED_UNITS, st.integers(1, 3), st.integers(1, 14))
def test_finds_each_run_once_with_its_smallest_period(units, n_copies, min_length):
    symbols = [
        symbol for unit, n_repeats in units for symbol in unit * n_repeats
    ] * n_copies
    with patch.object(suffix_classes, "_CHUNK_POSITIONS", 2):
        assert (
            find_runs(symbols, min_length)
            == brute_force.periodic_runs(symbols, min_length)[0]
        )


@pytest.mark.parametrize("min_length", [2, 12])
def test_finds_nested_runs_in_fibonacci_word(min_length):
    previous, word = [1], [1, 2]
    while len(word) < 2000:
        previous, word = word, word + previous
    assert find_runs(word, min_length) == brute_force.periodic_runs(word, min_length)[0]


def test_finds_two_long_runs_of_same_symbol():
    size = 100_000
    assert find_runs([1] * size + [2] + [1] * size, 12) == [
        (0, size, 1),
        (size + 1, size, 1),
    ]


def test_single_repeated_word_avoids_per_word_object_allocation():
    size = 50_000
    symbols = np.array([1] * size + [0])
    tracemalloc.start()
    try:
        runs = suffix_classes.periodic_runs(symbols, 12)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert runs.tolist() == [[0, size, 1]] and peak_bytes < 200 * size


def test_runs_match_hand_computed_examples(spark):
    sentence = prose("sentence", 40)
    texts = [
        "go " * 11,
        "go " * 12,
        f"so {'a b c ' * 4}a END",
        "Go go " * 6,
        f"{sentence} {sentence}",
        sentence,
    ]
    result_df = find_periodic_runs(documents(spark, texts).coalesce(1))
    assert collect_sorted_rows(result_df, "doc_id", "runs", "collapsed") == [
        (0, [], " ".join(["go"] * 11)),
        (1, [(0, 12, 1)], "go"),
        (2, [(1, 13, 3)], "so a b c END"),
        (3, [(0, 12, 2)], "Go go"),
        (4, [(0, 80, 40)], sentence),
        (5, [], sentence),
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_removing_repeats_preserves_surrounding_text(spark):
    texts = [
        "  Title\n\n" + "buy  now\t" * 7 + "\nend\n",
        "no\n repeats ",
        "é " * 12,
        None,
    ]
    assert collect_sorted_rows(remove_periodic_repeats(documents(spark, texts))) == [
        (0, "  Title\n\nbuy  now\t\nend\n"),
        (1, "no\n repeats "),
        (2, "é "),
        (3, None),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert collect_sorted_rows(find_periodic_runs(odd_docs)) == sort_rows(
        expected_row(*row) for row in make_edge_case_rows()
    )
    cleaned_df = remove_periodic_repeats(odd_docs)
    assert cleaned_df.columns == odd_docs.columns
    assert [
        row[:2]
        for row in set(collect_sorted_rows(cleaned_df))
        - set(collect_sorted_rows(odd_docs))
    ] == [(9, "日本語のテキスト 🙂 \0 ")]
    assert (
        find_periodic_runs(no_docs).count()
        == remove_periodic_repeats(no_docs).count()
        == 0
    )


def test_job_matches_brute_force_on_sample_documents(spark, sample_dir):
    expected = sorted(
        expected_row(row["doc_id"], row["text"])
        for row in read_table_rows(sample_dir, "documents")
    )
    assert collect_sorted_rows(jobs.periodic_run_report(spark, sample_dir)) == expected
