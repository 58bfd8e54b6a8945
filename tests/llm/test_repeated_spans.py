"""Tests for exact substring deduplication."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.batches import sizes_to_offsets
from shelfcast.llm.jobs import repeated_span_report
from shelfcast.llm.repeated_spans import find_repeated_spans, remove_repeated_spans
from shelfcast.llm.run_length_index import RunLengthIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    read_table_rows,
    replace_words,
)
from tests.support import collect_sorted_rows


def build_index(texts):
    return RunLengthIndex(
        np.frombuffer(b"".join(texts), np.uint8),
        sizes_to_offsets([len(text) for text in texts]),
    )


def expected_rows(rows, min_length):
    results = brute_force.repeated_spans([text for _, text in rows], min_length)
    return sort_rows(
        (doc_id, len(brute_force.encoded(text)), *result)
        for (doc_id, text), result in zip(rows, results)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"aaab\0\xff"), max_size=25).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other in suffixes[:i] + suffixes[i + 1 :]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert build_index(texts).matching_statistics().tolist() == expected


def test_duplicate_texts_do_not_increase_run_count():
    text = prose(0, 200).encode()
    assert build_index([text] * 50).n_runs == build_index([text]).n_runs


@pytest.mark.parametrize("passages_per_anchor", [2, 1000])
def test_spans_match_brute_force_for_any_anchor_partitioning(
    spark, passages_per_anchor
):
    passage = prose("passage", 60)
    long_text = prose("long", 12_000)
    at_threshold = prose("exact", 60).replace("é", "e")[:200]
    below_threshold = prose("short", 60).replace("é", "e")[:199]
    texts = [
        *(f"{prose(n, n)} {passage} {prose(-n, 40 - n)}" for n in range(1, 30)),
        *(long_text, replace_words(long_text, *range(0, 12_000, 45))),
        *(
            f"<{at_threshold}>",
            f"[{at_threshold}]",
            f"<{below_threshold}>",
            f"[{below_threshold}]",
        ),
        *(
            "x" * 200,
            "y" * 201,
            "abc" * 1500,
            f"{prose('twice', 50)}|{prose('twice', 50)}",
        ),
        *(prose("split", 60)[:150], prose("split", 60)[150:], prose("split", 60)[:300]),
    ]
    result_df = find_repeated_spans(
        documents(spark, texts), passages_per_anchor=passages_per_anchor
    )
    assert collect_sorted_rows(result_df) == expected_rows(list(enumerate(texts)), 200)


@pytest.mark.parametrize("min_length", [1, 13])
def test_short_spans_match_brute_force_on_small_alphabet(spark, min_length):
    rng = random.Random(min_length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60)] + [
        "c"
    ]
    result_df = find_repeated_spans(
        documents(spark, texts), min_length, passages_per_anchor=20
    )
    assert collect_sorted_rows(result_df) == expected_rows(
        list(enumerate(texts)), min_length
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert collect_sorted_rows(find_repeated_spans(odd_docs)) == expected_rows(
        make_edge_case_rows(), 200
    )
    assert find_repeated_spans(no_docs).count() == 0


def test_removal_respects_utf8_boundaries_and_drops_only_newly_empty_documents(spark):
    shared_text = prose("shared", 60)
    unique_text = prose("own", 60)
    # In the first two texts, the repeated span starts and ends inside a multi-byte character.
    texts = [
        f"Aé{shared_text}äB",
        f"Cũ{shared_text}öD",
        shared_text,
        unique_text,
        "",
        None,
    ]
    deduplicated_df = remove_repeated_spans(documents(spark, texts))
    assert collect_sorted_rows(deduplicated_df) == [
        (0, "AB"),
        (1, "CD"),
        (3, unique_text),
        (4, ""),
        (5, None),
    ]


def test_job_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert collect_sorted_rows(repeated_span_report(spark, sample_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            brute_force.sha256(retained_bytes),
        )
        for doc_id, n_bytes, spans, retained_bytes in expected_rows(rows, 200)
    ]
