"""Tests for detecting benchmark contamination in documents."""

import os
import random

import pytest

from shelfcast.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from shelfcast.llm.jobs import benchmark_overlaps
from shelfcast.session import create_summary_df
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    read_table_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows

COUNT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


def make_benchmark_df(spark, items):
    return create_summary_df(spark, items, "item_id long, text string")


def expected_rows(rows, items, window_size=10):
    results = brute_force.contamination([text for _, text in rows], items, window_size)
    return sort_rows((doc_id, *result) for (doc_id, _), result in zip(rows, results))


def make_random_text(rng, word_limit):
    return " ".join(rng.choices(["a", "B", "c,", "dé"], k=rng.randrange(word_limit)))


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_contamination_matches_brute_force_for_any_block_size(spark, block_bytes):
    rng = random.Random(3)
    texts = [
        f"{make_random_text(rng, 40)} other {make_random_text(rng, 20)}"
        for _ in range(50)
    ]
    items = [(item_id, make_random_text(rng, 12)) for item_id in range(20)]
    result_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, items), 5, block_bytes
    )
    assert collect_sorted_rows(result_df, *COUNT_COLUMNS) == expected_rows(
        list(enumerate(texts)), items, 5
    )


def test_corpus_is_scanned_once_without_shuffle_for_multiple_blocks(spark):
    items = [(n, prose(n, 12)) for n in range(30)]
    docs_df = documents(spark, [prose(7, 12), prose(99, 12)]).coalesce(1)
    scan_count = spark.sparkContext.accumulator(0)
    instrumented_df = docs_df.mapInArrow(
        lambda batches: scan_count.add(1) or batches, docs_df.schema
    )
    clean_df = drop_contaminated(
        instrumented_df, make_benchmark_df(spark, items), block_bytes=300
    )
    contamination_df = find_contamination(
        instrumented_df, make_benchmark_df(spark, items), block_bytes=300
    )

    assert collect_sorted_rows(clean_df, "doc_id") == [(1,)] and collect_sorted_rows(
        contamination_df, "doc_id", "item_ids"
    ) == [(0, [7]), (1, [])]
    assert scan_count.value == 2 and "Exchange" not in get_physical_plan(
        clean_df
    ) + get_physical_plan(contamination_df)


def test_matches_report_offsets_and_do_not_span_documents(spark):
    words = prose("item", 16).split()
    texts = [
        "Intro: " + "-".join(words[2:14]),
        " ".join(words[:9]),
        " ".join(words[9:]),
    ]
    benchmark_df = create_summary_df(
        spark, [("math/7", " ".join(words))], "item_id string, text string"
    )
    rows_by_id = collect_by_id(
        find_contamination(documents(spark, texts).coalesce(1), benchmark_df)
    )
    assert [rows_by_id[doc_id].matches for doc_id in range(3)] == [
        [(1, 13, "math/7")],
        [],
        [],
    ]


def test_longest_matches_returns_length_and_position_for_each_suffix(spark):
    rng = random.Random(4)
    texts = [make_random_text(rng, 30) for _ in range(20)]
    item_text = f"{make_random_text(rng, 60)} nowhere a"
    docs = list(map(brute_force.words_of, texts))
    item_words = brute_force.words_of(item_text)
    expected_lengths = {
        start: max(
            len(os.path.commonprefix([item_words[start:], doc[offset:]]))
            for doc in docs
            for offset in range(len(doc))
        )
        for start in range(len(item_words))
    }
    matches = longest_matches(
        documents(spark, texts), make_benchmark_df(spark, [(1, item_text)])
    ).collect()
    assert {row.item_word: row.length for row in matches} == {
        start: n for start, n in expected_lengths.items() if n
    }
    for row in matches:
        assert (
            docs[row.doc_id][row.doc_word :][: row.length]
            == item_words[row.item_word :][: row.length]
        )


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    items = [
        (1, None),
        (2, ""),
        (3, "ONE"),
        (3, "ONE"),
        (4, prose("shared", 12)),
        (None, prose("no id", 11)),
    ]
    benchmark_df = make_benchmark_df(spark, items)
    assert collect_sorted_rows(
        find_contamination(odd_docs, benchmark_df), *COUNT_COLUMNS
    ) == expected_rows(make_edge_case_rows(), items)
    assert collect_sorted_rows(drop_contaminated(odd_docs, benchmark_df), "doc_id") == [
        (n,) for n in (1, 2, 3, 4, 6, 7, 9, 10, None)
    ]
    assert collect_sorted_rows(
        drop_contaminated(odd_docs, benchmark_df.limit(0))
    ) == collect_sorted_rows(odd_docs)
    assert find_contamination(no_docs, benchmark_df).count() == 0


def test_overlap_report_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    assert collect_sorted_rows(
        benchmark_overlaps(spark, sample_dir).drop("matches")
    ) == [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(sorted(map(str, item_ids))).encode()),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in expected_rows(rows, items)
    ]
