"""Tests for licence notice detection."""

from unittest.mock import patch

import pytest

from shelfcast.llm import licenses
from shelfcast.llm.jobs import license_labels
from shelfcast.llm.license_templates import STANDARD_NOTICES, Template
from shelfcast.llm.licenses import scan_licenses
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

BASE_LICENSE_COLUMNS = (
    "doc_id",
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
)


def test_finds_every_base_phrase_occurrence(spark):
    texts = [
        "under the MIT license",
        "CC BY-NC cc by nc; Cc_By/nC cc by",
        "license mit the under",
        "mit license",
        "under the\nMIT\tLicense, and the Apache License, Version 2.0",
        "under the MIT licenseé, Apache License Version 20, acc by nc",
        "under the new MIT license",
        f"{prose(0, 5000)} cc by nc " * 3,
    ]
    expected = [
        (doc_id, *brute_force.base_licenses(text)) for doc_id, text in enumerate(texts)
    ]
    duplicated_df = documents(spark, texts).union(documents(spark, texts))
    assert collect_sorted_rows(
        scan_licenses(duplicated_df), *BASE_LICENSE_COLUMNS
    ) == sort_rows(expected * 2)


def test_each_standard_notice_matches_only_its_own_label(spark):
    texts = [
        f"{prose(n, 20)}\n{notice.text}\n{prose(n, 9)}"
        for n, notice in enumerate(STANDARD_NOTICES)
    ]
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, texts)), "doc_id", "labels", "score", "n_base"
    )
    assert actual == [
        (n, [notice.label], 1.0, 0) for n, notice in enumerate(STANDARD_NOTICES)
    ]


def test_matching_tolerates_small_edits_but_requires_key_phrase_and_word_order(spark):
    # The notice and its modified variants are synthetic.
    terms = [f"term{n}" for n in range(40)]
    notice = " ".join(terms)
    texts = [
        f"{notice} may be shared",
        f"{notice.replace('term2 ', '').replace('term5 ', 'term5 and also ')} may be shared",
        f"{notice} may not be shared",
        f" {prose(0, 30)} ".join([*terms, "may be shared"]),
        "may be shared",
    ]
    rows_by_id = collect_by_id(
        scan_licenses(
            documents(spark, texts), [Template("own", notice + " {{may be shared}}")]
        )
    )
    assert [rows_by_id[n].labels for n in range(5)] == [["own"], ["own"], [], [], []]
    assert (
        rows_by_id[0].score == 1 > rows_by_id[1].score > 0.6 > rows_by_id[2].score == 0
    )


def test_handles_edge_case_rows_and_empty_input_without_python_udfs(odd_docs, no_docs):
    result_df = scan_licenses(odd_docs)
    assert collect_sorted_rows(result_df, *BASE_LICENSE_COLUMNS) == sort_rows(
        (doc_id, *brute_force.base_licenses(text))
        for doc_id, text in make_edge_case_rows()
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
    assert scan_licenses(no_docs).count() == 0
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(odd_docs, [Template("own", "no braces")])


def test_results_match_with_and_without_template_broadcast(spark, odd_docs):
    notices_df = documents(
        spark,
        [
            f"{prose(n, 20)} {notice.text} cc by nc"
            for n, notice in enumerate(STANDARD_NOTICES)
        ],
    )
    docs = odd_docs.select(*notices_df.columns).union(notices_df).union(notices_df)
    with patch.object(licenses, "BROADCAST_TEMPLATE_BYTES", 0):
        non_broadcast_rows = collect_sorted_rows(scan_licenses(docs))
    assert non_broadcast_rows == collect_sorted_rows(scan_licenses(docs))


def test_job_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows_by_id = collect_by_id(license_labels(spark, sample_dir))
    for doc in read_table_rows(sample_dir, "documents"):
        *counts, labels = brute_force.base_licenses(doc["text"])
        row = rows_by_id.pop(doc["doc_id"])
        assert [row[name] for name in BASE_LICENSE_COLUMNS[1:]] == [
            *counts,
            ",".join(labels),
        ]
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert not rows_by_id
