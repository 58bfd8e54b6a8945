"""Tests for rule-based URL filtering. All URLs are synthetic."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfcast.llm.digest_array import DigestArray
from shelfcast.llm.jobs import URL_RULES, url_verdicts
from shelfcast.llm.jobs_sql import URL_VERDICTS_SQL
from shelfcast.llm.url_filter import RULE_SCHEMA, classify_urls
from shelfcast.session import create_summary_df
from tests.llm import brute_force
from tests.support import assert_same_table, get_physical_plan, collect_sorted_rows

RULES = [
    *URL_RULES,
    ("block", "Whole.test", None),
    ("allow", "a.tie.test", "/"),
    ("block", "tie.test", "/xy"),
    ("allow", "both.test", "/é"),
    ("block", "both.test", "/é"),
    ("block", None, "/"),
]
# Each case is an input URL followed by its expected host, path, rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    (
        "http://a.Example.NET/en/x?q=/de/",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?x=/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("://net/#://org/fr/", "net", "/", "net/", "block"),
    ("http:///fr/", "", "/fr/", None, "allow"),
    ("ftp://É.org/fr/\nx", "É.org", "/fr/\nx", "org/fr/", "allow"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("http://x.whole.test#top", "x.whole.test", "", "whole.test", "block"),
    ("http://a.tie.test/xyz", "a.tie.test", "/xyz", "a.tie.test/", "allow"),
    ("http://both.test/é", "both.test", "/é", "both.test/é", "block"),
    (f"http://{'a.' * 50_000}net/", f"{'a.' * 50_000}net", "/", "net/", "block"),
]


@pytest.fixture(scope="module")
def pages(spark):
    urls_df = create_summary_df(
        spark, enumerate(case[0] for case in CASES), "page_id long, url string"
    )
    return urls_df.withColumns(
        {name: lit("mine") for name in ("host", "rule", "decision")}
    )


@pytest.mark.parametrize("options", [{}, {"shard_entries": 2}, {"max_index_bytes": 0}])
def test_longest_matching_rule_takes_precedence(spark, pages, options):
    classified_df = classify_urls(
        pages.union(pages), create_summary_df(spark, RULES, RULE_SCHEMA), **options
    )
    assert collect_sorted_rows(classified_df) == sorted(
        [(page_id, *case[1:]) for page_id, case in enumerate(CASES)] * 2,
        key=lambda r: r[0],
    )


@pytest.mark.parametrize("options", [{"shard_entries": 16}, {"max_index_bytes": 0}])
def test_random_rules_and_urls_match_brute_force(spark, options):
    def sample_parts(parts, max_count):
        return rng.choices(parts, k=rng.randint(1, max_count))

    rng = random.Random(5)
    host_labels = ["a", "b", "ab", "test"]
    path_chars = ["/", "/", "x", "y", "é"]
    verdicts = rng.choices(["allow", "block"], k=90)
    rules = [
        (
            verdict,
            ".".join(sample_parts(host_labels, 3)),
            "/" + "".join(sample_parts(path_chars, 3))[1:],
        )
        for verdict in verdicts
    ]
    urls = [
        f"http://{'.'.join(sample_parts([*host_labels, 'AB'], 4))}{''.join(sample_parts([*path_chars, '?', '#'], 6))}"
        for _ in range(2000)
    ]
    pages_df = create_summary_df(spark, enumerate(urls), "page_id long, url string")
    expected = [(n, *brute_force.url_verdict(url, rules)) for n, url in enumerate(urls)]
    assert (
        collect_sorted_rows(
            classify_urls(
                pages_df, create_summary_df(spark, rules, RULE_SCHEMA), **options
            )
        )
        == expected
    )
    assert len({rule for *_, rule, _ in expected}) > 20


def test_classify_urls_avoids_shuffle_and_handles_empty_inputs(spark, pages):
    rules_df = create_summary_df(spark, RULES, RULE_SCHEMA)
    assert "Exchange" not in get_physical_plan(classify_urls(pages, rules_df))
    assert set(
        collect_sorted_rows(
            classify_urls(pages, rules_df.limit(0), default="block"), "rule", "verdict"
        )
    ) == {(None, "block")}
    assert classify_urls(pages.limit(0), rules_df).count() == 0


def test_malformed_rule_raises(spark, pages):
    with pytest.raises(Exception, match="not a URL rule: deny net /"):
        classify_urls(
            pages, create_summary_df(spark, [("deny", "net", "/")], RULE_SCHEMA)
        )


def test_digest_collisions_are_resolved_by_comparing_keys():
    entries = pa.record_batch(
        {
            "digest": [1, 5, 5, 9],
            "key": [b"a", b"b", b"c", b"d"],
            "value": [10, 20, 30, 40],
        }
    )
    indices, values = DigestArray(entries).probe(
        pa.array([b"c", b"x", b"b", b"d", b"z"]), np.array([5, 5, 5, 9, 99])
    )
    assert (indices.tolist(), values.to_pylist()) == ([0, 2, 3], [30, 20, 40])


def test_sample_page_verdicts_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        assert_same_table(
            url_verdicts(spark, sample_dir),
            connection.sql(URL_VERDICTS_SQL).to_arrow_table(),
        )
