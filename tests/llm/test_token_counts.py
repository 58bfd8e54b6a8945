"""Test token counts against the `tokenizers` library. The test texts and small vocabularies are synthetic."""

import json
import random
import string
from functools import cache
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from shelfcast.llm import array_merging, jobs
from shelfcast.llm.array_merging import MergeTable, byte_alphabet
from shelfcast.llm.token_counts import TokenCounter, count_tokens
from shelfcast.llm.tokenizing import resolve_tokenizer_path
from tests.llm.brute_force import encoded
from tests.llm.corpora import sort_rows, make_edge_case_rows, read_table_rows
from tests.support import get_physical_plan, collect_sorted_rows

VOCABULARIES = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [
    *"aAsT'.,!<|>=7 \n\t\r\0\x1c\x85\xa0\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}İΣßǅ²½Ⅷ日🙂",
    *"e\N{COMBINING ACUTE ACCENT}\N{COMBINING LONG SOLIDUS OVERLAY}\N{HANGUL CHOSEONG HIEUH}\N{HANGUL JUNGSEONG A}",
    *(
        "'ll",
        "'RE",
        "é",
        "the",
        " The",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@cache
def loaded(name):
    return TokenCounter.from_file(resolve_tokenizer_path(name)), Tokenizer.from_file(
        resolve_tokenizer_path(name)
    )


def count_reference_tokens(texts, name=jobs.TOKENIZER):
    return [
        len(loaded(name)[1].encode(text or "", add_special_tokens=False))
        for text in texts
    ]


def count_actual_tokens(texts, name):
    return loaded(name)[0].count(pa.array(map(encoded, texts), pa.binary())).tolist()


def make_small_bpe_model(*merges):
    tokens = [*byte_alphabet(), *(merge.replace(" ", "") for merge in merges)]
    return {
        "type": "BPE",
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": list(merges),
    }


def test_merges_lowest_rank_pair_first_in_each_sequence():
    table = MergeTable.from_model(
        make_small_bpe_model("b c", "a b", "a a", "aa aa", "ab d")
    )
    cases = {
        b"abd": 1,
        b"abcd": 3,
        b"": 0,
        b"aaa": 2,
        b"a": 1,
        b"b": 1,
        b"c": 1,
        b"aaaaaaaaa": 3,
        b"aab": 2,
    }
    assert table.count_symbols(pa.array(list(cases))).tolist() == list(cases.values())


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
        ).map("".join),
        max_size=6,
    )
)
def test_counts_match_reference_for_arbitrary_text(name, texts):
    assert count_actual_tokens(texts, name) == count_reference_tokens(texts, name)


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aaahet=日 ", max_size=60), max_size=6), st.integers(0, 4))
def test_in_place_merging_matches_reference_after_any_number_of_full_scans(
    name, texts, n_scans
):
    with patch.object(array_merging, "_FULL_SCANS", n_scans):
        assert count_actual_tokens(texts, name) == count_reference_tokens(texts, name)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_counts_match_reference_for_very_long_pre_tokens(name):
    letters = "".join(random.Random(1).choices(string.ascii_lowercase, k=1_000_000))
    texts = [
        letters,
        letters[:20_000],
        "a" * 100_001,
        "ha" * 5000,
        "=" * 3333,
        " " * 1000,
        "日本語" * 2000,
    ]
    assert count_actual_tokens(texts, name) == count_reference_tokens(texts, name)


@pytest.mark.parametrize(
    ("part", "change"),
    [
        ("model", {"dropout": 0.1}),
        ("model", {"vocab": {"a": 0}, "merges": []}),
        ("model", make_small_bpe_model("ab c", "a b")),
        ("pre_tokenizer", {"use_regex": False}),
        ("pre_tokenizer", {"add_prefix_space": True}),
    ],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, part, change):
    config = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config[part] |= change
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="counting needs"):
        TokenCounter.from_file(tmp_path / "tokenizer.json")


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    path = resolve_tokenizer_path(jobs.TOKENIZER)
    expected = (
        (doc_id, len(encoded(text)), *count_reference_tokens([text]))
        for doc_id, text in make_edge_case_rows()
    )
    assert collect_sorted_rows(count_tokens(odd_docs, path)) == sort_rows(expected)
    assert count_tokens(no_docs, path).count() == 0

    # Intentionally malformed: the last byte is not valid UTF-8.
    malformed_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"tea \xff").cast("string").alias("text")
    )
    assert collect_sorted_rows(count_tokens(malformed_df, path)) == [
        (0, 5, *count_reference_tokens(["tea \N{REPLACEMENT CHARACTER}"]))
    ]


def test_job_matches_reference_on_sample_documents(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    result_df = jobs.document_token_counts(spark, sample_dir)
    counts = count_reference_tokens(row["text"] for row in rows)
    assert collect_sorted_rows(result_df) == sorted(
        (r["doc_id"], len(encoded(r["text"])), n, n > 2048)
        for r, n in zip(rows, counts)
    )
    assert "Exchange" not in get_physical_plan(result_df)
