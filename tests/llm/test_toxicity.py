"""Tests for toxic passage detection and scoring. All toxic words are synthetic."""

import math
import random
import re
import zlib
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shelfcast.llm.jobs import toxicity_scores, train_toxicity
from shelfcast.llm.scripts import split_any_script
from shelfcast.llm.segments import ExtremeValueDistribution, maximal_segments
from shelfcast.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from shelfcast.llm.toxicity_lexicon import LexiconSettings
from shelfcast.llm.words import ALPHANUMERIC
from shelfcast.session import create_summary_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    prose,
    read_table_rows,
    replace_words,
)
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ["grolk", "snerg", *(f"wuxx{suffix}" for suffix in "abcdefgh")]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def training(spark):
    """Return clean and toxic documents with labels, including toxic near-duplicates that share a rare benign word."""
    clean = [prose(n, 80) + " wuxxley" * (n % 4 == 0) for n in range(400)]
    toxic = [
        f"{prose(-n, 40)} {TOXIC_WORDS[n % 2]} {TOXIC_WORDS[2 + n % 8]} {prose(n + 0.5, 40)}"
        for n in range(1000, 1050)
    ]
    near_duplicates = [
        replace_words(f"{prose('family', 300)} grolk snerg bystander", n)
        for n in range(40)
    ]
    labels = [(doc_id, int(doc_id >= len(clean))) for doc_id in range(490)]
    return documents(spark, clean + toxic + near_duplicates), labels


@pytest.fixture(scope="module")
def model(spark, training):
    docs_df, labels = training
    return train_toxicity(
        docs_df,
        create_summary_df(
            spark, [*labels, *labels[:9], (1, None), (None, 1)], LABEL_SCHEMA
        ),
    )


def find_max_scoring_segments(scores, start, end):
    """Find maximal segments by brute force: take the top-scoring one (shortest on ties) and recurse on both sides."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    total, _, best_start, best_end = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *find_max_scoring_segments(scores, start, best_start),
        (best_start, best_end, total),
        *find_max_scoring_segments(scores, best_end, end),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == find_max_scoring_segments(
        scores, 0, len(scores)
    )


def test_p_values_are_calibrated_for_short_and_long_texts():
    rng = np.random.default_rng(0)

    def sample_segment_scores(size):
        return np.array(
            [segment.score for segment in maximal_segments(rng.normal(-1.0, 1.0, size))]
            + [0.0]
        )

    distribution = ExtremeValueDistribution.fit(
        sample_segment_scores(400_000), 400_000, floor=1.5
    )
    for size in (100, 2000):
        p_values = np.exp(
            [
                distribution.log_p_values(sample_segment_scores(size), size).min()
                for _ in range(600)
            ]
        )
        assert 0.05 < np.mean(p_values < 0.1) < 0.16


def test_locates_each_toxic_passage_in_long_text(spark, model):
    text = f"{prose('a', 9000)} Grolk, snerg {prose('b', 9000)} wuxxa ba grolk! {prose('c', 2000)}"
    (row,) = score_toxicity(documents(spark, [text]), model).collect()
    assert [text.encode()[passage.start : passage.end] for passage in row.passages] == [
        b"Grolk, snerg",
        b"wuxxa ba grolk",
    ]
    assert row.score > 0.5


def test_scores_match_reference_implementation(spark, model):
    def compute_reference_score(text):
        lexicon = model.lexicon
        settings = model.lexicon.settings
        distribution = model.law
        tokens = re.findall(r"[^\W_]+", text.lower())
        log_odds = [
            lexicon.words.get(token, lexicon.stems.get(token[:4], 0))
            for token in tokens
        ]
        scores = [
            value if value >= settings.min_log_odds else -settings.gap_cost
            for value in log_odds
        ]
        totals = [
            total for _, _, total in find_max_scoring_segments(scores, 0, len(scores))
        ]
        surprisal = -sum(
            math.log(
                -math.expm1(
                    -distribution.rate
                    * len(scores)
                    * math.exp(-distribution.decay * total)
                )
            )
            for total in totals
        )
        return 1 / (
            1 + math.exp(-model.intercept - model.slope * math.log1p(surprisal))
        )

    rng = random.Random(6)
    words = [*TOXIC_WORDS, "WUXXZ", *prose("filler", 600).split()]
    texts = [
        "".join(word + rng.choice(" ,_，—\n") for word in rng.choices(words, k=n))
        for n in range(0, 200, 5)
    ]
    actual = collect_sorted_rows(
        score_toxicity(documents(spark, texts), model), "doc_id", "score"
    )
    assert [score for _, score in actual] == pytest.approx(
        list(map(compute_reference_score, texts))
    )
    assert len({score for _, score in actual}) > 20


def test_tokenizer_splits_on_punctuation_and_emits_ngrams_for_unspaced_scripts():
    texts = ["¿Qué—TAL？x绿茶，好", "茶🙂", "", "né" * 50]
    tokens = split_any_script(
        pa.array(map(str.encode, texts)), ALPHANUMERIC, with_ngrams=True
    )
    actual = [value.decode() for value in tokens.values.to_pylist()]
    assert actual == [
        "qué",
        "tal",
        "x",
        "绿",
        "绿茶",
        "茶",
        "好",
        "茶",
        "茶🙂",
        "🙂",
        "né" * 50,
    ]
    spans = zip(tokens.owners(), tokens.starts, tokens.sizes)
    assert [
        texts[doc_index].encode()[start : start + size].decode().lower()
        for doc_index, start, size in spans
    ] == actual


def test_learns_toxic_words_in_unspaced_text_and_of_any_length(spark):
    def make_text(seed, toxic_word="", separator=""):
        left, right = (
            "".join(
                random.Random(f"{seed}{side}").choices("日月山水木火土金人口手足", k=40)
            )
            for side in "lr"
        )
        return separator.join([left, toxic_word, right])

    long_toxic_word = "gr" + "o" * 80 + "lk"
    texts = [
        *map(make_text, range(300)),
        *(make_text(n, "魍魉") for n in range(300, 320)),
    ]
    texts += [f"{prose(n, 30)} {long_toxic_word}" for n in range(20)] + [
        prose(n, 30) for n in range(20, 300)
    ]
    labels_df = create_summary_df(
        spark, [(n, int(300 <= n < 340)) for n in range(len(texts))], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(spark, texts), labels_df)

    unseen_texts = [
        *(
            make_text(f"new{separator}", "魍魉", separator)
            for separator in (" ", "，", "")
        ),
        f"ba {long_toxic_word}",
        make_text("clean"),
    ]
    assert collect_sorted_rows(
        drop_toxic(documents(spark, unseen_texts), model), "doc_id"
    ) == [(4,)]
    with pytest.raises(ValueError, match="max_terms"):
        fit_toxicity(documents(spark, texts), labels_df, LexiconSettings(max_terms=2))


def test_stems_apply_only_to_unseen_words_and_near_duplicates_do_not_bias_benign_words(
    spark, model
):
    texts = [
        f"{prose('new', 60)} {words}"
        for words in ("wuxxy wuxxz", "wuxxley wuxxley", "bystander bystander")
    ]
    assert collect_sorted_rows(
        drop_toxic(documents(spark, texts), model), "doc_id"
    ) == [(1,), (2,)]


def test_model_round_trips_through_parquet(spark, model, tmp_path):
    model.to_table(spark).write.parquet(f"{tmp_path}/model")
    assert ToxicityModel.from_table(spark.read.parquet(f"{tmp_path}/model")) == model


def test_held_out_labels_do_not_leak_into_model(spark, training, model):
    docs_df, labels = training
    flipped_labels = [
        (doc_id, 1 - toxic if is_held_out(doc_id) else toxic)
        for doc_id, toxic in labels
    ]
    retrained = train_toxicity(
        docs_df, create_summary_df(spark, flipped_labels, LABEL_SCHEMA)
    )
    assert retrained.lexicon.words == pytest.approx(model.lexicon.words)
    assert (retrained.intercept, retrained.slope) == pytest.approx(
        (model.intercept, model.slope)
    )


def test_max_training_docs_is_enforced_with_duplicate_ids(spark):
    docs_df = create_summary_df(
        spark, [(n % 2, prose(n, 30)) for n in range(200)], DOCUMENT_SCHEMA
    )
    with patch.object(
        ExtremeValueDistribution, "fit", wraps=ExtremeValueDistribution.fit
    ) as fit_spy:
        fit_toxicity(
            docs_df,
            create_summary_df(spark, [(0, 0), (1, 0)], LABEL_SCHEMA),
            max_training_docs=20,
        )
    _, n_clean_tokens, _ = fit_spy.call_args.args
    assert n_clean_tokens == 20 * 30


def test_edge_case_rows_are_scored_and_retained(spark, odd_docs, no_docs, model):
    scores = [row.score for row in score_toxicity(odd_docs, model).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= score < 0.5 for score in scores)
    assert collect_sorted_rows(drop_toxic(odd_docs, model)) == collect_sorted_rows(
        odd_docs
    )
    assert score_toxicity(no_docs, model).count() == 0
    # These bytes are intentionally invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"ba\xff\xc3").cast("string").alias("text")
    )
    assert score_toxicity(invalid_utf8_df, model).first().score < 0.5


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0), (6, 0), (7, 0)]])
def test_model_trained_without_toxic_labels_drops_no_rows(spark, odd_docs, labels):
    model = fit_toxicity(odd_docs, create_summary_df(spark, labels, LABEL_SCHEMA))
    assert drop_toxic(odd_docs, model).count() == odd_docs.count()
    assert ToxicityModel.from_table(model.to_table(spark)) == model


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    predictions = collect_by_id(toxicity_scores(spark, sample_dir))
    assert all(
        row.held_out == is_held_out(doc_id) for doc_id, row in predictions.items()
    )
    labels = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if is_held_out(row["doc_id"])
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]].predicted == label
                    for row in labels
                    if row["toxic"] == label
                ]
            )
            >= 0.85
        )
