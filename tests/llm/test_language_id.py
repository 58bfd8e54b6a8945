"""Tests for word-level language identification. The three test languages are synthetic."""

import re
import tracemalloc
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit

from shelfcast.llm.crf import SequenceBatch
from shelfcast.llm.hashing import GOLDEN_GAMMA
from shelfcast.llm.jobs import document_languages
from shelfcast.llm.language_id import (
    LanguageModel,
    LanguageSettings,
    fit_language_model,
    identify_languages,
)
from shelfcast.session import create_summary_df
from tests.llm import brute_force
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_id,
    documents,
    prose,
    read_table_rows,
)
from tests.support import collect_sorted_rows

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "sch ung ver ein keit zu ba".split(),
    "cc": "да ни жо ру пе".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 600, "bb": 100, "cc": 5}
    rows = [
        (n, prose(n, 50, LANGUAGES[lang]), lang)
        for lang, n_docs in doc_counts.items()
        for n in range(n_docs)
    ]
    docs = create_summary_df(
        spark,
        [*rows, (1, None, "dd"), (2, "ba ko", None)],
        "doc_id long, text string, lang string",
    )
    return fit_language_model(docs, LanguageSettings(max_training_docs=150))


@pytest.mark.parametrize("block_tokens", [1, 2, 3, 100])
def test_forward_backward_matches_sum_over_all_label_sequences(block_tokens):
    rng = np.random.default_rng(0)
    offsets = np.array([0, 0, 7, 8, 8, 12])
    scores = rng.normal(0, 2, (12, 3))
    transitions = rng.normal(0, 1, (3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for tokens in (
        np.arange(start, end) for start, end in pairwise(offsets) if start < end
    ):
        paths = np.array(list(product(range(3), repeat=len(tokens))))
        weights = np.exp(
            scores[tokens, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        np.add.at(marginals, (tokens, paths), weights[:, None] / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
    actual = SequenceBatch(offsets, block_tokens).expectations(scores, transitions)
    np.testing.assert_allclose(actual[0], marginals)
    np.testing.assert_allclose(actual[1], transition_counts)


def test_marginals_stay_finite_for_long_sequence_with_extreme_scores():
    scores = np.random.default_rng(0).normal(0, 5000, (50_000, 4))
    marginals = SequenceBatch(np.array([0, 50_000])).marginals(scores, 5 * np.eye(4))
    np.testing.assert_allclose(marginals.sum(axis=1), 1)
    assert np.mean(marginals.argmax(axis=1) == scores.argmax(axis=1)) > 0.99


def test_marginals_are_exact_with_long_range_dependency():
    scores = np.zeros((3000, 3))
    scores[0, 1] = 9
    actual = SequenceBatch(np.array([0, 3000]), block_tokens=100).marginals(
        scores, 20 * np.eye(3)
    )
    np.testing.assert_allclose(
        actual, brute_force.label_marginals(scores, 20 * np.eye(3))
    )


def test_marginals_avoid_per_block_matrices_with_many_languages():
    rng = np.random.default_rng(1)
    scores = rng.normal(0, 3, (400, 176))
    transitions = rng.normal(0, 1, (176, 176)) + 6 * np.eye(176)
    tracemalloc.start()
    actual = SequenceBatch(np.array([0, 400]), block_tokens=4).marginals(
        scores, transitions
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_allclose(actual, brute_force.label_marginals(scores, transitions))
    assert peak_bytes < 10 * scores.nbytes < 100 * transitions.nbytes


def test_predictions_match_reference_scorer_using_same_model(spark, model):
    def hash_ngram(ngram):
        value = 0
        for char in ngram:
            value = (value ^ value >> 29 ^ ord(char)) * GOLDEN_GAMMA % 2**64
        return value

    def score_word(word):
        hashes = [
            hash_ngram(ngram)
            for size in (1, 2, 3)
            for ngram in brute_force.windows(word, size)
        ]
        for size in range(1, min(len(word), 4) + 1):
            hashes += [
                (hash_ngram(word[:size]) + 1) * GOLDEN_GAMMA % 2**64,
                (hash_ngram(word[-size:]) + 2) * GOLDEN_GAMMA % 2**64,
            ]
        lexicon_features = [
            2**17 + index
            for index, lexicon in enumerate(model.lexicons)
            if word in lexicon
        ]
        return model.weights[
            :, [value >> 47 for value in hashes] + lexicon_features
        ].sum(axis=1, dtype=float)

    def predict_reference(text):
        scores = np.array(
            [score_word(word) for word in re.findall(r"[^\W\d_]+", text.lower())]
        )
        mean_marginals = brute_force.label_marginals(scores, model.transitions).mean(
            axis=0
        )
        return model.languages[mean_marginals.argmax()], pytest.approx(
            mean_marginals.max()
        )

    word_counts = [(1, 0, 0), (3, 4, 2), (400, 300, 350), (0, 2, 700)]
    texts = [
        "。7".join(map(prose, counts, counts, LANGUAGES.values())).title()
        for counts in word_counts
    ]
    actual = collect_sorted_rows(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1:] for row in actual] == list(map(predict_reference, texts))


def test_learns_whole_words_for_language_with_mostly_null_texts(spark):
    long_word = "да" * 50
    rows = [(n, prose(n, 20), "aa") for n in range(30)] + [
        (n, None if n % 2 else "1 2", "cc") for n in range(5000)
    ]
    rows += [(n, f"{long_word} {prose(n, 5, LANGUAGES['cc'])}", "cc") for n in range(3)]
    docs = create_summary_df(spark, rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs, LanguageSettings(max_training_docs=40))
    assert model.languages == ["aa", "cc"] and long_word in model.lexicons[1]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def collect_predictions(held_out_label):
        rows = [
            (
                n,
                prose(n, 20, LANGUAGES[lang]),
                held_out_label if zlib.crc32(b"%d" % n) % 4 == 2 else lang,
            )
            for n, lang in enumerate(["aa", "bb"] * 20)
        ]
        docs = create_summary_df(spark, rows, "doc_id long, text string, lang string")
        docs.write.parquet(f"{tmp_path}/{held_out_label}/documents.parquet")
        return collect_sorted_rows(
            document_languages(spark, f"{tmp_path}/{held_out_label}")
        )

    assert collect_predictions("aa") == collect_predictions("zz")


def test_model_learns_rare_language_and_favours_self_transitions(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_segments_code_switched_text_and_resolves_ambiguous_word_from_context(
    spark, model
):
    segments = [
        ("aa", prose("x", 30)),
        ("bb", "verkeit schung ba einzu ungsch"),
        ("cc", "ДАНИ Жору педа"),
    ]
    text = ". ".join(segment for _, segment in segments)
    (row,) = identify_languages(documents(spark, [text]), model).collect()
    assert [
        (lang, text.encode()[start:end].decode()) for lang, start, end in row.segments
    ] == segments
    assert row.lang_pred == "aa" and row.score == pytest.approx(30 / 38, abs=0.03)


def test_prediction_uses_full_text(spark, model):
    text = f"{prose(1, 5000, LANGUAGES['bb'])} {prose(2, 6000)}"
    assert identify_languages(documents(spark, [text]), model).first().lang_pred == "aa"


def test_model_round_trip_preserves_predictions(
    spark, odd_docs, no_docs, model, tmp_path
):
    untrained = fit_language_model(no_docs.withColumn("lang", lit("aa")))
    for name, original in (("trained", model), ("untrained", untrained)):
        original.to_table(spark).write.parquet(f"{tmp_path}/{name}")
        loaded = LanguageModel.from_table(
            spark.read.parquet(f"{tmp_path}/{name}").orderBy(desc("lang"))
        )
        assert collect_sorted_rows(
            identify_languages(odd_docs, loaded)
        ) == collect_sorted_rows(identify_languages(odd_docs, original))


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model):
    predictions = collect_sorted_rows(
        identify_languages(odd_docs, model), "doc_id", "lang_pred", "score"
    )
    assert [doc_id for doc_id, lang, _ in predictions if lang == "und"] == [
        1,
        2,
        3,
        4,
        None,
    ]
    assert len(predictions) == odd_docs.count() and all(
        0 <= score <= 1 for _, _, score in predictions
    )
    assert identify_languages(no_docs, model).count() == 0
    for training_df, expected in ((odd_docs, {"aa", "und"}), (no_docs, {"und"})):
        fitted_model = fit_language_model(training_df.withColumn("lang", lit("aa")))
        assert {
            row.lang_pred
            for row in identify_languages(odd_docs, fitted_model).collect()
        } == expected


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    predictions = collect_by_id(document_languages(spark, sample_dir))
    docs = read_table_rows(sample_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.97
    )
