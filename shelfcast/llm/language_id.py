"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are prefixes, suffixes, character n-grams and membership in each language's lexicon of common words.
Learned transition weights disambiguate words using their neighbours. Documents usually have a single label, so
training concatenates passages from different documents into code-switched sequences with known word labels.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from shelfcast.llm.batches import sizes_to_offsets, run_bounds, share, make_text_udf
from shelfcast.llm.crf import SequenceBatch
from shelfcast.llm.hashing import GOLDEN_GAMMA
from shelfcast.llm.rows import doc_id, valid_text_bytes
from shelfcast.llm.scripts import split_any_script
from shelfcast.llm.words import ALPHABETIC, TokenizedTexts
from shelfcast.session import create_summary_df
from shelfcast.sources.tables import require_columns

UNDETERMINED = "und"

_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_PASSAGES_PER_CHAIN = 3
_BATCH_BYTES_TIMES_LANGUAGES = 8 << 20
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, segments: array<struct<lang: string, start: long, end: long>>>"
_MODEL_SCHEMA = "lang string, lexicon array<string>, weights array<float>, transitions array<double>"


@dataclass(frozen=True)
class LanguageSettings:
    """Training hyperparameters for the CRF.

    Training samples one passage of up to ``passage_words`` whole words from each of at most ``max_training_docs``
    documents, balanced across at most ``max_languages`` languages. A language's lexicon is its ``lexicon_words`` most
    common words. The likelihood is maximised with ``steps`` Adam steps and L2 regularisation of strength ``l2``.
    """

    max_training_docs: int = 3000
    passage_words: int = 40
    max_languages: int = 256
    lexicon_words: int = 100
    l2: float = 1.0
    steps: int = 30
    learning_rate: float = 0.15


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF, with one row of hashed feature weights and one row of transition weights per language."""

    languages: list[str]
    lexicons: list[list[str]]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def from_table(cls, table: DataFrame) -> LanguageModel:
        """Load a model from the output of ``to_table``. Row order does not matter."""
        rows = table.toArrow().sort_by("lang")
        weights, transitions = (
            np.array(list(rows[name].to_numpy())) for name in ("weights", "transitions")
        )
        return cls(
            rows["lang"].to_pylist(), rows["lexicon"].to_pylist(), weights, transitions
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as one row per language, so it can be saved and applied to unlabelled corpora."""
        rows = zip(
            self.languages, self.lexicons, self.weights, self.transitions, strict=True
        )
        return create_summary_df(spark, rows, _MODEL_SCHEMA)

    def predict(
        self, texts: pa.Array
    ) -> list[tuple[str, float, list[tuple[str, int, int]]]]:
        """Return each text's dominant language, the expected fraction of words in that language, and its segments."""
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        words, vocabulary, word_ids = _extract_words_with_letters(texts)
        if not self.languages or len(word_ids) == 0:
            return results
        scores = (
            _WordFeatures(vocabulary, self.lexicons)
            .scores(self.weights)
            .take(word_ids, axis=0)
        )
        marginals = SequenceBatch(words.bounds).marginals(scores, self.transitions)

        labels = marginals.argmax(axis=1)
        segment_bounds = np.union1d(run_bounds(labels), words.bounds)
        segment_langs = [self.languages[label] for label in labels[segment_bounds[:-1]]]
        ends = (words.starts + words.sizes)[segment_bounds[1:] - 1]
        segments = list(
            zip(
                segment_langs,
                words.starts[segment_bounds[:-1]].tolist(),
                ends.tolist(),
                strict=True,
            )
        )
        segment_offsets = np.searchsorted(segment_bounds, words.bounds)

        nonempty = np.flatnonzero(words.counts())
        fractions = (
            np.add.reduceat(marginals, words.bounds[nonempty])
            / words.counts()[nonempty, None]
        )
        for i, label, score in zip(
            nonempty,
            fractions.argmax(axis=1),
            fractions.max(axis=1).clip(0, 1),
            strict=True,
        ):
            results[i] = (
                self.languages[label],
                score,
                segments[segment_offsets[i] : segment_offsets[i + 1]],
            )
        return results


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit the CRF on a bounded sample of ``text`` and ``lang``, skipping rows with no language or no letters."""
    passages = _sample_training_passages(docs, settings)
    languages = sorted({language for language, _ in passages})
    if not passages:
        return LanguageModel([], [], np.zeros((0, 0)), np.zeros((0, 0)))
    lexicons = [
        _most_common_words(passages, language, settings.lexicon_words)
        for language in languages
    ]

    random.Random(0).shuffle(passages)
    sizes = [len(words) for _, words in passages]
    labels = np.repeat([languages.index(language) for language, _ in passages], sizes)
    bounds = np.union1d(sizes_to_offsets(sizes)[::_PASSAGES_PER_CHAIN], [len(labels)])
    tokens = pa.array(
        [word for _, words in passages for word in words], pa.large_string()
    ).dictionary_encode()
    features = _WordFeatures(tokens.dictionary, lexicons)
    weights, transitions = _maximise_likelihood(
        features, tokens.indices.to_numpy(), labels, bounds, settings
    )
    return LanguageModel(languages, lexicons, weights.astype(np.float32), transitions)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and language ``segments`` (as byte ranges) for each document.

    ``lang_pred`` is the language with the highest expected word count, with ties broken alphabetically, and ``score``
    is its expected fraction of the words. Null texts and texts without letters get ``und`` and 0, as do all texts if
    the model had no training rows. Rows are processed independently and never truncated, so duplicate rows and null
    ids do not affect predictions. Only ``doc_id`` and ``text`` are read.
    """
    require_columns(docs, ["doc_id", "text"])
    shared_model = share(docs.sparkSession, model)
    batch_bytes = _BATCH_BYTES_TIMES_LANGUAGES // max(len(model.languages), 2)
    predict_udf = make_text_udf(
        lambda texts: shared_model.value.predict(texts), _PREDICTION_SCHEMA, batch_bytes
    )
    return docs.select(doc_id(), predict_udf(valid_text_bytes()).alias("found")).select(
        "doc_id", "found.*"
    )


class _WordFeatures:
    """Sparse feature matrix for a vocabulary, stored as parallel arrays of word ids and feature ids."""

    def __init__(self, vocabulary: pa.Array, lexicons: Sequence[Sequence[str]]) -> None:
        self.n_words = len(vocabulary)
        self.n_features = 2**_FEATURE_BITS + len(lexicons)
        entries = [
            (ids, (hashes >> 64 - _FEATURE_BITS).view(np.int64))
            for ids, hashes in _spellings(vocabulary)
        ]
        for lang_index, lexicon in enumerate(lexicons):
            word_ids = np.flatnonzero(
                pc.is_in(vocabulary, pa.array(lexicon, vocabulary.type))
            )
            entries.append(
                (word_ids, np.full(len(word_ids), 2**_FEATURE_BITS + lang_index))
            )
        self._words, self._features = map(np.concatenate, zip(*entries, strict=True))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission score for each word and language."""
        return np.stack(
            [
                np.bincount(self._words, row[self._features], self.n_words)
                for row in weights
            ],
            axis=1,
        )

    def gradient(self, score_grads: np.ndarray) -> np.ndarray:
        """Return the weight gradient, given the gradient of the emission scores for each language and word."""
        return np.stack(
            [
                np.bincount(self._features, row[self._words], self.n_features)
                for row in score_grads
            ]
        )


def _spellings(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids and the hashes of their character n-grams, prefixes and suffixes, for each length."""
    code_points = np.frombuffer(
        "".join(vocabulary.to_pylist()).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    sizes = pc.utf8_length(vocabulary).to_numpy()
    bounds = sizes_to_offsets(sizes)
    word_ids = np.repeat(np.arange(len(sizes)), sizes)
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for length in range(1, _MAX_AFFIX_LENGTH + 1):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 29 ^ code_points[length - 1 :]
        ) * np.uint64(GOLDEN_GAMMA)
        if length <= _MAX_NGRAM_LENGTH:
            ngram_starts = np.flatnonzero(
                word_ids[: len(hashes)] == word_ids[length - 1 :]
            )
            yield word_ids[ngram_starts], hashes[ngram_starts]
        eligible_ids = np.flatnonzero(sizes >= length)
        for affix_type, starts in enumerate(
            (bounds[eligible_ids], bounds[eligible_ids + 1] - length), start=1
        ):
            yield eligible_ids, (hashes[starts] + np.uint64(affix_type)) * np.uint64(
                GOLDEN_GAMMA
            )


def _extract_words_with_letters(
    texts: pa.Array,
) -> tuple[TokenizedTexts, pa.Array, np.ndarray]:
    """Return the words that contain a letter, the lowercased vocabulary, and each word's vocabulary index."""
    words = split_any_script(texts, ALPHABETIC)
    vocabulary, word_ids = words.folded()
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[word_ids]
    return words.where(has_letter), vocabulary, word_ids[has_letter]


def _sample_training_passages(
    docs: DataFrame, settings: LanguageSettings
) -> list[tuple[str, list[str]]]:
    """Sample (language, passage) pairs. Passage selection is seeded by the text, so duplicate texts count once."""

    def sample_passages(texts: pa.Array) -> list[list[str]]:
        words, vocabulary, word_ids = _extract_words_with_letters(texts)
        passages = []
        for text, (text_start, text_end) in zip(
            texts.to_pylist(), pairwise(words.bounds.tolist()), strict=True
        ):
            rng = random.Random(xxhash.xxh3_64_intdigest(text))
            size = min(
                text_end - text_start,
                rng.randint(settings.passage_words // 4, settings.passage_words),
            )
            start = rng.randint(text_start, text_end - size)
            passages.append(vocabulary.take(word_ids[start : start + size]).to_pylist())
        return passages

    require_columns(docs, ["doc_id", "text", "lang"])
    is_usable = col("lang").isNotNull() & col("text").cast("string").rlike(r"\p{L}")
    labelled = docs.select(doc_id(), "text", col("lang").cast("string")).where(
        is_usable
    )
    lang_counts = labelled.groupBy("lang").count().take(settings.max_languages + 1)
    if len(lang_counts) > settings.max_languages:
        raise ValueError(f"lang has more than {settings.max_languages} values")
    # Approximate each document's rank within its language, so taking the lowest ranks gives a balanced sample.
    rank = (xxhash64("doc_id") / 2.0**64 + 0.5) * col("count")
    candidates = (
        labelled.join(
            broadcast(
                create_summary_df(
                    docs.sparkSession, lang_counts, "lang string, count long"
                )
            ),
            "lang",
        )
        .where(rank <= settings.max_training_docs)
        .select(
            "lang",
            rank.alias("turn"),
            make_text_udf(sample_passages, "array<string>")(valid_text_bytes()).alias(
                "words"
            ),
        )
    )
    deduplicated = candidates.groupBy("lang", "words").agg(F.min("turn").alias("turn"))
    sampled_rows = (
        deduplicated.orderBy("turn", "lang", "words")
        .limit(settings.max_training_docs)
        .collect()
    )
    return [(row.lang, row.words) for row in sampled_rows if row.words]


def _most_common_words(
    passages: Sequence[tuple[str, list[str]]], language: str, max_words: int
) -> list[str]:
    doc_freqs = Counter(
        word
        for label, words in passages
        if label == language
        for word in dict.fromkeys(words)
    )
    return [word for word, count in doc_freqs.most_common(max_words) if count > 1]


def _maximise_likelihood(
    features: _WordFeatures,
    word_ids: np.ndarray,
    labels: np.ndarray,
    bounds: np.ndarray,
    settings: LanguageSettings,
) -> list[np.ndarray]:
    """Maximise the L2-regularised log-likelihood with Adam and return the feature and transition weights."""
    n_labels = labels.max() + 1
    batch = SequenceBatch(bounds)
    one_hot = np.eye(n_labels)[labels]
    non_start_indices = np.setdiff1d(np.arange(len(labels)), bounds)
    observed_transitions = one_hot[non_start_indices - 1].T @ one_hot[non_start_indices]

    parameters = [
        np.zeros((n_labels, features.n_features)),
        np.zeros((n_labels, n_labels)),
    ]
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    for step in range(1, settings.steps + 1):
        marginals, expected_transitions = batch.expectations(
            features.scores(parameters[0])[word_ids], parameters[1]
        )
        score_grads = np.stack(
            [
                np.bincount(word_ids, errors, features.n_words)
                for errors in (one_hot - marginals).T
            ]
        )
        gradients = (
            features.gradient(score_grads),
            observed_transitions - expected_transitions,
        )
        for param, gradient, (mean, mean_sq) in zip(
            parameters, gradients, moments, strict=True
        ):
            gradient -= settings.l2 * param
            mean += 0.2 * (gradient - mean)
            mean_sq += 0.1 * (gradient**2 - mean_sq)
            param += (
                settings.learning_rate
                * mean
                / (1 - 0.8**step)
                / (np.sqrt(mean_sq / (1 - 0.9**step)) + 1e-3)
            )
    return parameters
