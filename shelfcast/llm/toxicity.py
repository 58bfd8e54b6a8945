"""Detect toxic passages using maximum-scoring segment search.

Every token has a log-odds score. A linear scan finds all maximal-scoring segments of a text, so a single abusive
sentence is detected regardless of document length. An extreme value distribution, fitted to clean documents, converts
each segment's score to a p-value for a text of that length. The p-values are combined using Fisher's method, and a
logistic regression maps the result to the probability that the document is toxic.

Tokens are lowercased alphanumeric sequences of any length. Scripts written without spaces are tokenized into character
unigrams and bigrams.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode_outer, lit, pmod, xxhash64

from shelfcast.llm.batches import Columns, map_texts, run_bounds, share, make_text_udf
from shelfcast.llm.hashing import Banding, shingle_hashes
from shelfcast.llm.rows import doc_id, materialise, valid_text_bytes
from shelfcast.llm.scripts import split_any_script
from shelfcast.llm.segments import ExtremeValueDistribution, Segment, maximal_segments
from shelfcast.llm.toxicity_lexicon import Lexicon, LexiconSettings
from shelfcast.llm.words import ALPHANUMERIC, TokenizedTexts
from shelfcast.session import map_concurrently, create_summary_df
from shelfcast.sources.tables import require_columns

MAX_TRAINING_DOCS = 30_000
SIGNIFICANCE = 0.05

_FOLDS = 3
_DEDUP_BANDING = Banding(bands=4, rows=4)
_DEDUP_SHINGLE_WORDS = 5
_PREDICTION_SCHEMA = "struct<score: double, passages: array<struct<start: bigint, end: bigint, log_odds: double, p_value: double>>>"
_SETTINGS_SCHEMA = "stem_letters: int, prior_count: double, stem_votes: int, min_log_odds: double, gap_cost: double, max_terms: int"
_MODEL_SCHEMA = (
    f"lexicon struct<settings: struct<{_SETTINGS_SCHEMA}>, words: map<string, double>, stems: map<string, double>>, "
    "law struct<rate: double, decay: double>, intercept double, slope double"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores on clean text, and logistic calibration coefficients."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float

    @classmethod
    def from_table(cls, df: DataFrame) -> ToxicityModel:
        """Load a model from a DataFrame produced by ``to_table``."""
        (settings, words, stems), dist, intercept, slope = df.select(
            "lexicon", "law", "intercept", "slope"
        ).first()
        lexicon = Lexicon(LexiconSettings(**settings.asDict()), words, stems)
        return cls(lexicon, ExtremeValueDistribution(**dist.asDict()), intercept, slope)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame, so it can be saved and applied to unlabelled corpora."""
        return create_summary_df(spark, [asdict(self).values()], _MODEL_SCHEMA)

    def assess(
        self, texts: pa.Array
    ) -> list[tuple[float, list[tuple[int, int, float, float]]]]:
        """Return the toxicity probability and statistically significant passages of each text."""
        words = _tokenize(texts)
        results = []
        for offset, n_tokens, segments in zip(
            words.bounds,
            words.counts(),
            _find_segments(words, self.lexicon),
            strict=False,
        ):
            log_p = self.law.log_p_values(
                np.array([segment.score for segment in segments]), n_tokens
            )
            passages = [
                (
                    words.starts[offset + start],
                    words.starts[offset + end - 1] + words.sizes[offset + end - 1],
                    score,
                    p,
                )
                for (start, end, score), p in zip(segments, np.exp(log_p), strict=True)
                if p <= SIGNIFICANCE
            ]
            results.append(
                (
                    _sigmoid(self.intercept + self.slope * _compute_evidence(log_p)),
                    passages,
                )
            )
        return results

    def assessment(self, spark: SparkSession, column: str = "text") -> Column:
        """Return a struct of ``score`` and ``passages`` for a text column."""
        model = share(spark, self)
        return make_text_udf(
            lambda texts: model.value.assess(texts), _PREDICTION_SCHEMA
        )(valid_text_bytes(column))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: LexiconSettings = LexiconSettings(),
    max_training_docs: int = MAX_TRAINING_DOCS,
) -> ToxicityModel:
    """Train a model on up to ``max_training_docs`` documents labelled in ``labels`` (``doc_id``, ``toxic``).

    Null labels are ignored, and conflicting labels resolve to toxic. Exact and near duplicates are removed so that
    their incidental words do not become correlated with the label. The null distribution and logistic calibration
    are fitted on out-of-fold scores. Without toxic labels, the model classifies nothing as toxic.
    """
    spark = docs.sparkSession
    sample = _deduplicate_sample(
        _sample_labelled_docs(docs, labels, max_training_docs), max_training_docs
    )
    counts = materialise(_count_words(sample))

    def fit_lexicon(held_out_fold: int) -> Lexicon:
        train_folds = [fold for fold in range(_FOLDS) if fold != held_out_fold]
        totals = (
            sum(F.col(f"{label}_{fold}") for fold in train_folds).alias(label)
            for label in ("toxic", "clean")
        )
        return Lexicon.fit(counts.select("word", *totals), settings)

    *fold_lexicons, lexicon = map_concurrently(spark, fit_lexicon, range(_FOLDS + 1))
    score_held_out = partial(_score_out_of_fold, share(spark, fold_lexicons))
    held_out_rows = map_texts(
        sample, score_held_out, "toxic boolean, n_tokens long, scores array<double>"
    ).collect()
    return ToxicityModel(
        lexicon, *_calibrate(sorted(held_out_rows), settings.min_log_odds)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` from 0 to 1, and significant ``passages`` as byte ranges.

    Texts with no evidence of toxicity, including null and empty texts, get the model's minimum score. Rows are scored
    independently and without truncation, so duplicate rows and null ids need no special handling. Only ``doc_id`` and
    ``text`` are read.
    """
    require_columns(docs, ["doc_id", "text"])
    return docs.select(
        doc_id(), model.assessment(docs.sparkSession).alias("found")
    ).select("doc_id", "found.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return documents scoring below ``threshold``, with all columns. Duplicate rows are kept or dropped together."""
    return docs.where(model.assessment(docs.sparkSession)["score"] < threshold)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Return ``data``, ``toxic``, ``text_key`` and ``fold`` for the labelled ids with the lowest hashes."""
    require_columns(docs, ["doc_id", "text"])
    require_columns(labels, ["doc_id", "toxic"])
    labels_by_doc = (
        labels.select(doc_id(), F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
    )
    sampled_labels = (
        labels_by_doc.agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_docs)
    )
    sample = docs.select(doc_id(), "text").join(broadcast(sampled_labels), "doc_id")
    sample = sample.select(valid_text_bytes().alias("data"), "toxic").withColumn(
        "text_key", xxhash64("data")
    )
    return materialise(sample.withColumn("fold", pmod("text_key", lit(_FOLDS))))


def _deduplicate_sample(sample: DataFrame, max_docs: int) -> DataFrame:
    """Deduplicate the sample, keeping one row per text that has the lowest ``text_key`` in all its MinHash buckets.

    One id may map to any number of texts, so ``max_docs`` is applied again, keeping the texts with the lowest hashes.
    """

    def hash_bands(texts: pa.Array) -> list[np.ndarray]:
        words = _tokenize(texts)
        shingles = shingle_hashes(
            words.hashes(), words.bounds[:-1], words.bounds[1:], _DEDUP_SHINGLE_WORDS
        )
        return list(_DEDUP_BANDING.keys(*shingles))

    bands = materialise(
        sample.select(
            "text_key",
            explode_outer(make_text_udf(hash_bands, "array<bigint>")("data")),
        )
    )
    bucket_min_keys = bands.groupBy("col").agg(F.min("text_key").alias("text_key"))
    canonical_keys = (
        bucket_min_keys.groupBy("text_key")
        .count()
        .where(F.col("count") == _DEDUP_BANDING.bands)
    )
    canonical_df = sample.join(
        broadcast(canonical_keys.orderBy("text_key").limit(max_docs)),
        "text_key",
        "left_semi",
    )
    return materialise(
        canonical_df.groupBy("text_key", "fold", "data").agg(
            F.max("toxic").alias("toxic")
        )
    )


def _count_words(sample: DataFrame) -> DataFrame:
    """Return the document frequency of each ``word`` by label and fold, as ``clean_<fold>`` and ``toxic_<fold>``."""
    count_cols = [
        f"{label}_{fold}" for fold in range(_FOLDS) for label in ("clean", "toxic")
    ]

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = _tokenize(batch["data"])
        vocabulary, indices = words.folded()
        word_doc_keys = np.sort(
            indices.astype(np.int64) * batch.num_rows + words.owners()
        )
        word_idx, doc_idx = np.divmod(
            word_doc_keys[run_bounds(word_doc_keys)[:-1]], batch.num_rows
        )
        col_idx = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy(
            zero_copy_only=False
        )
        counts = np.bincount(
            col_idx[doc_idx] * len(vocabulary) + word_idx,
            minlength=len(count_cols) * len(vocabulary),
        )
        return {
            "word": vocabulary,
            **dict(zip(count_cols, counts.reshape(len(count_cols), -1), strict=True)),
        }

    partial_counts = map_texts(
        sample,
        count_batch,
        ", ".join(["word string", *(f"{col} int" for col in count_cols)]),
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(col).alias(col) for col in count_cols)
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_any_script(texts, ALPHANUMERIC, with_ngrams=True)


def _find_segments(words: TokenizedTexts, lexicon: Lexicon) -> Iterator[list[Segment]]:
    vocabulary, indices = words.folded()
    scores = lexicon.scores(vocabulary)[indices]
    return (
        maximal_segments(scores[start:end]) for start, end in pairwise(words.bounds)
    )


def _score_out_of_fold(
    lexicons: Broadcast[list[Lexicon]], batch: pa.RecordBatch
) -> Columns:
    columns: dict[str, list] = {"toxic": [], "n_tokens": [], "scores": []}
    for fold, lexicon in enumerate(lexicons.value):
        held_out = batch.filter(batch["fold"].to_numpy() == fold)
        words = _tokenize(held_out["data"])
        columns["toxic"] += held_out["toxic"].to_pylist()
        columns["n_tokens"] += words.counts().tolist()
        columns["scores"] += [
            [segment.score for segment in segments]
            for segments in _find_segments(words, lexicon)
        ]
    return columns


def _calibrate(
    held_out_rows: Sequence[Row], min_score: float
) -> tuple[ExtremeValueDistribution, float, float]:
    clean_rows = [row for row in held_out_rows if not row.toxic]
    clean_scores = np.array([score for row in clean_rows for score in row.scores])
    dist = ExtremeValueDistribution.fit(
        clean_scores, sum(row.n_tokens for row in clean_rows), min_score
    )
    evidence = [
        _compute_evidence(dist.log_p_values(np.array(row.scores), row.n_tokens))
        for row in held_out_rows
    ]
    # Add a synthetic clean example with zero evidence, so the model predicts clean when there are no labels.
    return dist, *_fit_logistic(
        np.array([*evidence, 0.0]),
        np.array([*(row.toxic for row in held_out_rows), False]),
    )


def _fit_logistic(
    evidence: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> tuple[float, float]:
    """Fit a logistic regression with damped Newton steps and return its intercept and slope.

    The L2 penalty shrinks the slope towards 1, so evidence still ranks documents when labels are too few to fit it.
    """
    prior = np.array([0.0, 1.0])
    features = np.stack((np.ones(len(evidence)), evidence), axis=1)
    weights = prior.copy()
    for _ in range(200):
        predicted = _sigmoid(features @ weights)
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (labels - predicted) - l2_penalty * (weights - prior)
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1])


def _compute_evidence(log_p_values: np.ndarray) -> float:
    return float(np.log1p(-log_p_values.sum()))


def _sigmoid(values: float | np.ndarray) -> float | np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
