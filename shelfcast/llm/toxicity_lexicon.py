"""Per-token log-odds of toxic versus clean text, smoothed with Dirichlet priors."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    left,
    lit,
    log,
    when,
)

from shelfcast.session import create_summary_df


@dataclass(frozen=True)
class LexiconSettings:
    """Smoothing parameters and thresholds for selecting terms that indicate toxicity.

    A word's *stem* is its first ``stem_letters`` letters. Each term has a Dirichlet prior with a pseudo-count of
    ``prior_count`` documents: stems use the sample's class distribution, and words use their stem's. Each word
    contributes at most ``stem_votes`` documents to its stem, so the most frequent word does not dominate it. Terms
    with log-odds below ``min_log_odds`` are neutral, and each neutral token lowers a passage's score by ``gap_cost``.
    All significant terms are kept. Because the lexicon is broadcast, exceeding ``max_terms`` words or stems is an error.
    """

    stem_letters: int = 4
    prior_count: float = 0.5
    stem_votes: int = 3
    min_log_odds: float = 2.5
    gap_cost: float = 0.05
    max_terms: int = 1_000_000


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of significant words, with stems as a fallback for out-of-vocabulary words."""

    settings: LexiconSettings
    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, counts: DataFrame, settings: LexiconSettings) -> Lexicon:
        """Fit a lexicon from the ``toxic`` and ``clean`` document frequencies of each ``word``.

        A term is significant if its likelihood-ratio statistic exceeds the maximum expected by chance across all
        terms. The lexicon is empty unless both classes are present.
        """
        doc_freq = col("toxic") + col("clean")
        counts = counts.where(doc_freq > 0).withColumn(
            "stem", left("word", lit(settings.stem_letters))
        )
        n_toxic, n_clean, n_testable = counts.agg(
            F.sum("toxic"), F.sum("clean"), count_if(doc_freq > 2)
        ).first()
        if not n_toxic or not n_clean:
            return cls(settings)
        base_rate = n_toxic / (n_toxic + n_clean)
        log_odds = _logit(col("share")) - _logit(lit(base_rate))
        g_statistic = _likelihood_ratio(base_rate)
        is_significant = (g_statistic >= 2 * math.log(max(n_testable, 2))) & (
            log_odds >= settings.min_log_odds
        )

        def collect_terms(
            terms: DataFrame, name: str, prior_rate: Column, condition: Column
        ) -> list[tuple]:
            smoothed_rate = (col("toxic") + settings.prior_count * prior_rate) / (
                doc_freq + settings.prior_count
            )
            selected_df = (
                terms.withColumn("share", smoothed_rate)
                .where(condition)
                .select(name, "share", log_odds)
            )
            if (
                len(rows := selected_df.take(settings.max_terms + 1))
                > settings.max_terms
            ):
                raise ValueError(
                    f"more than {settings.max_terms} {name}s are telling; raise max_terms or min_log_odds"
                )
            return rows

        word_weight = least(lit(1.0), settings.stem_votes / doc_freq)
        weighted_counts = (
            F.sum(col(label) * word_weight).alias(label) for label in ("toxic", "clean")
        )
        stems = collect_terms(
            counts.groupBy("stem").agg(*weighted_counts),
            "stem",
            lit(base_rate),
            is_significant,
        )
        priors = create_summary_df(
            counts.sparkSession,
            (stem[:2] for stem in stems),
            "stem string, prior double",
        )
        words = collect_terms(
            counts.join(broadcast(priors), "stem", "left"),
            "word",
            coalesce("prior", lit(base_rate)),
            is_significant | col("prior").isNotNull(),
        )
        return cls(
            settings,
            *({term: value for term, _, value in terms} for terms in (words, stems)),
        )

    def scores(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's log-odds if it is at least ``min_log_odds``, and ``-gap_cost`` otherwise."""
        stem_log_odds = _lookup_terms(
            self.stems, pc.utf8_slice_codeunits(tokens, 0, self.settings.stem_letters)
        )
        log_odds = pc.coalesce(
            _lookup_terms(self.words, tokens), stem_log_odds, 0.0
        ).to_numpy()
        return np.where(
            log_odds >= self.settings.min_log_odds, log_odds, -self.settings.gap_cost
        )


def _lookup_terms(term_scores: dict[str, float], terms: pa.Array) -> pa.Array:
    return pa.array(term_scores.values(), pa.float64()).take(
        pc.index_in(terms, pa.array(term_scores.keys(), terms.type))
    )


def _logit(probability: Column) -> Column:
    return log(probability / greatest(1 - probability, lit(1e-12)))


def _likelihood_ratio(base_rate: float) -> Column:
    """Return the G statistic of a term's toxic and clean counts against the sample's class distribution."""
    doc_freq = col("toxic") + col("clean")
    toxic, clean = (
        when(
            col(label) > 0, col(label) * log(col(label) / (doc_freq * rate))
        ).otherwise(0.0)
        for label, rate in (("toxic", base_rate), ("clean", 1 - base_rate))
    )
    return 2 * (toxic + clean)
