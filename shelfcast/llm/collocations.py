"""Collocation extraction: find strongly associated phrases such as names, terms and boilerplate."""

from __future__ import annotations

from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    col,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
)

from shelfcast.llm.phrase_counts import (
    BAND_OCCURRENCES,
    BLOCK_BYTES,
    PhraseCounts,
    count_phrases,
)
from shelfcast.llm.rows import materialise_result, text_bytes, valid_text_bytes
from shelfcast.session import temporary_settings
from shelfcast.sources.tables import require_columns

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000


def find_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumption_percent: int = 80,
    top: int = 2000,
    block_bytes: int = BLOCK_BYTES,
    band_occurrences: int = BAND_OCCURRENCES,
) -> DataFrame:
    """Return each language's ``top`` phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    Text is tokenized on spaces and tabs, with A-Z lowercased. Phrases never span a line break or any of ``.,;:!?``.
    Overlapping occurrences are all counted. A phrase is dropped if a longer frequent phrase containing it accounts
    for at least ``subsumption_percent`` of its occurrences.

    ``score`` is the minimum Dice coefficient over the phrase's split points, in millionths: twice its ``count`` divided
    by the sum of ``left_count`` and ``right_count``, the counts of the parts before and after the split. Ties go to
    the first split point. ``n_words`` is the total word count for the ``lang``. ``rank`` starts at 1 and orders by
    score descending, then count descending, then ``phrase`` in byte order.

    A null or missing ``lang`` defaults to ``und``. Null and empty texts have no words, duplicate rows are all counted,
    and empty input returns no rows. A very long text is processed in full by a single task. No other columns are read.
    """
    require_columns(docs, ["text"])
    if min(min_count, top, max_words - 1) < 1:
        raise ValueError("min_count and top must be 1 or more, and max_words 2 or more")
    lang = lit(UNKNOWN_LANGUAGE)
    if "lang" in docs.columns:
        lang = when(col("lang").isNull(), lang).otherwise(
            valid_text_bytes("lang").cast("string")
        )
    texts = docs.select(lang.alias("lang"), text_bytes().alias("data"))

    def rank_phrases() -> DataFrame:
        counts = count_phrases(
            texts, min_count, max_words, block_bytes, band_occurrences
        )
        rank_window = Window.partitionBy("lang").orderBy(
            desc("score"), desc("count"), "phrase"
        )
        ranked = score_phrases(counts, subsumption_percent).withColumn(
            "rank", row_number().over(rank_window)
        )
        top_phrases = ranked.where(col("rank") <= top).join(counts.sizes, "lang")
        return top_phrases.select(
            "lang",
            "rank",
            "phrase",
            "count",
            "left_count",
            "right_count",
            "n_words",
            "score",
        )

    # The window group limit makes each task emit only its local top-k, so no single task sorts a whole language.
    with temporary_settings(
        docs.sparkSession, {"spark.sql.optimizer.windowGroupLimitThreshold": str(top)}
    ):
        return materialise_result(docs.sparkSession, rank_phrases)


def score_phrases(counts: PhraseCounts, subsumption_percent: int) -> DataFrame:
    """Score every frequent multi-word phrase not subsumed by a longer one. See ``find_collocations`` for the score."""
    tables = counts.by_length[1:]
    retained = (
        _drop_subsumed_phrases(phrases, longer, subsumption_percent)
        for phrases, longer in zip_longest(tables, tables[1:])
    )

    def score_split(offset: Column) -> Column:
        left = col("heads")[offset - 1]
        right = col("tails")[offset]
        score = call_function(
            "div",
            _widen_count(col("count")) * 2 * SCORE_SCALE,
            _widen_count(left) + right,
        )
        return struct(
            score.alias("score"),
            offset.alias("at"),
            left.alias("left_count"),
            right.alias("right_count"),
        )

    min_split = array_min(transform(sequence(lit(1), size("words") - 1), score_split))
    scored = reduce(DataFrame.unionByName, retained).withColumn("cut", min_split)
    return scored.select(
        "lang", array_join("words", " ").alias("phrase"), "count", "cut.*"
    ).drop("at")


def _drop_subsumed_phrases(
    phrases: DataFrame, longer_phrases: DataFrame | None, percent: int
) -> DataFrame:
    """Drop phrases for which a single longer phrase accounts for at least ``percent`` of the occurrences.

    Checking one-word extensions is enough, as they are at least as frequent as any longer extension.
    """
    if longer_phrases is None:
        return phrases
    extensions = longer_phrases.select(
        explode(array("left", "right")).alias("rank"), "count"
    )
    max_counts = extensions.groupBy("rank").agg(F.max("count").alias("longer_count"))
    is_subsumed = (
        _widen_count(col("longer_count")) * 100 >= _widen_count(col("count")) * percent
    )
    return (
        phrases.join(max_counts, "rank", "left")
        .where(~is_subsumed.eqNullSafe(True))
        .drop("longer_count")
    )


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal to avoid 64-bit overflow in multiplication."""
    return count.cast("decimal(20, 0)")
