"""Licence notice detection with a positional inverted index of rare words, using only DataFrame operations.

Template words are weighted by their inverse document frequency (IDF) in the corpus, and each template is indexed by
the offsets of its rarest words. Document words are looked up in that index. Each hit implies a start position for the
template, and hits whose start positions are within a few words form one candidate match. A candidate is accepted if its
hits cover enough of the template's weight and all key phrases match verbatim. Only hits are shuffled.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    floor,
    from_json,
    inline,
    lit,
    log1p,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    when,
)

from shelfcast.llm.license_templates import TEMPLATES, Template
from shelfcast.llm.rows import ROW_KEY, key_to_doc_id, lower_ascii, row_key, materialise
from shelfcast.sources.tables import require_columns

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_TEMPLATE_BYTES = 16 << 20


@dataclass(frozen=True)
class LicenseSettings:
    """Thresholds for matching text against a template.

    A template is indexed by the rarest ``rare_share`` fraction of its words, plus the rarest word of each key phrase.
    Hits may be misaligned by up to ``slack`` words and must cover at least ``min_coverage`` of the indexed weight.
    """

    rare_share: float = 0.3
    slack: int = 8
    min_coverage: float = 0.6


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    settings: LicenseSettings = LicenseSettings(),
) -> DataFrame:
    """Return the licences detected in each document.

    The output has ``doc_id``, ``n_words``, the sorted ``labels`` of all matches, and ``score``, the coverage of the
    best match (0 if none). For base templates only, it also has ``base_labels``, the match count ``n_base``, and the
    minimum and maximum zero-based start positions ``first_word`` and ``last_word`` (null if none).
    Null text is treated as empty. Duplicate rows are preserved, and null ids do not affect the result. Each text is
    scanned in full by a single task, regardless of length. Only ``doc_id`` and ``text`` are read.
    """
    require_columns(docs, ["doc_id", "text"])
    if not all("{{" in template.text for template in templates):
        raise ValueError("every template needs a key phrase in double braces")
    can_broadcast = (
        sum(len(template.text) for template in templates) <= BROADCAST_TEMPLATE_BYTES
    )
    join_hint = "broadcast" if can_broadcast else "merge"

    tokenized = docs.select(
        *row_key(), _words(coalesce(col("text").cast("string"), lit(""))).alias("words")
    )
    postings = materialise(
        _build_inverted_index(
            _tokenize_templates(docs.sparkSession, templates),
            tokenized,
            settings,
            join_hint,
        )
    )
    docs_and_hits = materialise(
        _verify_key_phrases(
            (_find_hits_broadcast if can_broadcast else _find_hits_shuffle)(
                tokenized, postings
            )
        )
    )
    is_hit = col("template").isNotNull()
    summaries = materialise(
        _summarise_notices(_align_hits(docs_and_hits.where(is_hit), settings))
    )
    return (
        docs_and_hits.where(~is_hit)
        .join(summaries, ROW_KEY, "left")
        .select(
            key_to_doc_id(col("id_key")).alias("doc_id"),
            "n_words",
            coalesce("n_base", lit(0)).alias("n_base"),
            "first_word",
            "last_word",
            *(
                coalesce(name, array()).alias(name)
                for name in ("base_labels", "labels")
            ),
            coalesce("score", lit(0.0)).alias("score"),
        )
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower_ascii(text), lit(WORD_PATTERN), 0)


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Return one row per template word, with its ``offset`` and the key ``phrase`` it belongs to, if any."""
    templates_json = lit(
        json.dumps(
            [
                {"template": i, **template._asdict()}
                for i, template in enumerate(templates)
            ]
        )
    )
    schema = "array<struct<template: int, label: string, text: string, base: boolean>>"
    offset_window = Window.partitionBy("template").orderBy("part", "phrase_offset")
    return (
        spark.range(1)
        .select(inline(from_json(templates_json, schema)))
        .select(
            "template",
            "label",
            "base",
            posexplode(split("text", r"\{\{|\}\}")).alias("part", "text"),
        )
        .withColumn("phrase", _words(col("text")))
        .select("*", posexplode("phrase").alias("phrase_offset", "word"))
        .withColumn("offset", row_number().over(offset_window) - 1)
        .withColumn("phrase", when(col("part") % 2 == 1, col("phrase")))
        .drop("text")
    )


def _build_inverted_index(
    template_words: DataFrame,
    worded: DataFrame,
    settings: LicenseSettings,
    join_hint: str,
) -> DataFrame:
    """Return postings for rare words, with IDF weights normalised per template and the key phrase to verify, if any."""
    vocabulary = template_words.select("word").distinct().hint(join_hint)
    doc_words = worded.select(
        explode_outer(array_distinct("words")).alias("word")
    ).join(vocabulary, "word")
    doc_freqs = doc_words.groupBy("word").count()
    weighted_words = template_words.join(doc_freqs, "word", "left").withColumn(
        "idf", log1p((worded.count() + 1) / (coalesce("count", lit(0)) + 1))
    )

    window = Window.partitionBy("template")
    rarest_first = [desc("idf"), "offset"]
    is_rare = row_number().over(
        window.orderBy(*rarest_first)
    ) <= settings.rare_share * count("*").over(window)
    is_rarest_in_part = (
        row_number().over(Window.partitionBy("template", "part").orderBy(*rarest_first))
        == 1
    )
    candidates = weighted_words.withColumns(
        {"is_rare": is_rare, "phrase": when(is_rarest_in_part, col("phrase"))}
    )
    return candidates.where(col("is_rare") | col("phrase").isNotNull()).select(
        *("word", "template", "label", "base", "offset", "phrase", "phrase_offset"),
        (col("idf") / F.sum("idf").over(window)).alias("weight"),
        count("phrase").over(window).alias("n_phrases"),
    )


def _find_hits_broadcast(worded: DataFrame, postings: DataFrame) -> DataFrame:
    """Find index hits with a broadcast join, adding one placeholder row with a null template per document."""
    doc_words = worded.select(
        "*", posexplode_outer(array_prepend("words", "")).alias("number", "word")
    )
    hits = doc_words.join(broadcast(postings), "word", "left")
    return hits.where((col("number") == 0) | col("template").isNotNull())


def _find_hits_shuffle(worded: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the same rows as ``_find_hits_broadcast``, using a sort-merge join to support postings of any size.

    Words are shuffled without their document's word array, and only hits are joined back to the documents.
    """
    doc_words = worded.select(*ROW_KEY, posexplode("words").alias("place", "word"))
    hits = doc_words.join(postings.hint("merge"), "word").withColumn(
        "number", col("place") + 1
    )
    return worded.join(materialise(hits.distinct()), ROW_KEY).unionByName(
        worded, allowMissingColumns=True
    )


def _verify_key_phrases(hits: DataFrame) -> DataFrame:
    """Compute each hit's implied ``notice_start``, and its ``phrase_start`` if the key phrase matches verbatim."""
    phrase_start = col("number") - 1 - col("phrase_offset")
    can_verify = col("phrase").isNotNull() & (phrase_start >= 0)
    is_verified = when(
        can_verify, F.slice("words", phrase_start + 1, size("phrase")) == col("phrase")
    )
    return hits.select(
        *ROW_KEY,
        *("template", "label", "base", "n_phrases", "offset", "weight"),
        size("words").cast("long").alias("n_words"),
        (col("number") - 1 - col("offset")).alias("notice_start"),
        when(is_verified, phrase_start).cast("long").alias("phrase_start"),
    )


def _align_hits(hits: DataFrame, settings: LicenseSettings) -> DataFrame:
    """Bucket hits by implied start and return the accepted matches. Each hit votes in its own bucket and the next."""
    votes = hits.withColumn("ahead", explode(array(lit(0), lit(1))))
    is_own_bucket = col("ahead") == 0
    is_verified = col("phrase_start").isNotNull()
    bucket = floor(col("notice_start") / settings.slack) + col("ahead")
    weights = collect_set(struct("offset", "weight"))
    return (
        votes.groupBy(
            *ROW_KEY, "template", "label", "base", "n_phrases", bucket.alias("band")
        )
        .agg(
            F.round(
                aggregate(weights, lit(0.0), lambda acc, hit: acc + hit["weight"]), 9
            ).alias("coverage"),
            size(collect_set(when(is_verified, col("offset")))).alias("n_verified"),
            collect_set(when(is_own_bucket, col("phrase_start"))).alias("starts"),
        )
        .where(
            (col("n_verified") == col("n_phrases"))
            & (col("coverage") >= settings.min_coverage)
        )
    )


def _summarise_notices(notices: DataFrame) -> DataFrame:
    """Aggregate matched notices into one row per distinct document."""
    is_base = col("base")
    return notices.groupBy(*ROW_KEY).agg(
        F.sum(when(is_base, size("starts"))).alias("n_base"),
        F.min(when(is_base, array_min("starts"))).alias("first_word"),
        F.max(when(is_base, array_max("starts"))).alias("last_word"),
        sort_array(collect_set(when(is_base, col("label")))).alias("base_labels"),
        sort_array(collect_set("label")).alias("labels"),
        F.max("coverage").alias("score"),
    )
