"""Job entry points that run each corpus operator on the tables in a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from shelfcast.llm.collocations import find_collocations
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.embedding_dedup import find_embedding_duplicates
from shelfcast.llm.language_id import fit_language_model, identify_languages
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.packing import SEQUENCE_TOKENS, pack_pieces
from shelfcast.llm.paragraph_dedup import find_duplicate_paragraphs
from shelfcast.llm.periodic_runs import find_periodic_runs
from shelfcast.llm.repeated_spans import find_repeated_spans
from shelfcast.llm.rows import in_fold
from shelfcast.llm.simhash import find_simhash_groups
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from shelfcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from shelfcast.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from shelfcast.session import create_summary_df
from shelfcast.sources.tables import read_table

# Holdout sets, excluded from training and used to measure accuracy: (number of folds, holdout fold index).
TOXICITY_HOLDOUT = (5, 0)
LANGUAGE_HOLDOUT = (4, 2)

# URL filter rules for the crawl: (verdict, host, path).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 2048


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and locate its toxic passages."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, train_toxicity(docs, read_table(spark, data_dir, "labels"))
    ).select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        create_summary_df(spark, URL_RULES, RULE_SCHEMA),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell for every document which benchmark items it quotes, and where."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        "matches",
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by long substrings that also occur elsewhere."""
    return find_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences detected in its text."""
    licenses = scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into as few training sequences as possible, splitting only those that are too long."""
    return build_sequence_layout(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and of each segment within it."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(*LANGUAGE_HOLDOUT)
    predictions = identify_languages(docs, fit_language_model(docs.where(~is_holdout)))
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "segments"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and mark one per group to keep."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""
    groups = find_simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages across all documents, keeping the first occurrence."""
    return find_duplicate_paragraphs(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top collocations per language, with counts for the phrase (a), its parts (l, r) and all words (n)."""
    phrases = find_collocations(read_table(spark, data_dir, "documents")).withColumn(
        "rank", col("rank").cast("long")
    )
    return phrases.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    )


def periodic_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutively repeated spans in each document and return its words with the repeats removed."""
    return find_periodic_runs(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model on the labels outside the holdout set."""
    return fit_toxicity(docs, labels.where(~in_fold(*TOXICITY_HOLDOUT)))


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in a training sequence, with a checksum so loaders can verify its token ids."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_word=True
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
