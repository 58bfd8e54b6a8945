"""Pipeline that turns raw documents into packed training sequences.

The stages run in order: toxicity filtering, near-duplicate removal, repeated-span removal, benchmark decontamination
and sequence packing. Each stage takes the session, the previous stage's output and the data directory. All but the
last preserve the input columns, so each stage's output can be persisted, inspected and used to resume a run.

Null and empty texts are never flagged as toxic, repeated or contaminated. They are near duplicates of each other, so
one of them reaches packing, as a single end-of-document token. Empty input produces empty output. No stage truncates
long texts, and all but the last pass extra columns through, regardless of their names.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.jobs import build_sequence_layout, train_toxicity
from shelfcast.llm.repeated_spans import remove_repeated_spans
from shelfcast.llm.simhash import drop_simhash_duplicates
from shelfcast.llm.toxicity import drop_toxic
from shelfcast.session import build_session
from shelfcast.sources.tables import read_table
from shelfcast.storage.outputs import Outputs
from shelfcast.storage.staging import staging_scope
from shelfcast.storage.versions import VersionedTable


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table, including duplicate rows."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with similar SimHash fingerprints, keeping the row with the smallest id in each group.

    Exact duplicate rows fall into the same group. Null ids sort last, and ties are broken by a hash of the text.
    """
    return drop_simhash_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long substrings that occur more than once, drop documents left blank, and recompute ``n_chars``.

    Duplicate rows count as separate occurrences, so all copies are dropped unless they are below the minimum length.
    """
    deduped_df = remove_repeated_spans(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with an item in the ``benchmark`` table, including duplicate rows."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a training sequence. Duplicates are packed separately."""
    return build_sequence_layout(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output under its name in ``out_dir``.

    With ``resume``, an interrupted run continues after its last completed stage, so its inputs must not have changed.
    If there is no interrupted run, a new one starts. Outputs are versioned by run number, so runs are never mixed.
    """
    outputs = Outputs(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    tables = [VersionedTable(spark, outputs.path(name)) for name, _ in STAGES]
    last_started = tables[0].last_number()
    last_finished = tables[-1].last_number()
    run_number = (
        last_started if resume and last_started > last_finished else last_started + 1
    )
    for table, (_, stage_fn) in zip(tables, STAGES, strict=True):
        if table.last_number() < run_number:
            with staging_scope(spark):
                table.commit(
                    stage_fn(spark, docs, sf_dir), snapshot=True, number=run_number
                )
        docs = table.read()
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--out-dir", required=True, help="folder for the result of each stage"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the last finished stage of a stopped run",
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    run(spark, args.data_dir, args.out_dir, args.resume)
    for name, _ in STAGES:
        print(f"{name}: {Outputs(spark, args.out_dir).read(name).count():,} rows")


if __name__ == "__main__":
    main()
