"""Command-line interface: ``python -m shelfcast.llm <job> --data-dir DIR --out-dir DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from shelfcast.llm import jobs
from shelfcast.session import build_session
from shelfcast.storage.outputs import Outputs
from shelfcast.storage.staging import staging_scope

JOBS = (
    jobs.toxicity_scores,
    jobs.url_verdicts,
    jobs.benchmark_overlaps,
    jobs.repeated_span_report,
    jobs.license_labels,
    jobs.packing_layout,
    jobs.document_languages,
    jobs.embedding_groups,
    jobs.simhash_groups,
    jobs.deduplicated_paragraphs,
    jobs.phrase_collocations,
    jobs.periodic_run_report,
    jobs.document_token_counts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result to ``results/<job>`` in the output directory, and print the first rows."""
    parser = argparse.ArgumentParser(
        prog="shelfcast.llm", description="Preparing text corpora on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="folder with the input tables"
        )
        subparser.add_argument("--out-dir", required=True, help="folder for the result")
        subparser.add_argument(
            "--master", help="Spark master; by default spark-submit decides"
        )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    with staging_scope(spark):
        Outputs(spark, args.out_dir).write(
            f"results/{args.job.__name__}", args.job(spark, args.data_dir)
        ).show(10)


if __name__ == "__main__":
    main()
