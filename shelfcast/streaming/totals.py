"""Streaming daily totals from the live feed and from incoming export files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelfcast.config import MATERIAL_KEYS
from shelfcast.functions.date_formats import DATE_FORMATS
from shelfcast.operators.late_lines import posted_date
from shelfcast.operators.panel import daily_totals
from shelfcast.sources.deliveries import FileExports
from shelfcast.state.exports import ExportTotalsStore
from shelfcast.state.totals import DAY_KEY, TOTALS_SCHEMA
from shelfcast.storage.keyed import KeyedTable
from shelfcast.storage.staging import staging_scope
from shelfcast.streaming.inputs import (
    FILES_PER_BATCH,
    clean_and_deduplicate_feed,
    stream_file_arrivals,
)
from shelfcast.streaming.runner import with_materialized_batches, start_stream

# Spark's file source is guaranteed to report a non-empty file whose name matches this pattern.
_PLAIN_FILE_NAME_PATTERN = r"\A[A-Za-z0-9-][A-Za-z0-9 ._-]*\z"


class FeedTotals:
    """Running totals per material and sale date. Each batch upserts only the totals it changed."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        date_formats: Sequence[str] = DATE_FORMATS,
    ) -> None:
        self.state_dir = state_dir
        self.date_formats = date_formats
        self.table = KeyedTable(
            spark,
            f"{state_dir}/daily_totals",
            f"{TOTALS_SCHEMA}, last_posted_date date",
            DAY_KEY,
        )

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over the feed."""
        lines_df = clean_and_deduplicate_feed(feed_df, self.date_formats)
        totals_df = daily_totals(
            lines_df, MATERIAL_KEYS, F.max(posted_date()).alias("last_posted_date")
        )
        return start_stream(
            totals_df,
            "update",
            self.state_dir,
            with_materialized_batches(self.table.upsert),
            interval,
        )


class ExportWatcher:
    """Loads export files as they arrive and keeps their daily ``totals`` up to date."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        date_formats: Sequence[str] = DATE_FORMATS,
    ) -> None:
        self.state_dir = state_dir
        self.totals = ExportTotalsStore(spark, state_dir, date_formats)

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
        **size_limits: int,
    ) -> StreamingQuery:
        """Start or resume watching ``landing_dir``. Bad files and records are quarantined without failing the query.

        ``size_limits`` are forwarded to ``FileExports.at``.
        """
        spark = self.totals.spark

        def load_batch(_: int, arrivals_df: DataFrame) -> None:
            with staging_scope(spark):
                exports = FileExports.at(spark, landing_dir, **size_limits)
                deferrable_df = _find_deferrable_files(exports.files, arrivals_df)
                self.totals.load(
                    exports.unseen(
                        deferrable_df.join(
                            self.totals.exports.files(), "file_id", "left_anti"
                        )
                    )
                )

        return start_stream(
            stream_file_arrivals(spark, landing_dir, files_per_batch),
            "append",
            self.state_dir,
            load_batch,
            interval,
        )


def _find_deferrable_files(files_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
    """Return the files that can be deferred to a later micro-batch.

    Spark's file source reports files oldest first and never repeats a name, so a file is deferred only until a
    batch reports a newer file or no file at all.
    """
    latest_arrival_mtime = (
        files_df.join(arrivals_df, "name", "left_semi")
        .agg(F.max("modified"))
        .first()[0]
    )
    discoverable_df = files_df.where(
        (col("size") > 0) & col("name").rlike(_PLAIN_FILE_NAME_PATTERN)
    )
    return discoverable_df.where(col("modified") >= latest_arrival_mtime).join(
        arrivals_df, "name", "left_anti"
    )
