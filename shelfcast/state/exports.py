"""Incremental ingestion and storage of sales exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    when,
)

from shelfcast.config import MATERIAL_KEYS
from shelfcast.functions.date_formats import DATE_FORMATS
from shelfcast.operators.cleaning import clean_lines
from shelfcast.session import temporary_settings
from shelfcast.sources.csv_blocks import UNREADABLE
from shelfcast.sources.deliveries import ExportSource
from shelfcast.sources.sales_exports import ENCODING, parse_exports
from shelfcast.sources.tables import SALES_LINE_SCHEMA
from shelfcast.state.totals import DAY_KEY, RunningTotals
from shelfcast.storage.staging import staging_scope
from shelfcast.storage.versions import Version, VersionedTable

_LINE_SCHEMA = f"file_id bigint, {SALES_LINE_SCHEMA}"
_OUTCOME_SCHEMA = "file_id bigint, reason string, raw_record string, source string"
_FILE_SCHEMA = f"{_OUTCOME_SCHEMA}, stamp bigint, checksum bigint"
# One concurrent writer per kind lets tasks skip sorting by kind, and the resulting spill, before writing.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


class ExportStore:
    """Store for accepted sales lines, quarantined records and the log of processed files.

    Each load parses its files once and commits all three as partitions of one version, which keeps them consistent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path)

    def load(self, exports: ExportSource) -> None:
        """Load the files that have not been processed yet.

        An accepted ``file_id`` is never ingested twice. If it is redelivered with different content, the delivery is
        quarantined as ``changed_content``. Rejected files are retried when they change, and ``unreadable`` files are
        retried on every load.
        """
        with staging_scope(self._table.spark):
            parts = (
                exports.parts(ENCODING)
                if self._table.last_number() < 0
                else self._new_parts(exports)
            )
            if parts is not None:
                with temporary_settings(self._table.spark, _UNSORTED_WRITE_SETTINGS):
                    self._table.commit(
                        parse_exports(parts), snapshot=False, partition_by=["kind"]
                    )

    def files(self) -> DataFrame:
        """Return one row per delivery. ``reason`` is null for accepted files and ``unchanged`` for duplicates."""
        return self._read("file", _FILE_SCHEMA, self._table.live_versions())

    def lines(self, load: int | None = None) -> DataFrame:
        """Return the accepted sales lines with their ``file_id``, for one load or (by default) all loads."""
        versions = (
            self._table.live_versions()
            if load is None
            else self._table.versions_after(load - 1)[:1]
        )
        return self._read("line", _LINE_SCHEMA, versions)

    def loads_after(self, load: int) -> list[int]:
        """Return the load numbers after ``load``. Loads are numbered from 0."""
        return [version.number for version in self._table.versions_after(load)]

    def quarantine(self) -> DataFrame:
        """Return the rejected files and records, with ``file_id`` and ``reason``."""
        records = self._read("rejected", _OUTCOME_SCHEMA, self._table.live_versions())
        files = (
            self.files().where(col("reason") != "unchanged").drop("checksum").distinct()
        )
        return files.select(*records.columns).union(records)

    def _new_parts(self, exports: ExportSource) -> DataFrame | None:
        """Return the parts of the files that have not been read yet, or ``None`` if there is nothing new to record."""
        seen_files = self.files()
        read_files = seen_files.where(~col("reason").eqNullSafe(UNREADABLE))
        if (exports := exports.unseen(read_files)).is_empty():
            return None
        parts = exports.parts(ENCODING)
        is_readable = ~col("defect").eqNullSafe(UNREADABLE)
        if exports.unseen(seen_files).is_empty() and parts.where(is_readable).isEmpty():
            return None

        file_history = (
            read_files.join(exports.files, "file_id", "left_semi")
            .groupBy("file_id")
            .agg(
                collect_set("checksum").alias("checksums"),
                bool_or(col("reason").isNull()).alias("was_accepted"),
            )
        )
        is_unchanged = array_contains("checksums", col("checksum"))
        redelivery_reason = when(
            is_readable,
            when(is_unchanged, "unchanged").when(
                col("was_accepted"), "changed_content"
            ),
        )
        flagged_parts = parts.join(file_history, "file_id", "left").withColumn(
            "defect", coalesce(redelivery_reason, "defect")
        )
        return flagged_parts.select(*parts.columns)

    def _read(self, kind: str, schema: str, versions: Sequence[Version]) -> DataFrame:
        partitions = (f"{version.name}/kind={kind}" for version in versions)
        return self._table.scan(
            list(filter(self._table.folder.has, partitions)), schema
        )


class ExportTotalsStore(RunningTotals):
    """Store for loaded exports and their daily totals. Each load reads only the lines of its new files."""

    def __init__(
        self, spark: SparkSession, path: str, date_formats: Sequence[str] = DATE_FORMATS
    ) -> None:
        # Each file belongs to exactly one load, so the distinct count is additive across loads.
        super().__init__(
            spark,
            f"{path}/export_totals",
            date_formats,
            {"n_files bigint": count_distinct("file_id")},
        )
        self.exports = ExportStore(spark, f"{path}/sales_exports")

    def load(self, exports: ExportSource) -> None:
        """Load unprocessed files and add their lines to the totals."""
        self.exports.load(exports)
        self.catch_up()

    def _deliveries_after(self, delivery: int) -> list[int]:
        return self.exports.loads_after(delivery)

    def _delivered_lines(self, delivery: int) -> DataFrame:
        return self.exports.lines(delivery)

    def _prepare_recovered(
        self, cleaned: DataFrame, date_formats: Sequence[str]
    ) -> DataFrame:
        """Set ``file_id`` to null where the file has other lines for that material and day, to avoid double counting."""
        join_keys = ["file_id", *DAY_KEY]
        recovered_counts = cleaned.groupBy(*join_keys).agg(
            count("*").alias("n_recovered")
        )
        total_counts = (
            clean_lines(self.exports.lines(), MATERIAL_KEYS, date_formats)
            .groupBy(*join_keys)
            .count()
        )
        already_counted = recovered_counts.join(total_counts, join_keys).where(
            col("count") > col("n_recovered")
        )
        file_id = when(col("count").isNull(), col("file_id"))
        return (
            cleaned.join(already_counted, join_keys, "left")
            .withColumn("file_id", file_id)
            .select(*cleaned.columns)
        )
