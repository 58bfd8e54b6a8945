"""Persisted daily totals, updated incrementally with new, late and recovered lines."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shelfcast.config import MATERIAL_KEYS
from shelfcast.errors import MissingTableError
from shelfcast.functions.date_formats import DATE_FORMATS
from shelfcast.functions.dates import parse_date
from shelfcast.operators.cleaning import clean_lines, build_date_lookup, invalid_lines
from shelfcast.operators.panel import sum_daily_totals, daily_totals
from shelfcast.session import map_concurrently
from shelfcast.sources.tables import SALES_FEED_SCHEMA
from shelfcast.storage.keyed import KeyedTable
from shelfcast.storage.staging import stage
from shelfcast.storage.versions import Version, VersionedTable

DAY_KEY = ("material_id", "calendar_date")
TOTALS_SCHEMA = "material_id bigint, calendar_date date, sales double, n_lines bigint"
EXTRACT_BATCH_ID = 0


class _Batch(NamedTuple):
    """One update to the totals: either the ingestion of ``delivery`` or a quarantine replay that follows it."""

    number: int
    delivery: int
    is_replay: bool
    date_formats: Sequence[str]


class RunningTotals(ABC):
    """Daily totals and a quarantine table, maintained incrementally from numbered deliveries of raw lines.

    Each batch and its date formats are recorded in a write-ahead log before either table changes. After a failure,
    the next attempt completes the batch as logged, so every line is either counted or quarantined, never both.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_formats: Sequence[str],
        measures: Mapping[str, Column],
    ) -> None:
        """``measures`` maps "name type" to extra aggregates of the cleaned lines, each additive across batches."""
        self.spark = spark
        self.date_formats = date_formats
        self.table = KeyedTable(
            spark,
            f"{path}/daily_totals",
            ", ".join([TOTALS_SCHEMA, *measures]),
            DAY_KEY,
        )
        self.quarantine = VersionedTable(spark, f"{path}/quarantine")
        self._notes = VersionedTable(spark, f"{path}/batches")
        self._recoveries = VersionedTable(spark, f"{path}/recovered")
        self._measures = [
            measure.alias(field.split()[0]) for field, measure in measures.items()
        ]

    def is_started(self) -> bool:
        """Return whether the first delivery has been ingested."""
        return self._finished_up_to() >= 0

    def catch_up(self) -> None:
        """Ingest pending deliveries, adding to the daily totals and quarantining invalid lines."""
        latest_batch = self._newest_batch()
        if latest_batch and latest_batch.number > self._finished_up_to():
            self._apply(latest_batch, self._lines_of(latest_batch))
        for delivery_id in self._deliveries_after(
            latest_batch.delivery if latest_batch else -1
        ):
            self._apply(self._begin(delivery_id), self._delivered_lines(delivery_id))

    def replay_quarantine(self) -> None:
        """Move quarantined lines whose dates now parse into the totals, leaving the rest in quarantine.

        No delivery is reloaded, and only the months of the recovered lines are rewritten. If no line has become
        parseable, nothing is written.
        """
        self._require_start()
        self.catch_up()
        is_parseable = parse_date(col("calendar_date"), self.date_formats).isNotNull()
        if (
            not self.quarantine.read()
            .where((col("reason") == "undated") & is_parseable)
            .isEmpty()
        ):
            replay_batch = self._begin(self._newest_batch().delivery, is_replay=True)
            self._apply(replay_batch, self._lines_of(replay_batch))

    def beside_last_replay(self) -> DataFrame:
        """Return the totals with ``n_recovered`` and ``previous_sales``, from the latest batch if it is a replay."""
        self._require_start()
        totals = self.table.read().select(*DAY_KEY, "sales", "n_lines")
        defaults = {
            "n_recovered": lit(0).cast("bigint"),
            "previous_sales": col("sales"),
        }
        if not self._newest_batch().is_replay:
            return totals.withColumns(defaults)
        is_unchanged = col("n_recovered").isNull()
        filled = {
            name: when(is_unchanged, value).otherwise(col(name))
            for name, value in defaults.items()
        }
        return totals.join(self._recoveries.read(), list(DAY_KEY), "left").withColumns(
            filled
        )

    def days_changed_after(self, batch_id: int) -> DataFrame:
        """Return the material and day of each line counted after ``batch_id``. A later batch must exist."""
        batches = map(self._noted, self._notes.versions_after(batch_id))
        cleaned_dfs = (
            clean_lines(self._lines_of(batch), MATERIAL_KEYS, batch.date_formats)
            for batch in batches
        )
        return reduce(
            DataFrame.union, (lines.select(*DAY_KEY) for lines in cleaned_dfs)
        )

    @abstractmethod
    def _deliveries_after(self, delivery_id: int) -> list[int]:
        """Return the IDs of the deliveries after ``delivery_id``, in order."""

    @abstractmethod
    def _delivered_lines(self, delivery_id: int) -> DataFrame:
        """Return the raw lines of a delivery."""

    def _prepare_recovered(
        self, cleaned: DataFrame, date_formats: Sequence[str]
    ) -> DataFrame:
        """Hook for reconciling recovered lines with previously counted lines from the same deliveries."""
        return cleaned

    def _require_start(self) -> None:
        if not self.is_started():
            raise MissingTableError(
                "there are no stored totals yet; load an extract or some exports first"
            )

    def _finished_up_to(self) -> int:
        return min(self.table.last_batch(), self.quarantine.last_number())

    def _noted(self, version: Version) -> _Batch:
        return _Batch(**self._notes.marker(version))

    def _newest_batch(self) -> _Batch | None:
        return (version := self._notes.newest()) and self._noted(version)

    def _begin(self, delivery_id: int, is_replay: bool = False) -> _Batch:
        batch = _Batch(
            self._notes.last_number() + 1, delivery_id, is_replay, self.date_formats
        )
        self._notes.mark(Version.new(batch.number, snapshot=False), batch._asdict())
        return batch

    def _lines_of(self, batch: _Batch) -> DataFrame:
        if batch.is_replay:
            return self.quarantine.read(
                self.quarantine.live_versions(before=batch.number)
            ).drop("reason")
        return self._delivered_lines(batch.delivery)

    def _apply(self, batch: _Batch, lines: DataFrame) -> None:
        # Quarantined dates miss every parsing fast path, so parse each distinct string once instead of twice per line.
        date_lookup = (
            stage(build_date_lookup(lines, batch.date_formats))
            if batch.is_replay
            else None
        )
        map_concurrently(
            self.spark,
            lambda step: step(batch, lines, date_lookup),
            [self._count, self._set_aside],
        )

    def _count(
        self, batch: _Batch, lines: DataFrame, date_lookup: DataFrame | None
    ) -> None:
        cleaned = clean_lines(
            lines, MATERIAL_KEYS, batch.date_formats, date_lookup
        ).withColumn("batch", lit(batch.number))
        if batch.is_replay:
            cleaned = self._prepare_recovered(cleaned, batch.date_formats)
        totals = daily_totals(cleaned, MATERIAL_KEYS, *self._measures)
        if batch.is_replay and self._recoveries.last_number() < batch.number:
            totals = stage(totals)
            previous = self.table.read_around(totals).select(
                *DAY_KEY, col("sales").alias("previous_sales")
            )
            recovered = totals.select(*DAY_KEY, col("n_lines").alias("n_recovered"))
            self._recoveries.commit(
                recovered.join(previous, list(DAY_KEY), "left"),
                snapshot=True,
                number=batch.number,
            )
        self.table.upsert(
            batch.number, totals, combine=lambda combined: sum_daily_totals([combined])
        )

    def _set_aside(
        self, batch: _Batch, lines: DataFrame, date_lookup: DataFrame | None
    ) -> None:
        if self.quarantine.last_number() < batch.number:
            invalid = invalid_lines(
                lines, MATERIAL_KEYS, batch.date_formats, date_lookup
            )
            self.quarantine.commit(
                invalid, snapshot=batch.is_replay, number=batch.number
            )


class DailyTotalsStore(RunningTotals):
    """Daily totals of an initial extract (batch 0) and the feed lines merged after it.

    A merge records new lines in a ledger before adding them to the totals. An interrupted merge is completed by the
    next one without double counting. Each row retains its batch 0 values in ``extract_sales`` and
    ``extract_lines``, so earlier versions of the table are never needed.
    """

    def __init__(
        self, spark: SparkSession, path: str, date_formats: Sequence[str] = DATE_FORMATS
    ) -> None:
        extract_quantity = when(col("batch") == EXTRACT_BATCH_ID, col("quantity"))
        measures = {
            "extract_sales double": F.sum(extract_quantity),
            "extract_lines bigint": count(extract_quantity),
        }
        super().__init__(spark, path, date_formats, measures)
        self.ledger = VersionedTable(spark, f"{path}/merged_lines")

    def of_extract(self) -> DataFrame:
        """Return the daily ``sales`` of the extract alone, as it was first loaded."""
        return (
            self.table.read()
            .select(*DAY_KEY, col("extract_sales").alias("sales"))
            .dropna()
        )

    def start_from(self, extract: DataFrame) -> None:
        """Initialize the totals from the extract. Does nothing if they are already initialized."""
        if not self.is_started():
            self._apply(self._newest_batch() or self._begin(EXTRACT_BATCH_ID), extract)

    def merge(self, feed: DataFrame) -> None:
        """Add the lines of ``feed`` whose ``line_id`` has not been merged before."""
        self._require_start()
        self._record(feed)
        self.catch_up()

    def _record(self, feed: DataFrame) -> None:
        min_id, max_id = feed.agg(F.min("line_id"), F.max("line_id")).first()
        merged = self.ledger.scan(
            [version.name for version in self.ledger.live_versions()], SALES_FEED_SCHEMA
        )
        # The range filter lets Parquet min/max statistics skip most of a large ledger.
        existing_lines = merged.where(col("line_id").between(min_id, max_id))
        if (
            not feed.select("line_id")
            .distinct()
            .join(existing_lines, "line_id", "left_anti")
            .isEmpty()
        ):
            new_lines = feed.distinct().join(existing_lines, "line_id", "left_anti")
            self.ledger.commit(
                new_lines,
                snapshot=False,
                number=max(self.ledger.last_number(), EXTRACT_BATCH_ID) + 1,
            )

    def _deliveries_after(self, delivery_id: int) -> list[int]:
        return [version.number for version in self.ledger.versions_after(delivery_id)]

    def _delivered_lines(self, delivery_id: int) -> DataFrame:
        return self.ledger.read(self.ledger.versions_after(delivery_id - 1)[:1])
