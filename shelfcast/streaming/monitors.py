"""Streaming monitors for feed timeliness and planner forecast accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    posexplode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shelfcast.config import DEFAULT_CONFIG, MATERIAL_KEYS, ForecastConfig
from shelfcast.functions.date_formats import DATE_FORMATS
from shelfcast.functions.numbers import finite_or_zero
from shelfcast.operators.cleaning import has_keys, is_return, with_parsed_date
from shelfcast.operators.late_lines import posted_date
from shelfcast.operators.revisions import revision, valid_entries
from shelfcast.operators.scoring import score_forecasts
from shelfcast.state.totals import DAY_KEY, EXTRACT_BATCH_ID
from shelfcast.storage.keyed import KeyedTable
from shelfcast.streaming.inputs import (
    clean_and_deduplicate_feed,
    deduplicate_by_line_id,
)
from shelfcast.streaming.runner import with_materialized_batches, start_stream

_DAY_SCHEMA = "material_id bigint, calendar_date date"
_LATE_LINE_SCHEMA = (
    "posted_date date, shop_name string, n_deliveries bigint, n_lines bigint, n_dropped bigint, n_late bigint, "
    "late_quantity double, max_delay_days int"
)
_SCORE_SCHEMA = "calendar_date date, horizon int, n_compared bigint, n_zero_pred bigint, accuracy double, rmsle double"


class LateLineMonitor:
    """Persisted counts of redelivered, dropped and late-posted lines, per posting date and shop."""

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
            f"{state_dir}/late_lines",
            _LATE_LINE_SCHEMA,
            ["posted_date", "shop_name"],
        )

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over feed lines."""
        delay_days = datediff(posted_date(), "day")
        deliveries = with_parsed_date(feed, "day", self.date_formats).select(
            "line_id",
            posted_date().alias("posted_date"),
            "shop_name",
            when(has_keys(MATERIAL_KEYS) & ~is_return(), delay_days).alias("delay"),
            finite_or_zero(col("quantity")).alias("quantity"),
        )
        # The aggregation gets one key-only row per delivery and one full row per deduplicated line.
        combined = deliveries.select(*self.table.keys).unionByName(
            deduplicate_by_line_id(deliveries), allowMissingColumns=True
        )
        is_late = col("delay") > 0
        counts = combined.groupBy(*self.table.keys).agg(
            count_if(col("line_id").isNull()).alias("n_deliveries"),
            count("line_id").alias("n_lines"),
            (count("line_id") - count("delay")).alias("n_dropped"),
            count_if(is_late).alias("n_late"),
            F.sum(when(is_late, col("quantity")).otherwise(0.0)).alias("late_quantity"),
            F.max("delay").alias("max_delay_days"),
        )
        return start_stream(
            counts,
            "update",
            self.state_dir,
            with_materialized_batches(self.table.upsert),
            interval,
        )


class AccuracyMonitor:
    """Persisted scores per forecast date and horizon, updated from streams of planner entries and sales lines.

    The two streams are unioned and aggregated by material and day, so either may arrive first. Dates affected by a
    batch are rescored from their current rows, so superseded forecasts do not affect the scores.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        config: ForecastConfig = DEFAULT_CONFIG,
    ) -> None:
        self.state_dir = state_dir
        self.horizons = config.forecast_days
        self.date_formats = config.date_formats
        self.extract = KeyedTable(
            spark,
            f"{state_dir}/extract_totals",
            f"{_DAY_SCHEMA}, sales double",
            DAY_KEY,
        )
        self.days = KeyedTable(
            spark,
            f"{state_dir}/material_days",
            f"{_DAY_SCHEMA}, feed_sales double, forecasts array<double>",
            DAY_KEY,
        )
        self.table = KeyedTable(
            spark, f"{state_dir}/scores", _SCORE_SCHEMA, ["calendar_date", "horizon"]
        )

    def start_from(self, totals: DataFrame) -> None:
        """Store the baseline daily totals that feed sales are added to. Does nothing if they are already stored."""
        self.extract.upsert(EXTRACT_BATCH_ID, totals)

    def start(
        self, entries: DataFrame, feed: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query over planner entries and feed lines."""
        lines = clean_and_deduplicate_feed(feed, self.date_formats)
        combined = valid_entries(entries, self.horizons).unionByName(
            lines, allowMissingColumns=True
        )
        latest_forecasts = (
            F.max(when(col("horizon") == h, revision()))["pre_sales"]
            for h in range(self.horizons)
        )
        daily = combined.groupBy(*DAY_KEY).agg(
            F.sum("quantity").alias("feed_sales"),
            array(*latest_forecasts).alias("forecasts"),
        )
        return start_stream(
            daily,
            "update",
            self.state_dir,
            with_materialized_batches(self._apply),
            interval,
        )

    def _apply(self, batch_id: int, updates: DataFrame) -> None:
        self.days.upsert(batch_id, updates)
        forecast_dates = (
            updates.where(array_max("forecasts").isNotNull())
            .select("calendar_date")
            .distinct()
        )
        affected_dates = {day for (day,) in forecast_dates.collect()}

        daily = self.days.read_days(affected_dates).join(
            self.extract.read_days(affected_dates), list(DAY_KEY), "left"
        )
        actual = coalesce(
            col("sales") + col("feed_sales"), "sales", "feed_sales"
        ).alias("sales")
        comparison = daily.select(
            "calendar_date",
            actual,
            posexplode("forecasts").alias("horizon", "pre_sales"),
        )
        self.table.upsert(
            batch_id, score_forecasts(comparison.dropna(), self.table.keys)
        )
