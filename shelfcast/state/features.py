"""Panel and feature tables, maintained incrementally from the stored daily totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from shelfcast.config import DEFAULT_CONFIG, MATERIAL_KEYS, ForecastConfig
from shelfcast.functions.dates import as_date, shift_date
from shelfcast.operators.features import build_features
from shelfcast.operators.panel import latest_date, series_bounds, trim_lookback
from shelfcast.session import run_concurrently
from shelfcast.state.settings import pin_settings
from shelfcast.state.totals import DAY_KEY, EXTRACT_BATCH_ID, DailyTotalsStore
from shelfcast.storage.keyed import KeyedTable
from shelfcast.storage.staging import stage
from shelfcast.storage.versions import VersionedTable

_PANEL_SCHEMA = "material_id bigint, calendar_date date, sales double"
_DATE_FEATURES_SCHEMA = "year int, month int, dow int, dom int, weekend boolean"


def build_history_features_schema(config: ForecastConfig) -> str:
    """Return the DDL schema fragment for the lag and rolling columns."""
    return ", ".join(f"{name} double" for name in config.history_features)


class FeatureStore:
    """Daily totals, panel and features per material, updated incrementally to match a full rebuild.

    Features are backward-looking, so a sales line affects only its own material, from its date onward. Other rows are
    not recomputed; they only expire as the lookback window advances. Older totals determine only where a series starts,
    so each series' first and last dates are also stored, and a refresh reads no totals from before the window.
    """

    def __init__(
        self, spark: SparkSession, path: str, config: ForecastConfig = DEFAULT_CONFIG
    ) -> None:
        pin_settings(
            spark,
            path,
            lookback_days=config.lookback_days,
            lags=config.lags,
            widths=config.widths,
        )
        feature_schema = f"{_PANEL_SCHEMA}, {build_history_features_schema(config)}, {_DATE_FEATURES_SCHEMA}"
        self.spark = spark
        self.config = config
        self.totals = DailyTotalsStore(spark, path, config.date_formats)
        self.panel = KeyedTable(spark, f"{path}/daily_panel", _PANEL_SCHEMA, DAY_KEY)
        self.features = KeyedTable(
            spark, f"{path}/feature_table", feature_schema, DAY_KEY
        )
        # Committed last, so its version number is the latest batch applied to all tables.
        self._bounds = VersionedTable(spark, f"{path}/series_bounds")

    def is_started(self) -> bool:
        """Return whether all tables are initialized, in which case the extract is no longer needed."""
        return self._bounds.last_number() >= EXTRACT_BATCH_ID

    def start_from(self, extract: DataFrame) -> None:
        """Initialize any missing tables from the extract."""
        if self.is_started():
            return
        self.totals.start_from(extract)
        totals = self.totals.of_extract()
        last_date = latest_date(totals)
        panel = trim_lookback(totals, last_date, self.config.lookback_days)
        run_concurrently(
            self.spark,
            lambda: self.panel.upsert(EXTRACT_BATCH_ID, panel),
            lambda: self.features.upsert(
                EXTRACT_BATCH_ID, build_features(panel, self.config)
            ),
        )
        self._bounds.commit(
            self._with_known_days(series_bounds(totals), last_date), snapshot=True
        )

    def refresh(self, feed: DataFrame) -> None:
        """Merge feed lines, then upsert and delete the panel and feature rows affected by new lines.

        Lines recovered by a quarantine replay since the last refresh also count as new.
        """
        self.totals.merge(feed)
        last_applied_id = self._bounds.last_number()
        batch_id = self.totals.table.last_batch()
        if last_applied_id == batch_id:
            return

        stored_bounds = self._bounds.read()
        changed_ranges = series_bounds(
            self.totals.days_changed_after(last_applied_id)
        ).toDF(*MATERIAL_KEYS, "changed_from", "changed_until")
        joined = self._with_known_days(
            stored_bounds, _get_last_date(stored_bounds)
        ).join(changed_ranges, "material_id", "outer")
        extended_bounds = {
            "first_date": least("first_date", "changed_from"),
            "last_date": greatest("last_date", "changed_until"),
        }
        bounds = stage(joined.withColumns(extended_bounds))
        if last_date := _get_last_date(bounds):
            self._update(
                batch_id, bounds.where(col("changed_from").isNotNull()), last_date
            )
        self._bounds.commit(
            bounds.select(*stored_bounds.columns), snapshot=True, number=batch_id
        )

    def with_novelty(self) -> DataFrame:
        """Return the features with an ``is_new`` flag marking rows inserted by the latest refresh."""
        was_known = col("calendar_date").between(col("known_from"), col("known_until"))
        joined = self.features.read().join(self._bounds.read(), "material_id", "left")
        return joined.select(
            *self.features.columns, (~was_known.eqNullSafe(True)).alias("is_new")
        )

    def _with_known_days(self, bounds: DataFrame, last_date: date | None) -> DataFrame:
        """Add each series' first and last feature dates for a panel ending on ``last_date``."""
        panel_start = greatest(
            "first_date", shift_date(last_date, -self.config.lookback_days)
        )
        feature_range = {
            "known_from": shift_date(panel_start, self.config.warm_up_days),
            "known_until": col("last_date"),
        }
        return bounds.withColumns(feature_range)

    def _update(
        self, batch_id: int, changed_series: DataFrame, last_date: date
    ) -> None:
        lookback = self.config.lookback_days
        warm_up = self.config.warm_up_days
        day = col("calendar_date")
        window_start = _subtract_days(last_date, lookback)
        recent_totals = self.totals.table.read_between(window_start).join(
            changed_series, "material_id"
        )
        pre_window_starts = changed_series.withColumn(
            "calendar_date", col("first_date")
        ).where(day < as_date(window_start))
        series_totals = stage(
            recent_totals.unionByName(
                pre_window_starts, allowMissingColumns=True
            ).select(*DAY_KEY, "sales", "changed_from")
        )

        # Zero-filled days between a changed day and the preceding total may also be new.
        last_unchanged = F.max(when(day < col("changed_from"), day)).alias(
            "unchanged_until"
        )
        cutoffs = series_totals.groupBy("material_id").agg(last_unchanged)
        is_affected = col("unchanged_until").isNull() | (day > col("unchanged_until"))

        def update_table(
            table: KeyedTable, recomputed: DataFrame, retention_days: int
        ) -> None:
            retention_start = _subtract_days(last_date, retention_days)
            expired = table.read_between(last=retention_start).where(
                day < as_date(retention_start)
            )
            table.upsert(
                batch_id,
                recomputed.join(cutoffs, "material_id").where(is_affected),
                deleted=expired,
            )

        panel = trim_lookback(series_totals, last_date, lookback)
        run_concurrently(
            self.spark,
            lambda: update_table(self.panel, panel, lookback),
            lambda: update_table(
                self.features,
                build_features(panel, self.config),
                max(lookback - warm_up, 0),
            ),
        )


def _get_last_date(bounds: DataFrame) -> date | None:
    return bounds.agg(F.max("last_date")).first()[0]


def _subtract_days(day: date, days: int) -> date:
    return date.fromordinal(max(day.toordinal() - days, 1))
