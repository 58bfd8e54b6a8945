"""A source's sales history, used to derive the panel, features, forecast origins and training examples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, greatest, lit, when

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.date_formats import DATE_FORMATS
from shelfcast.functions.dates import shift_date
from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.features import DAYS_PER_WEEK, build_features, trailing_mean
from shelfcast.operators.panel import (
    sum_daily_totals,
    daily_totals,
    date_bounds,
    filter_date_range,
    series_bounds,
    trim_lookback,
)
from shelfcast.operators.splits import (
    add_horizon_targets,
    explode_examples,
    training_examples,
)
from shelfcast.storage.staging import stage


@dataclass(frozen=True)
class SalesHistory:
    """Daily totals over the full history. The raw lines are scanned once; downstream steps read these totals.

    Attributes:
        totals: A materialized table with the config's keys, ``calendar_date`` and ``sales``.
    """

    totals: DataFrame
    config: ForecastConfig = DEFAULT_CONFIG

    @classmethod
    def from_lines(
        cls, lines: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
    ) -> SalesHistory:
        """Clean raw sales lines and stage their daily totals."""
        return cls(
            stage(sales_per_day(lines, config.keys, config.date_formats)), config
        )

    def with_lines(self, lines: DataFrame) -> SalesHistory:
        """Return a new history with additional raw lines merged in, without rescanning the existing lines."""
        new_totals = sales_per_day(lines, self.config.keys, self.config.date_formats)
        return SalesHistory(
            stage(sum_daily_totals([new_totals, self.totals], self.config.keys)),
            self.config,
        )

    @property
    def last_date(self) -> date | None:
        """The latest date of any series, or ``None`` if there are no sales."""
        return self._latest["any_series"]

    @property
    def next_day(self) -> date | None:
        """The day after the latest sale."""
        return self.last_date and self.last_date + timedelta(days=1)

    @property
    def last_feature_date(self) -> date | None:
        """The latest date of the feature table, computed without building it; ``None`` if it is empty.

        It is earlier than ``last_date`` when the latest sales belong to series still in their warm-up period.
        """
        latest = self._latest["warm_series"]
        feature_span = self.config.lookback_days - self.config.warm_up_days
        return (
            latest
            if latest and (self.last_date - latest).days <= feature_span
            else None
        )

    @property
    def forecast_origin(self) -> date | None:
        """The first day of the forecast period."""
        return self.origin(self.config.forecast_days)

    @property
    def holdout_origin(self) -> date | None:
        """The first day of the holdout period, which immediately precedes the forecast period."""
        return self.origin(self.config.forecast_days + self.config.holdout_days)

    def origin(self, days: int) -> date | None:
        """Return the start date of the feature table's last ``days`` days."""
        return period_start_date(self.last_feature_date, days)

    def panel(self, extend_to: Column | None = None) -> DataFrame:
        """Return the gap-free daily panel for the lookback period."""
        return trim_lookback(
            self.totals,
            self.last_date,
            self.config.lookback_days,
            self.config.keys,
            extend_to,
        )

    def panel_on(self, requested: DataFrame) -> DataFrame:
        """Build only the panel rows for the series and dates in ``requested``, which should be materialized."""
        keys = list(self.config.keys)
        day = col("calendar_date")
        series_dates = filter_date_range(
            requested,
            shift_date(self.last_date, -self.config.lookback_days),
            self.last_date,
        )
        series_dates = series_dates.select(*keys, day).distinct()
        with_bounds = series_dates.join(series_bounds(self.totals, keys), keys)
        in_bounds = with_bounds.where(day.between(col("first_date"), col("last_date")))
        joined = in_bounds.join(
            filter_date_range(self.totals, *date_bounds(requested)),
            [*keys, "calendar_date"],
            "left",
        )
        return joined.select(*keys, day, coalesce("sales", lit(0.0)).alias("sales"))

    def features(self) -> DataFrame:
        """Return the feature table."""
        return build_features(self.panel(), self.config)

    def feature_spans(self) -> DataFrame:
        """Return ``first_date`` and ``last_date`` of each series in the feature table, without building it."""
        panel_start = greatest(
            "first_date", shift_date(self.last_date, -self.config.lookback_days)
        )
        bounds = series_bounds(self.totals, self.config.keys)
        spans = bounds.withColumn(
            "first_date", shift_date(panel_start, self.config.warm_up_days)
        )
        return spans.where(col("first_date") <= col("last_date"))

    def features_with_targets(
        self, horizons: int | None = None, panel: DataFrame | None = None
    ) -> DataFrame:
        """Return the feature table for ``panel`` (default: ``self.panel()``) with a ``targets`` column."""
        panel = self.panel() if panel is None else panel
        features = build_features(panel, self.config)
        return add_horizon_targets(
            features, horizons or self.config.forecast_days, self.config.keys
        )

    def examples(
        self, horizons: int | None = None, panel: DataFrame | None = None
    ) -> DataFrame:
        """Return the examples for all horizons, staging the features once for reuse across training passes."""
        return explode_examples(stage(self.features_with_targets(horizons, panel)))

    def examples_on(self, origin: date | None) -> DataFrame:
        """Stage the examples for ``origin`` with ``week_mean``, using only the days needed for warm-up and actuals."""
        required_days = (
            (self.last_date - origin).days
            + max(self.config.warm_up_days, DAYS_PER_WEEK)
            if origin
            else 0
        )
        keys = self.config.keys
        lookback_days = min(required_days, self.config.lookback_days)
        panel = trim_lookback(self.totals, self.last_date, lookback_days, keys)
        features = self.features_with_targets(
            panel=panel.withColumn("week_mean", trailing_mean(DAYS_PER_WEEK, keys))
        )
        return explode_examples(stage(filter_date_range(features, origin)))

    def labelled_rows(self) -> DataFrame:
        """Return the training examples for the forecast origin, unstaged, for single-pass jobs."""
        return training_examples(
            explode_examples(self.features_with_targets()), self.forecast_origin
        )

    @cached_property
    def _latest(self) -> Row:
        last_date = col("last_date")
        is_warmed_up = datediff(last_date, "first_date") >= self.config.warm_up_days
        bounds = series_bounds(self.totals, self.config.keys)
        return bounds.agg(
            F.max(last_date).alias("any_series"),
            F.max(when(is_warmed_up, last_date)).alias("warm_series"),
        ).first()


def sales_per_day(
    lines: DataFrame, keys: tuple[str, ...], formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Clean raw sales lines and aggregate ``sales`` per series and day."""
    return daily_totals(clean_lines(lines, keys, formats), keys).drop("n_lines")


def prepare_panel(
    lines: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the gap-free daily panel for the lookback period from raw sales lines."""
    return SalesHistory.from_lines(lines, config).panel()


def period_start_date(last_date: date | None, days: int) -> date | None:
    """Return the start date of a period of ``days`` days ending on ``last_date``, inclusive."""
    return last_date - timedelta(days=days - 1) if last_date else None
