"""Lag, rolling and date features of a gap-free panel.

The features share one window partitioning and ordering, so they need a single sort and no shuffle beyond the one
that built the panel. To avoid target leakage, no feature uses same-day or future sales.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import add, and_

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, row_number
from pyspark.sql.types import NumericType

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.dates import calendar_features
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.panel import series_window
from shelfcast.operators.rolling import rolling_features
from shelfcast.sources.tables import require_columns

DAYS_PER_WEEK = 7


def lag_features(
    panel: DataFrame, lags: Sequence[int], keys: Sequence[str]
) -> DataFrame:
    """Add ``lag_k``, the sales ``k`` days earlier; null before the series starts."""
    window = series_window(keys)
    return panel.withColumns(
        {f"lag_{lag}": F.lag("sales", lag).over(window) for lag in lags}
    )


def trailing_mean(window_days: int, keys: Sequence[str]) -> Column:
    """Return mean sales over up to ``window_days`` preceding days; null on the first day of a series."""
    return avg("sales").over(series_window(keys).rowsBetween(-window_days, -1))


def add_features(
    panel: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add all feature columns to every row of the panel, including warm-up days."""
    history = rolling_features(
        lag_features(panel, config.lags, config.keys), config.widths, config.keys
    )
    return history.withColumns(calendar_features(col("calendar_date")))


def is_complete(
    config: ForecastConfig = DEFAULT_CONFIG, extra_cols: Sequence[str] = ("sales",)
) -> Column:
    """True if all lag features, rolling features and ``extra_cols`` are finite numbers; never null.

    A feature is missing during the series' warm-up and whenever its window includes a day with unknown sales.
    """
    # Features with the longest lookback are missing most often, so check them first to short-circuit early.
    checks = (
        F.abs(col(name).cast("double")) < math.inf
        for name in [*reversed(config.history_features), *extra_cols]
    )
    return coalesce(reduce(and_, checks), lit(False))


def drop_incomplete(
    rows: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Drop rows with a missing feature or ``sales`` value. The ``sales`` column is optional for scoring."""
    return rows.where(
        is_complete(
            config,
            [
                name
                for name in ("sales", *config.extra_features)
                if name in rows.columns
            ],
        )
    )


def count_missing_features(config: ForecastConfig = DEFAULT_CONFIG) -> Column:
    """Count the missing lag and rolling features in each row."""
    return reduce(
        add,
        (
            finite_or_null(col(name)).isNull().cast("int")
            for name in config.history_features
        ),
    )


def build_features(
    panel: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the feature table, keeping only panel rows with no missing sales or features."""
    return drop_incomplete(add_features(panel, config), config)


def short_history_features(
    panel: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> tuple[DataFrame, ForecastConfig]:
    """Add cold-start features that need no warm-up, and return the DataFrame with a matching config.

    Means allow partial windows, and ``history_days`` counts the preceding days. Values from before the series
    started use the sentinel -1, which tree models can distinguish from real sales. The material id and the
    slow-moving date features are excluded because they carry no signal for a new series.
    """
    means = {
        f"mean_of_last_{days}": trailing_mean(days, config.keys)
        for days in (DAYS_PER_WEEK, 4 * DAYS_PER_WEEK)
    }
    cold_start_config = replace(
        config,
        widths=(),
        extra_features=(*means, "history_days"),
        excluded_features=(config.id_feature, "year", "month", "dom"),
    )
    history_days = row_number().over(series_window(config.keys)) - 1
    features_df = add_features(
        panel.withColumns({**means, "history_days": history_days}), cold_start_config
    )
    return (
        features_df.fillna(-1.0, [*means, *cold_start_config.history_features]),
        cold_start_config,
    )


def split_features_by_type(
    rows: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> tuple[list[str], list[str]]:
    """Split the model's features into numeric and non-numeric columns, preserving their order."""
    require_columns(rows, config.model_features)
    numeric_cols = [
        name
        for name in config.model_features
        if isinstance(rows.schema[name].dataType, NumericType)
    ]
    return numeric_cols, [
        name for name in config.model_features if name not in numeric_cols
    ]


def assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble numeric, boolean and vector columns into the ``features`` vector, preserving order and sparsity."""
    require_columns(rows, features)
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )
