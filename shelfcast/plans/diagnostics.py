"""Diagnostic jobs for the features and their source data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.date_formats import DATE_FORMATS
from shelfcast.functions.dates import as_date
from shelfcast.models.clustering import cluster_profiles, weekday_profiles
from shelfcast.operators import diagnostics
from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.history import SalesHistory
from shelfcast.operators.late_lines import point_in_time_lag_features
from shelfcast.operators.panel import filter_date_range
from shelfcast.plans.common import load_shop_history, append_feed
from shelfcast.sources.tables import read_table


def feature_label_correlation(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each feature's correlation with each horizon's label, to identify uninformative features."""
    examples_df = load_shop_history(spark, data_dir, config).labelled_rows()
    return diagnostics.label_correlations(examples_df, config.model_features)


def feature_drift(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure drift between the extract's training features and the scoring features after appending the feed."""
    extract_history = load_shop_history(spark, data_dir, config)
    updated_history = append_feed(extract_history, data_dir)
    scoring_df = filter_date_range(
        updated_history.features(), updated_history.forecast_origin
    )
    return diagnostics.drift(
        _training_rows(extract_history), scoring_df, config.history_features
    )


def lag_autocorrelation(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    lag_days: Sequence[int] = (1, 2, 3, 4, 5, 6, 7, 14, 30, 60),
) -> DataFrame:
    """Compute the sales autocorrelation of each material, to select lags and detect weekly seasonality."""
    return diagnostics.autocorrelations(
        load_shop_history(spark, data_dir, config).panel(), lag_days, config.keys
    )


def cluster_weekday_shapes(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    clusters: int = 4,
    min_selling_days: int = 28,
) -> DataFrame:
    """Cluster regularly sold materials by weekday sales profile, so that similar series can share a model."""
    profiles_df = weekday_profiles(
        load_shop_history(spark, data_dir, config).panel(),
        min_selling_days,
        config.keys,
    )
    return cluster_profiles(profiles_df, clusters, config.seed)


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    percentile_ranks: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate quantiles of every lag and rolling feature, to detect outliers before training."""
    train_df = _training_rows(load_shop_history(spark, data_dir, config))
    return diagnostics.feature_quantiles(
        train_df, config.history_features, percentile_ranks
    )


def approx_active_series(
    spark: SparkSession,
    data_dir: str,
    period_days: int = 30,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Estimate daily counts of active materials and shop series over a trailing window, to detect missing data."""
    lines_df = clean_lines(
        read_table(spark, data_dir, "shop_sales"), formats=date_formats
    )
    return diagnostics.estimate_active_series(lines_df, period_days)


def point_in_time_lags(
    spark: SparkSession, data_dir: str, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Compare lags as of each morning with their final values, since late-arriving data makes backtests optimistic."""
    extract_df, feed_df = (
        read_table(spark, data_dir, name) for name in ("shop_sales", "sales_feed")
    )
    return point_in_time_lag_features(extract_df, feed_df, date_formats)


def _training_rows(history: SalesHistory) -> DataFrame:
    return history.features().where(
        col("calendar_date") < as_date(history.forecast_origin)
    )
