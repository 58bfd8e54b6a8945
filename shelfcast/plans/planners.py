"""Jobs that evaluate and allocate the forecasts entered manually by planners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    percentile_approx,
    unix_date,
)

from shelfcast.config import (
    DEFAULT_CONFIG,
    MATERIAL_KEYS,
    SHOP_MATERIAL_KEYS,
    ForecastConfig,
)
from shelfcast.functions.dates import shift_date
from shelfcast.functions.metrics import row_accuracy
from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.diagnostics import QUANTILE_ACCURACY
from shelfcast.operators.features import DAYS_PER_WEEK
from shelfcast.operators.hierarchy import allocate_to_shops
from shelfcast.operators.history import SalesHistory
from shelfcast.operators.materials import material_categories
from shelfcast.operators.revisions import FORECAST_KEY, latest_revisions, valid_entries
from shelfcast.operators.scoring import (
    SCORE_COLUMNS,
    join_actuals,
    largest_errors,
    score_forecasts,
    value_added,
)
from shelfcast.plans.common import load_shop_history
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import read_table
from shelfcast.storage.outputs import Outputs
from shelfcast.storage.staging import stage


def forecasts_beside_actuals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write each current planner forecast joined to actual sales for its target date, with its error and accuracy."""
    actual = col("sales")
    forecast = col("pre_sales")
    comparison = _load_comparison(spark, data_dir, config).select(
        *FORECAST_KEY,
        "calendar_date",
        forecast,
        actual,
        F.abs(actual - forecast).alias("abs_error"),
        row_accuracy(actual, forecast).alias("row_accuracy"),
    )
    return Outputs(spark, out_dir).write("planner_comparison", comparison)


def forecast_scorecard(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the accuracy and RMSLE of planner forecasts per origin and horizon."""
    group_columns = ["origin_date", "horizon"]
    scores = score_forecasts(
        _load_comparison(spark, data_dir, config, keep_unmatched=True), group_columns
    )
    return scores.select(*group_columns, "n_forecasts", *SCORE_COLUMNS)


def approx_accuracy_quantiles(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute approximate quantiles of row accuracy, since a few near-zero forecasts can skew the mean."""
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    accuracy = row_accuracy(col("sales"), col("pre_sales"))
    quantiles = percentile_approx(
        accuracy, list(probabilities.values()), QUANTILE_ACCURACY
    )
    positive_forecasts = _load_comparison(spark, data_dir, config).where(
        col("pre_sales") > 0
    )
    return positive_forecasts.groupBy("origin_date", "horizon").agg(
        count("*").alias("n_rows"),
        *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
    )


def worst_materials_by_category(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    top: int = 10,
) -> DataFrame:
    """List the materials with the largest forecast error in each category, to prioritize planner review."""
    categories = material_categories(read_table(spark, data_dir, "shop_sales"))
    top_errors = largest_errors(
        _load_comparison(spark, data_dir, config), categories, top
    )
    return top_errors.select(
        "material_id", "category", "error_rank", "n_compared", "abs_error", "net_error"
    )


def forecast_value_added(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare planner forecasts per material with a seasonal naive baseline (same weekday of the previous week)."""
    history, forecasts = _load_history_and_forecasts(spark, data_dir, config)
    day = col("calendar_date")
    lookup_dates = forecasts.withColumn(
        "calendar_date", explode(array(day, shift_date(day, -DAYS_PER_WEEK)))
    )
    week_lag_window = (
        Window.partitionBy(*MATERIAL_KEYS)
        .orderBy(unix_date(day))
        .rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    actuals = history.panel_on(lookup_dates).withColumn(
        "naive_sales", F.max("sales").over(week_lag_window)
    )
    return value_added(join_actuals(forecasts, actuals))


def allocate_forecasts_to_shops(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    recent_days: int = 30,
) -> DataFrame:
    """Allocate each chain-wide planner forecast to shops in proportion to their recent sales of the material."""
    lines = clean_lines(
        read_table(spark, data_dir, "shop_sales"),
        SHOP_MATERIAL_KEYS,
        config.date_formats,
    )
    allocated = allocate_to_shops(
        stage(_load_current_forecasts(spark, data_dir, config)), lines, recent_days
    )
    return allocated.select(
        *FORECAST_KEY, "shop_name", "recent_sales", "share", "shop_forecast"
    )


def _load_current_forecasts(
    spark: SparkSession, data_dir: str, config: ForecastConfig
) -> DataFrame:
    valid_forecasts = valid_entries(
        read_table(spark, data_dir, "planner_forecasts"), config.forecast_days
    )
    return latest_revisions(valid_forecasts).drop("issued_at", "forecast_id")


def _load_history_and_forecasts(
    spark: SparkSession, data_dir: str, config: ForecastConfig
) -> tuple[SalesHistory, DataFrame]:
    current_forecasts = _load_current_forecasts(spark, data_dir, config)
    history, forecasts = run_concurrently(
        spark,
        lambda: load_shop_history(spark, data_dir, config),
        lambda: stage(current_forecasts),
    )
    return history, forecasts


def _load_comparison(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig,
    keep_unmatched: bool = False,
) -> DataFrame:
    history, forecasts = _load_history_and_forecasts(spark, data_dir, config)
    return join_actuals(
        forecasts, history.panel_on(forecasts), keep_unmatched=keep_unmatched
    )
