"""Jobs that build features and split them into training and scoring sets."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.config import DEFAULT_CONFIG, SHOP_MATERIAL_KEYS, ForecastConfig
from shelfcast.functions.dates import as_date, weekend_flags
from shelfcast.functions.numbers import log_target
from shelfcast.operators import splits
from shelfcast.operators.features import (
    add_features,
    assemble_features,
    is_complete,
    split_features_by_type,
)
from shelfcast.operators.history import sales_per_day
from shelfcast.operators.holidays import attach_calendar, last_ordinary_sales
from shelfcast.operators.panel import resample_daily
from shelfcast.plans.common import load_lookback_calendar, load_shop_history
from shelfcast.session import create_summary_df
from shelfcast.sources.tables import read_table
from shelfcast.storage.outputs import Outputs
from shelfcast.storage.staging import stage


def feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the lag, rolling and date features for each material and day, shared by all horizons."""
    return Outputs(spark, out_dir).write(
        "feature_table", load_shop_history(spark, data_dir, config).features()
    )


def shop_material_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    keys: tuple[str, ...] = SHOP_MATERIAL_KEYS,
) -> DataFrame:
    """Write the features at a finer grain, by default with one series per shop and material."""
    history = load_shop_history(spark, data_dir, replace(config, keys=tuple(keys)))
    return Outputs(spark, out_dir).write("shop_material_features", history.features())


def backfill_feature_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Backfill features for the full history. Warm-up days are kept, with ``is_complete`` set to false."""
    totals = sales_per_day(
        read_table(spark, data_dir, "shop_sales"), config.keys, config.date_formats
    )
    features = add_features(
        resample_daily(totals, config.keys).drop("is_filled"), config
    )
    return Outputs(spark, out_dir).write(
        "feature_history", features.withColumn("is_complete", is_complete(config))
    )


def holiday_features(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return weekend, workday and holiday proximity features for each day in the panel."""
    history = load_shop_history(spark, data_dir, config)
    flags = weekend_flags(col("calendar_date"))
    enriched_panel = attach_calendar(
        history.panel(), load_lookback_calendar(history, data_dir)
    ).withColumns(flags)
    return enriched_panel.select(
        *config.keys,
        "calendar_date",
        *flags,
        "is_workday",
        "holiday_name",
        "days_since_holiday",
        "days_to_holiday",
        last_ordinary_sales(config.keys).alias("last_ordinary_sales"),
    )


def train_and_score_frames(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Split the features at the forecast origin, and write the ``train``, ``score`` and ``actual`` frames."""
    history = load_shop_history(spark, data_dir, config)
    origin = history.forecast_origin
    frames = splits.temporal_split(history.features(), origin, with_actuals=True)
    saved_frames = Outputs(spark, out_dir).write(
        "frames", frames.withColumn("origin_date", as_date(origin)), ["frame"]
    )
    return saved_frames.select(
        "frame",
        *config.keys,
        "calendar_date",
        "origin_date",
        "sales",
        *config.feature_columns,
    )


def horizon_training_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write one labelled training set per horizon, excluding targets on or after the forecast origin."""
    columns = [
        "horizon",
        *config.keys,
        "calendar_date",
        "target",
        "label",
        *config.feature_columns,
    ]
    examples = (
        load_shop_history(spark, data_dir, config).labelled_rows().select(*columns)
    )
    return (
        Outputs(spark, out_dir)
        .write("training_sets", examples, ["horizon"])
        .select(*columns)
    )


def random_validation_split(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Hold out a seeded random sample of each horizon's training rows, across all materials and dates."""
    labels = _load_training_labels(spark, data_dir, config)
    return splits.random_validation_split(
        labels, config.validation_share, config.seed, config.keys
    )


def time_validation_split(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    validation_days: int = 3,
) -> DataFrame:
    """Hold out the latest dates of each horizon's training rows, as a time-based alternative to a random split."""
    return splits.time_validation_split(
        stage(_load_training_labels(spark, data_dir, config)), validation_days
    )


def feature_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the assembled feature vectors for the training and scoring rows, and write the feature names."""
    history = load_shop_history(spark, data_dir, config)
    frames = splits.temporal_split(history.features(), history.forecast_origin)

    numeric_features, _ = split_features_by_type(frames, config)
    metadata_rows = [
        (position, name, name in numeric_features)
        for position, name in enumerate(config.model_features)
    ]
    feature_metadata = create_summary_df(
        spark, metadata_rows, "position int, feature string, is_numeric boolean"
    )
    Outputs(spark, out_dir).write("feature_names", feature_metadata)

    return assemble_features(frames, config.model_features).select(
        *config.keys,
        "calendar_date",
        "frame",
        vector_to_array(col("features")).alias("features"),
        log_target(col("sales")).alias("label"),
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, config: ForecastConfig
) -> DataFrame:
    examples = load_shop_history(spark, data_dir, config).labelled_rows()
    return examples.select("horizon", *config.keys, "calendar_date", "label")
