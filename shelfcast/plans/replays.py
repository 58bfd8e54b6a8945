"""Replay archived tables through the streaming jobs to backfill or rebuild their state.

Each job writes its archive to a landing directory in the output folder, streams it in ``batches`` micro-batches
and returns the stored result. A rerun with the same ``out_dir`` resumes where the previous run stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, MATERIAL_KEYS, ForecastConfig
from shelfcast.functions.date_formats import DATE_FORMATS
from shelfcast.models.boosting import QUICK
from shelfcast.models.learner import Learner
from shelfcast.operators.history import sales_per_day
from shelfcast.plans.common import create_forecaster, load_shop_history
from shelfcast.plans.lifecycle import ensure_current_models
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import (
    PLANNER_FORECAST_SCHEMA,
    SALES_FEED_SCHEMA,
    read_table,
)
from shelfcast.state.totals import EXTRACT_BATCH_ID
from shelfcast.storage.outputs import Outputs
from shelfcast.streaming.inputs import (
    write_landing_files,
    compute_batch_size,
    replay_table,
)
from shelfcast.streaming.monitors import AccuracyMonitor, LateLineMonitor
from shelfcast.streaming.next_day import NextDayFeatureStore, NextDayForecastStore
from shelfcast.streaming.totals import ExportWatcher, FeedTotals


def stream_sales_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 3,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Incrementally update daily totals as GB18030 sales exports arrive in a landing directory."""
    job = ExportWatcher(
        spark, Outputs(spark, out_dir).path("streams/exports"), date_formats
    )
    landing_dir = f"{job.state_dir}/landing"
    n_files = write_landing_files(
        read_table(spark, data_dir, "sales_files"), landing_dir
    )
    job.start(
        landing_dir, files_per_batch=compute_batch_size(n_files, batches)
    ).awaitTermination()
    return job.totals.table.read()


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 3,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Maintain daily totals per material from the sales feed, handling duplicate and late-arriving lines."""
    job = FeedTotals(
        spark, Outputs(spark, out_dir).path("streams/feed_totals"), date_formats
    )
    job.start(_replay_feed(spark, data_dir, job.state_dir, batches)).awaitTermination()
    return job.table.read()


def stream_late_line_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 3,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Count redelivered, dropped and late lines (posted after their sale date) per shop and posting date."""
    job = LateLineMonitor(
        spark, Outputs(spark, out_dir).path("streams/late_lines"), date_formats
    )
    job.start(_replay_feed(spark, data_dir, job.state_dir, batches)).awaitTermination()
    return job.table.read()


def stream_next_day_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    batches: int = 3,
) -> DataFrame:
    """Maintain next-day features for every material and return them for the materials in the feed."""
    job = NextDayFeatureStore(
        spark, Outputs(spark, out_dir).path("streams/next_day_features"), config
    )
    sales_stream, _ = run_concurrently(
        spark,
        lambda: _replay_feed(spark, data_dir, job.state_dir, batches),
        lambda: job.start_from(_load_extract_totals(spark, data_dir, config)),
    )
    job.start(sales_stream).awaitTermination()
    return job.updated_since(EXTRACT_BATCH_ID + 1).select(
        "material_id", "calendar_date", *config.history_features
    )


def stream_forecast_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    learner: Learner = QUICK,
    batches: int = 3,
) -> DataFrame:
    """Refresh each material's forecasts as its sales lines arrive, using the saved models trained on the extract."""
    outputs = Outputs(spark, out_dir)
    history = load_shop_history(spark, data_dir, config)
    job = NextDayForecastStore(
        spark,
        outputs.path("streams/next_day_forecasts"),
        create_forecaster(outputs, config, learner),
    )
    sales_stream, *_ = run_concurrently(
        spark,
        lambda: _replay_feed(spark, data_dir, job.state_dir, batches),
        lambda: job.features.start_from(history.totals),
        lambda: ensure_current_models(job.forecaster, history),
    )
    job.start(sales_stream).awaitTermination()
    return job.table.read()


def stream_accuracy_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    batches: int = 3,
) -> DataFrame:
    """Track planner forecast accuracy per day and horizon as forecast revisions and sales lines arrive."""
    job = AccuracyMonitor(
        spark, Outputs(spark, out_dir).path("streams/accuracy"), config
    )
    archive_df = read_table(spark, data_dir, "planner_forecasts")
    landing_dir = f"{job.state_dir}/landing/planner_forecasts"
    forecast_stream, sales_stream, _ = run_concurrently(
        spark,
        lambda: replay_table(archive_df, landing_dir, PLANNER_FORECAST_SCHEMA, batches),
        lambda: _replay_feed(spark, data_dir, job.state_dir, batches),
        lambda: job.start_from(_load_extract_totals(spark, data_dir, config)),
    )
    job.start(forecast_stream, sales_stream).awaitTermination()
    return job.table.read()


def _replay_feed(
    spark: SparkSession, data_dir: str, state_dir: str, batches: int
) -> DataFrame:
    archive_df = read_table(spark, data_dir, "sales_feed")
    return replay_table(
        archive_df, f"{state_dir}/landing/sales_feed", SALES_FEED_SCHEMA, batches
    )


def _load_extract_totals(
    spark: SparkSession, data_dir: str, config: ForecastConfig
) -> DataFrame:
    return sales_per_day(
        read_table(spark, data_dir, "shop_sales"), MATERIAL_KEYS, config.date_formats
    )
