"""Tests for streaming failure recovery and late-arriving data."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, lit

from shelfcast.config import DEFAULT_CONFIG
from shelfcast.functions.dates import calendar_features
from shelfcast.plans import replays, replays_sql
from shelfcast.plans.common import create_forecaster
from shelfcast.sources.tables import PLANNER_FORECAST_SCHEMA, SALES_FEED_SCHEMA
from shelfcast.storage.outputs import Outputs
from shelfcast.streaming.inputs import read_parquet_stream
from shelfcast.streaming.monitors import AccuracyMonitor
from shelfcast.streaming.next_day import NextDayFeatureStore
from tests.datasets import make_arrow_table, day, entry, make_feed_line
from tests.support import (
    SMALL_TREES,
    Stopped,
    assert_same_table,
    no_training,
    collect_sorted_rows,
    run_sql,
    stop_before_commit,
)

SECOND_BATCH_VERSION = "v0000000002"


def test_batch_replay_is_idempotent_after_failure_before_checkpoint_commit(
    spark, awkward_dir, tmp_path
):
    original_apply = NextDayFeatureStore.apply

    def apply_then_fail(store, batch, lines):
        original_apply(store, batch, lines)
        raise Stopped

    with patch.object(NextDayFeatureStore, "apply", apply_then_fail), pytest.raises(
        StreamingQueryException
    ):
        replays.stream_next_day_features(spark, awkward_dir, tmp_path, batches=2)
    resumed_df = replays.stream_next_day_features(
        spark, awkward_dir, tmp_path, batches=2
    )
    assert_same_table(resumed_df, run_sql(replays_sql.NEXT_DAY_FEATURES, awkward_dir))


def test_streaming_forecasts_match_batch_scoring_after_failure_between_table_commits(
    spark, seasonal_dir, tmp_path
):
    with stop_before_commit(f"forecasts/{SECOND_BATCH_VERSION}"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        replays.stream_forecast_scoring(
            spark, seasonal_dir, tmp_path, learner=SMALL_TREES, batches=2
        )
    with no_training():
        streamed_df = replays.stream_forecast_scoring(
            spark, seasonal_dir, tmp_path, learner=SMALL_TREES, batches=2
        )

    next_day_df = spark.createDataFrame(
        run_sql(replays_sql.NEXT_DAY_FEATURES, seasonal_dir)
    ).dropna()
    week_mean = sum(col(f"lag_{lag}") for lag in range(1, 8)) / 7
    features_df = next_day_df.withColumns(
        calendar_features(col("calendar_date")) | {"week_mean": week_mean}
    )
    forecaster = create_forecaster(
        Outputs(spark, tmp_path), DEFAULT_CONFIG, SMALL_TREES
    )
    expected_df = forecaster.predict(
        forecaster.current_models(),
        features_df.withColumn("horizon", explode(lit([0, 1, 2]))),
    )
    assert streamed_df.count() == 18 * 3
    assert_same_table(streamed_df, expected_df.select(*streamed_df.columns))


def test_running_monitor_updates_accuracy_for_revisions_and_late_data(spark, tmp_path):
    def ingest_and_get_metrics(table, file_stem, *rows):
        temp_file = tmp_path / f"{file_stem}.parquet"
        pq.write_table(make_arrow_table(table, rows), temp_file)
        temp_file.rename(tmp_path / table / temp_file.name)
        query.processAllAvailable()
        return collect_sorted_rows(monitor.table.read(), "n_compared", "accuracy")

    for table in ("planner_forecasts", "sales_feed"):
        (tmp_path / table).mkdir()
    monitor = AccuracyMonitor(spark, tmp_path / "state")
    forecast_stream = read_parquet_stream(
        spark, tmp_path / "planner_forecasts", PLANNER_FORECAST_SCHEMA
    )
    query = monitor.start(
        forecast_stream,
        read_parquet_stream(spark, tmp_path / "sales_feed", SALES_FEED_SCHEMA),
        "100 milliseconds",
    )
    try:
        assert (
            ingest_and_get_metrics("planner_forecasts", "guess", entry(1, 1, 0, 0, 1.0))
            == []
        )
        assert ingest_and_get_metrics(
            "sales_feed", "sale", make_feed_line(1, 0, 0, 1, 4.0)
        ) == [(1, -2)]
        assert ingest_and_get_metrics(
            "planner_forecasts", "revision", entry(2, 1, 0, 0, 8.0)
        ) == [(1, 0.5)]
        assert ingest_and_get_metrics(
            "sales_feed",
            "late",
            make_feed_line(1, 0, 0, 1, 4.0),
            make_feed_line(2, 30, 0, 1, 4.0),
        ) == [(1, 1)]
    finally:
        query.stop()
