"""Tests for rolling features across recursive forecast steps."""

from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    lit,
    log1p,
    posexplode,
)

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.recent import build_recent_features, future_rolling_stats
from shelfcast.models.recursive import forecast_recursively
from shelfcast.operators.history import SalesHistory
from shelfcast.session import create_summary_df
from tests.datasets import day, frame, ramp
from tests.support import collect_sorted_rows


def test_precomputed_rolling_stats_exactly_match_per_step_stats(spark):
    series = [
        *np.random.default_rng(2).exponential(9, (5, 125)).tolist(),
        [0.1] * 119,
        [1.0] * 20 + [None] * 99,
    ]
    df = create_summary_df(spark, zip(series), "recent array<double>")
    df = df.withColumn(
        "ahead", future_rolling_stats(col("recent"), DEFAULT_CONFIG.widths, 14)
    )
    steps_df = df.select("recent", posexplode("ahead").alias("step", "rolling"))
    recent = concat(array_repeat(lit(-1.0), col("step")), "recent")
    feature_arrays = (
        array(*build_recent_features(recent, DEFAULT_CONFIG, stats).values())
        for stats in (col("rolling"), None)
    )

    actual, expected = zip(*steps_df.select(*feature_arrays).collect())
    assert actual == expected and len(actual) == 7 * 14


def test_future_rolling_stats_rejects_steps_beyond_window_width(spark):
    with pytest.raises(ValueError, match="cannot be known"):
        future_rolling_stats(col("recent"), (3, 9), 4)


@pytest.mark.parametrize(
    ("widths", "feature", "expected"),
    [((), "lag_1", [176] * 4), ((2,), "rolling_mean_2", [174.5, 175.5, 175.25, 175])],
)
def test_recursive_steps_avoid_higher_order_aggregate(spark, widths, feature, expected):
    config = ForecastConfig(lags=(1,), widths=widths)
    panel = SalesHistory.from_lines(frame(spark, ramp()), config).panel()
    model = SimpleNamespace(predict=lambda df: df.withColumn("score", log1p(feature)))
    with patch.object(F, "aggregate", side_effect=AssertionError("folded a span")):
        forecast_df = forecast_recursively(model, panel, day(-3), 4, config)

    assert [
        sales for _, sales in collect_sorted_rows(forecast_df, "step", "pre_sales")
    ] == pytest.approx(expected)
