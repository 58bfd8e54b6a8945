"""Recursive multi-step forecasting: a one-step-ahead model uses its own predictions as inputs."""

from __future__ import annotations

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    explode,
    lit,
    reverse,
    sequence,
    size,
)

from shelfcast.config import ForecastConfig
from shelfcast.functions.dates import calendar_features, shift_date
from shelfcast.functions.numbers import clip_prediction, inverse_target
from shelfcast.functions.recent import build_recent_features, future_rolling_stats
from shelfcast.models.learner import Model
from shelfcast.operators.panel import filter_date_range, collect_series_arrays
from shelfcast.storage.staging import stage

_STEPS_PER_PLAN = 14


def forecast_recursively(
    model: Model, panel: DataFrame, origin: date, steps: int, config: ForecastConfig
) -> DataFrame:
    """Forecast ``steps`` days from ``origin`` for every series that has completed its warm-up by then.

    Each series is one row with an array of recent sales. Each step scores that row and prepends the forecast, so
    consecutive steps run in one stage without a shuffle. Returns the keys, ``step``, ``calendar_date``,
    ``pre_sales`` and the ``lags`` that the step used.
    """
    keys = config.keys
    warm_up_days = config.warm_up_days
    recent_sales = col("recent")
    series = collect_series_arrays(
        filter_date_range(panel, shift_date(origin, -warm_up_days), origin), keys
    )
    sales_before_origin = reverse(F.slice("daily_sales", 1, warm_up_days))
    state = series.where(size("daily_sales") > warm_up_days).select(
        *keys, sales_before_origin.alias("recent")
    )

    history_features = build_recent_features(recent_sales, config, col("rolling"))
    updated_sales = array_prepend(
        recent_sales, inverse_target(clip_prediction(col("score")))
    ).alias("recent")
    for batch in batched(range(steps), min([_STEPS_PER_PLAN, *config.widths])):
        state = state.withColumn(
            "ahead", future_rolling_stats(recent_sales, config.widths, len(batch))
        )
        for offset, step in enumerate(batch):
            step_df = state.withColumn("rolling", col("ahead")[offset])
            features = step_df.withColumns(
                history_features | calendar_features(shift_date(origin, step))
            )
            state = model.predict(features).select(*keys, "ahead", updated_sales)
        state = stage(state.drop("ahead"))

    forecast_index = steps - 1 - col("step")
    return state.withColumn("step", explode(sequence(lit(0), lit(steps - 1)))).select(
        *keys,
        "step",
        shift_date(origin, col("step")).alias("calendar_date"),
        array(*(recent_sales[forecast_index + lag] for lag in config.lags)).alias(
            "lags"
        ),
        recent_sales[forecast_index].alias("pre_sales"),
    )
