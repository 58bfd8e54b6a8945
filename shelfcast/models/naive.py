"""Naive baseline forecasts that require no training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from shelfcast.operators.features import DAYS_PER_WEEK
from shelfcast.sources.tables import require_columns


def naive_forecasts(examples: DataFrame) -> DataFrame:
    """Return three baseline forecasts per example, labelled by ``method``, with the example's date as ``origin_date``.

    ``last_day`` repeats the latest observation, ``last_week`` repeats the latest observation for the same weekday
    (seasonal naive), and ``week_mean`` is the mean of the last seven days.
    """
    lag_names = [f"lag_{lag}" for lag in range(1, DAYS_PER_WEEK + 1)]
    require_columns(examples, lag_names)
    lags = [col(name) for name in lag_names]
    baselines = {
        "last_day": lags[0],
        "last_week": array(*lags)[DAYS_PER_WEEK - 1 - col("horizon") % DAYS_PER_WEEK],
        "week_mean": sum(lags) / DAYS_PER_WEEK,
    }
    wide_df = examples.withColumns(baselines).withColumnsRenamed(
        {"calendar_date": "origin_date", "target": "sales"}
    )
    return wide_df.unpivot(
        ["origin_date", "horizon", "sales"], list(baselines), "method", "pre_sales"
    )
