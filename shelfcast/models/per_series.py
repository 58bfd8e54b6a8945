"""Per-series models: ridge regression and simple exponential smoothing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    lit,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
)
from pyspark.sql.types import StructType

from shelfcast.config import MATERIAL_KEYS, ForecastConfig
from shelfcast.functions.dates import as_date, shift_date
from shelfcast.functions.numbers import TOLERANCE, inverse_target, log_target
from shelfcast.models.direct import scores_to_forecasts
from shelfcast.operators.features import DAYS_PER_WEEK
from shelfcast.operators.splits import is_known_before

SMOOTHING_WEIGHTS = (0.05, 0.1, 0.2, 0.4, 0.8)


def forecast_ridge_per_series(
    examples: DataFrame, origin: date | None, config: ForecastConfig, penalty: float
) -> DataFrame:
    """Fit a ridge regression per series and horizon, and forecast from the origin.

    The inputs are the log-scaled lag and rolling features and the one-hot encoded target weekday. A series has
    at most one example per horizon and lookback day, so every group is small. Returns the output of
    ``scores_to_forecasts`` with ``n_train`` and the actual ``sales``.
    """
    weekday = F.weekday("target_date")
    inputs = array(
        *(log_target(col(name)) for name in config.history_features),
        *((weekday == day_index).cast("double") for day_index in range(DAYS_PER_WEEK)),
    )
    is_origin = col("calendar_date") == as_date(origin)
    passthrough_cols = [*config.keys, "horizon", "calendar_date", "sales"]
    df = examples.where(is_origin | is_known_before(origin)).withColumnRenamed(
        "target", "sales"
    )
    df = df.select(
        *passthrough_cols, "label", inputs.alias("inputs"), is_origin.alias("is_origin")
    )

    def fit_and_score(series: pa.Table) -> pa.Table:
        x = (
            series["inputs"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(series), -1)
        )
        y, horizons, origin_mask = (
            series[name].to_numpy() for name in ("label", "horizon", "is_origin")
        )
        scored_indices, train_sizes, scores = [], [], []
        for index in np.flatnonzero(origin_mask):
            train_mask = (horizons == horizons[index]) & ~origin_mask
            if train_mask.any():
                scored_indices.append(index)
                train_sizes.append(train_mask.sum())
                scores.append(
                    _ridge_predict(x[train_mask], y[train_mask], x[index], penalty)
                )
        result = series.select(passthrough_cols).take(
            pa.array(scored_indices, pa.int64())
        )
        result = result.append_column("n_train", pa.array(train_sizes, pa.int64()))
        return result.append_column("score", pa.array(scores, pa.float64()))

    schema = (
        StructType([df.schema[name] for name in passthrough_cols])
        .add("n_train", "long")
        .add("score", "double")
    )
    return scores_to_forecasts(
        df.groupBy(*config.keys).applyInArrow(fit_and_score, schema.toNullable())
    )


def fit_exponential_smoothing(
    series: DataFrame,
    weights: Sequence[float] = SMOOTHING_WEIGHTS,
    keys: Sequence[str] = MATERIAL_KEYS,
) -> DataFrame:
    """Fit simple exponential smoothing to the log sales in each row returned by ``collect_series_arrays``.

    ``alpha`` is the smallest weight that minimizes the one-step-ahead squared error, within ``TOLERANCE``.
    ``pre_sales`` is the final level on the original scale, which is the forecast for the day after the series ends.
    """

    def make_state(alpha: Column, level: Column, squared_error: Column) -> Column:
        return struct(
            alpha.alias("alpha"),
            level.alias("level"),
            squared_error.alias("squared_error"),
        )

    def update_state(state: Column, value: Column) -> Column:
        error = value - state["level"]
        return make_state(
            state["alpha"],
            state["level"] + state["alpha"] * error,
            state["squared_error"] + error * error,
        )

    log_sales = col("logs")
    best_fit = col("best")
    n_days = col("n_days")
    alphas = lit(sorted(map(float, weights)))
    fits = transform(
        alphas,
        lambda alpha: aggregate(
            log_sales, make_state(alpha, log_sales[0], lit(0.0)), update_state
        ),
    )
    error_threshold = array_min("fits.squared_error") + TOLERANCE
    return (
        series.withColumn("logs", transform("daily_sales", log_target))
        .withColumns({"fits": fits, "n_days": size(log_sales)})
        .withColumn(
            "best",
            F.filter("fits", lambda fit: fit["squared_error"] <= error_threshold)[0],
        )
        .select(
            *keys,
            n_days,
            best_fit["alpha"].alias("alpha"),
            sqrt(try_divide(best_fit["squared_error"], n_days - 1)).alias("rmsle"),
            shift_date(col("last_date"), 1).alias("calendar_date"),
            inverse_target(best_fit["level"]).alias("pre_sales"),
        )
    )


def _ridge_predict(
    x_train: np.ndarray, y_train: np.ndarray, x_new: np.ndarray, penalty: float
) -> float:
    """Predict the label of ``x_new``, clipped to the training label range as the sample is too small to extrapolate."""
    x_mean = x_train.mean(axis=0)
    y_mean = y_train.mean()
    x_centred = x_train - x_mean
    coefs = np.linalg.solve(
        x_centred.T @ x_centred + penalty * np.eye(len(x_mean)),
        x_centred.T @ (y_train - y_mean),
    )
    return float(
        np.clip(y_mean + (x_new - x_mean) @ coefs, y_train.min(), y_train.max())
    )
