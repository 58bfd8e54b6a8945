"""Lag and rolling features computed from an array of recent daily sales.

Streaming jobs and recursive forecasts advance a series one day at a time. They keep its recent sales in a short
array, newest first, and derive the same features from it that window functions produce on the panel.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    get,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfcast.config import ForecastConfig


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array of doubles, or null if it is empty."""
    return try_divide(array_sum(values), F.size(values))


def array_std(values: Column) -> Column:
    """Return the sample standard deviation using Welford's algorithm, which gives exactly 0 for constant values."""

    def build_state(count: Column, mean: Column, m2: Column) -> Column:
        return struct(count.alias("count"), mean.alias("mean"), m2.alias("squares"))

    def update(acc: Column, value: Column) -> Column:
        count = acc["count"] + 1
        delta = value - acc["mean"]
        mean_delta = delta / count
        return build_state(
            count,
            acc["mean"] + mean_delta,
            acc["squares"] + delta * (delta - mean_delta),
        )

    def finish(acc: Column) -> Column:
        return sqrt(try_divide(acc["squares"], acc["count"] - 1))

    return aggregate(values, build_state(lit(0), lit(0.0), lit(0.0)), update, finish)


def build_recent_features(
    recent: Column, config: ForecastConfig, rolling: Column | None = None
) -> dict[str, Column]:
    """Return the lag and rolling features for the day after ``recent[0]``; null where the history is too short.

    Spark aggregates arrays element by element, which is slow. For many consecutive days, precompute the statistics
    with ``future_rolling_stats`` and pass each day's element as ``rolling``.
    """
    features = {f"lag_{lag}": get(recent, lag - 1) for lag in config.lags}
    for i, width in enumerate(config.widths):
        if rolling is None:
            window = F.slice(recent, width, width)
            is_complete = F.size(recent) >= 2 * width - 1
            mean = when(is_complete, array_mean(window))
            std = when(is_complete, array_std(window))
        else:
            mean, std = rolling[2 * i], rolling[2 * i + 1]
        features |= {f"rolling_mean_{width}": mean, f"rolling_std_{width}": std}
    return features


def future_rolling_stats(recent: Column, widths: Sequence[int], days: int) -> Column:
    """For each of the ``days`` after ``recent[0]``, return an array of the mean and standard deviation per width.

    A window ends ``width`` days before its target date, so it can be computed that many days ahead without future
    sales. ``recent`` must cover the warm-up period. The results match ``array_mean`` and ``array_std`` exactly.
    """
    if not widths:
        return array_repeat(array().cast("array<double>"), days)
    if days > min(widths):
        raise ValueError(
            f"a span of {min(widths)} days cannot be known {days} days ahead"
        )

    def compute_stats(arrays: pa.Array) -> pa.Array:
        flat = arrays.flatten()
        shape = (len(arrays), 2 * max(widths) - 1)
        sales, is_null = (
            arr.to_numpy(zero_copy_only=False).reshape(shape).T
            for arr in (flat, flat.is_null())
        )
        stats, null_masks = [], []
        for width in widths:
            window_indices = np.arange(width - 1, 2 * width - 1)[:, None] - np.arange(
                days
            )
            stats += _mean_and_std(sales[indices] for indices in window_indices)
            null_masks += [is_null[window_indices].any(axis=0)] * 2
        nested = pa.array(
            np.array(stats).T.ravel(), mask=np.array(null_masks).T.ravel()
        )
        for size in (len(stats), days):
            nested = pa.ListArray.from_arrays(
                np.arange(0, len(nested) + 1, size, np.int32), nested
            )
        return nested

    history = F.slice(recent, 1, 2 * max(widths) - 1).cast("array<double>")
    return arrow_udf(compute_stats, "array<array<double>>")(history)


def _mean_and_std(daily_sales: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Vectorize ``array_mean`` and ``array_std`` over many windows, using the same order of operations."""
    total = mean = m2 = 0.0
    for count, sales in enumerate(daily_sales, start=1):
        delta = sales - mean
        mean_delta = delta / count
        total = total + sales
        mean = mean + mean_delta
        m2 = m2 + delta * (delta - mean_delta)
    return [total / count, np.sqrt(m2 / (count - 1))]
