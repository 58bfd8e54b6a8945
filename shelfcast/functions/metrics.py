"""Aggregate expressions for forecast metrics and feature statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count_if,
    covar_pop,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.numbers import log_target, snap_to_zero


def rmse(actual: Column, forecast: Column) -> Column:
    """Return the root mean squared error over rows where both values are non-null."""
    return snap_to_zero(sqrt(avg(F.pow(forecast - actual, 2))))


def rmsle(actual: Column, forecast: Column) -> Column:
    """Return the root mean squared logarithmic error. Inputs are untransformed sales quantities."""
    return rmse(log_target(actual), log_target(forecast))


def row_accuracy(actual: Column, forecast: Column) -> Column:
    """Return 1 minus the absolute error relative to the *forecast*. Can be negative; null for a zero forecast."""
    return 1 - try_divide(F.abs(actual - forecast), forecast)


def accuracy(actual: Column, forecast: Column) -> Column:
    """Return the mean row accuracy. Excluding zero forecasts inflates it, so also report ``zero_forecasts``."""
    return snap_to_zero(avg(row_accuracy(actual, forecast)))


def zero_forecasts(actual: Column, forecast: Column) -> Column:
    """Count the rows with a zero forecast and a non-null actual."""
    return count_if(actual.isNotNull() & (forecast == 0))


def deviation(value: Column) -> Column:
    """Return the population standard deviation.

    Constant columns return exactly 0, since merging partial aggregates can introduce floating-point error.
    """
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))


def correlation(left: Column, right: Column) -> Column:
    """Return the Pearson correlation over rows where both values are non-null, or null if either side is constant."""
    left, right = when(right.isNotNull(), left), when(left.isNotNull(), right)
    return snap_to_zero(
        try_divide(covar_pop(left, right), deviation(left) * deviation(right))
    )


def most_frequent(value: Column, count: Column) -> Column:
    """Return the mode from pre-aggregated counts, ignoring nulls and breaking ties by the smallest value."""
    return F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value.alias("value")))
    )["value"]
