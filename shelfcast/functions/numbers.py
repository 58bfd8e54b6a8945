"""Handling of null and non-finite values, and log transforms for the model target."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expm1, lit, log1p, when

# Differences this small are treated as floating-point error.
TOLERANCE = 1e-9


def finite_or_null(value: Column) -> Column:
    """Replace NaN and +/-infinity with null. Spark orders NaN above infinity, so one comparison covers all three."""
    return when(F.abs(value) < math.inf, value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and +/-infinity with 0."""
    return coalesce(finite_or_null(value), lit(0.0))


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``TOLERANCE`` of 0 with exactly 0."""
    return when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)


def log_target(sales: Column) -> Column:
    """Apply ``log1p`` to sales so that errors on low- and high-volume items are weighted comparably."""
    return log1p(sales)


def clip_prediction(prediction: Column) -> Column:
    """Clip a log-scale prediction at 0, since demand cannot be negative. Nulls are preserved."""
    return when(prediction < 0, 0.0).otherwise(prediction)


def inverse_target(prediction: Column) -> Column:
    """Convert a log-scale prediction back to sales units, without rounding."""
    return expm1(prediction)
