"""Join forecasts to actuals and compute error metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number

from shelfcast.config import MATERIAL_KEYS
from shelfcast.functions.metrics import accuracy, deviation, rmsle, zero_forecasts
from shelfcast.functions.numbers import TOLERANCE, log_target

SCORE_COLUMNS = ("n_compared", "n_zero_pred", "accuracy", "rmsle")


def join_actuals(
    forecasts_df: DataFrame,
    actuals_df: DataFrame,
    keys: Sequence[str] = MATERIAL_KEYS,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join actual ``sales`` to forecasts on the series keys and date. Unmatched forecasts are dropped by default."""
    return forecasts_df.join(
        actuals_df, [*keys, "calendar_date"], "left" if keep_unmatched else "inner"
    )


def score_forecasts(
    comparison_df: DataFrame, by: Sequence[str], forecast_col: str = "pre_sales"
) -> DataFrame:
    """Compute forecast metrics per group over the rows with non-null ``sales``.

    Returns ``n_forecasts``, the ``SCORE_COLUMNS`` and ``constant_rmsle``: the error of the best constant
    forecast, a baseline that a useful model must beat.
    """
    actual = col("sales")
    predicted = col(forecast_col)
    return comparison_df.groupBy(*by).agg(
        count("*").alias("n_forecasts"),
        count(actual).alias("n_compared"),
        zero_forecasts(actual, predicted).alias("n_zero_pred"),
        accuracy(actual, predicted).alias("accuracy"),
        rmsle(actual, predicted).alias("rmsle"),
        deviation(log_target(actual)).alias("constant_rmsle"),
    )


def value_added(
    comparison_df: DataFrame, keys: Sequence[str] = MATERIAL_KEYS
) -> DataFrame:
    """Count per series how often ``pre_sales`` has lower or higher error than ``naive_sales``, with both RMSLEs."""
    actual = col("sales")
    planned = col("pre_sales")
    naive = col("naive_sales")
    error_reduction = F.abs(actual - naive) - F.abs(actual - planned)
    return (
        comparison_df.where(naive.isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("n_compared"),
            count_if(error_reduction > TOLERANCE).alias("n_better"),
            count_if(error_reduction < -TOLERANCE).alias("n_worse"),
            rmsle(actual, planned).alias("planner_rmsle"),
            rmsle(actual, naive).alias("naive_rmsle"),
        )
    )


def largest_errors(
    comparison_df: DataFrame, categories_df: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` materials in each category, ranked by total absolute error.

    Spark applies the limit within each task before the shuffle, so even a large category shuffles only its top rows.
    """
    error = col("pre_sales") - col("sales")
    errors_df = comparison_df.groupBy("material_id").agg(
        count("*").alias("n_compared"),
        F.round(F.sum(F.abs(error)), 4).alias("abs_error"),
        F.round(F.sum(error), 4).alias("net_error"),
    )
    window = Window.partitionBy("category").orderBy(desc("abs_error"), "material_id")
    ranked_df = errors_df.join(categories_df, "material_id", "left").withColumn(
        "error_rank", row_number().over(window)
    )
    return ranked_df.where(col("error_rank") <= top_n)
