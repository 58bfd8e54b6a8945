"""Diagnostic statistics for feature selection and data drift monitoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from shelfcast.config import MATERIAL_KEYS
from shelfcast.functions.dates import shift_date
from shelfcast.functions.metrics import correlation
from shelfcast.operators.panel import series_window
from shelfcast.operators.scaling import feature_moments, aggregate_per_feature
from shelfcast.session import create_summary_df

# The relative rank error of an approximate quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# A theta sketch retains 2^14 hashes: exact up to that many distinct values, with a 0.8% standard error beyond that.
SKETCH_BITS = 14


def label_correlations(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and the ``correlation`` with the label, per horizon and feature."""
    agg_exprs = [
        count("*").alias("n_rows"),
        correlation(col("value"), col("label")).alias("correlation"),
    ]
    return aggregate_per_feature(examples, features, agg_exprs, by=["horizon"])


def drift(old_df: DataFrame, new_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's ``drift``: the change in its mean divided by its standard deviation in ``old_df``."""
    comparison = create_summary_df(
        old_df.sparkSession, [(name,) for name in features], "feature string"
    )
    for side, df in (("old", old_df), ("new", new_df)):
        moments = feature_moments(df, features).toDF(
            "feature", f"n_{side}", f"{side}_mean", f"{side}_std"
        )
        comparison = comparison.join(moments, "feature", "left").fillna(
            {f"n_{side}": 0}
        )
    return comparison.withColumn(
        "drift", try_divide(col("new_mean") - col("old_mean"), "old_std")
    )


def autocorrelations(
    panel: DataFrame, lags: Sequence[int], keys: Sequence[str] = MATERIAL_KEYS
) -> DataFrame:
    """Compute the autocorrelation per series and ``lag_days``, without shuffling the lagged pairs."""
    window = series_window(keys)
    lagged = (
        struct(
            lit(lag).alias("lag_days"),
            F.lag("sales", lag).over(window).alias("earlier"),
        )
        for lag in lags
    )
    pairs = panel.withColumn("lagged", array(*lagged)).select(
        *keys, "sales", inline("lagged")
    )
    return pairs.groupBy(*keys, "lag_days").agg(
        count("earlier").cast("int").alias("n_pairs"),
        correlation(col("sales"), col("earlier")).alias("correlation"),
    )


def feature_quantiles(
    df: DataFrame, features: Sequence[str], percentile_ranks: Sequence[int]
) -> DataFrame:
    """Return an ``estimate`` per feature and percentile rank, from mergeable sketches built in one pass."""
    approx_quantiles = percentile_approx(
        "value", [rank / 100 for rank in percentile_ranks], QUANTILE_ACCURACY
    )
    summaries = aggregate_per_feature(
        df, features, [count("*").alias("n_rows"), approx_quantiles.alias("estimates")]
    )
    estimates = summaries.select("*", posexplode("estimates").alias("at", "estimate"))
    percentile_rank = lit(list(percentile_ranks))[col("at")].alias("percentile_rank")
    return estimates.select("feature", percentile_rank, "n_rows", "estimate")


def estimate_active_series(cleaned_lines: DataFrame, window_days: int) -> DataFrame:
    """For each day with lines, return the line count and approximate distinct series count over a trailing window.

    Lines are aggregated to one sketch per day, so only the sketches are replicated across windows. Theta
    sketches depend only on the set of values, so duplicates and row order do not affect the estimates.
    """
    day = col("calendar_date")
    series_hash = when(
        col("shop_name").isNotNull(), xxhash64("material_id", "shop_name")
    )
    daily_sketches = cleaned_lines.groupBy(day).agg(
        count("*").alias("n_lines"),
        theta_sketch_agg("material_id", SKETCH_BITS).alias("materials"),
        theta_sketch_agg(series_hash, SKETCH_BITS).alias("series"),
    )
    # Adjacent days share most of their windows, so co-locating them lets their sketches merge before the next shuffle.
    repartitioned = daily_sketches.repartition(floor(unix_date(day) / window_days))
    periods = repartitioned.withColumn(
        "period_end", explode(sequence(day, shift_date(day, window_days - 1)))
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(
            f"approx_{name}"
        )
        for name in ("materials", "series")
    )
    merged = periods.groupBy("period_end").agg(
        F.max(day).alias("calendar_date"), F.sum("n_lines").alias("n_lines"), *estimates
    )
    return merged.where(day == col("period_end")).drop("period_end")
