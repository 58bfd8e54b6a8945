"""Per-feature statistics and z-score scaling with the population standard deviation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.param.shared import HasOutputCols
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, posexplode, when

from shelfcast.functions.metrics import deviation
from shelfcast.functions.names import column_named
from shelfcast.functions.numbers import finite_or_null, snap_to_zero
from shelfcast.operators.fitted import TableEstimator, TableModel


def aggregate_per_feature(
    df: DataFrame,
    features: Sequence[str],
    agg_exprs: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute aggregates of the ``value`` column for each feature in a single pass.

    The unpivot and partial aggregation run in the same codegen stage, so each task emits only one row per
    ``feature`` and group.
    """
    array_df = df.withColumn(
        "_values", array(*(column_named(name).cast("double") for name in features))
    )
    unpivoted_df = array_df.drop("position", "value").select(
        "*", posexplode("_values").alias("position", "value")
    )
    stats_df = unpivoted_df.groupBy(*by, "position").agg(*agg_exprs)
    feature_stats_df = stats_df.withColumn(
        "position", lit(list(features))[col("position")]
    )
    return feature_stats_df.withColumnRenamed("position", "feature")


def feature_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``mean`` and population standard ``deviation`` of each ``feature``'s finite values."""
    value = finite_or_null(col("value"))
    moments = [
        count(value).alias("n_rows"),
        avg(value).alias("mean"),
        deviation(value).alias("deviation"),
    ]
    return aggregate_per_feature(df, features, moments)


def standard_scale(
    df: DataFrame,
    moments_df: DataFrame,
    features: Sequence[str],
    output_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Standardize ``features`` using ``moments_df``, writing z-scores to ``output_cols`` (in place by default).

    A feature becomes 0 if ``moments_df`` records zero variance, and null if it records no values. Nulls are preserved.
    """
    stats = {
        name: (mean, std)
        for name, mean, std in moments_df.select(
            "feature", "mean", "deviation"
        ).collect()
    }

    def z_score(name: str) -> Column:
        mean, std = stats.get(name, (None, None))
        centered = column_named(name).cast("double") - lit(mean).cast("double")
        return snap_to_zero(centered / std) if std else when(centered.isNotNull(), 0.0)

    return df.withColumns(
        dict(zip(output_cols or features, map(z_score, features), strict=True))
    )


class ZScalerModel(TableModel, HasOutputCols):
    """Writes z-scores to ``outputCols``, or in place if unset. ``table`` holds the means and standard deviations."""

    def _apply(self, df: DataFrame) -> DataFrame:
        output_cols = self.getOutputCols() if self.isSet(self.outputCols) else None
        return standard_scale(df, self.table, self.getInputCols(), output_cols)


class ZScaler(TableEstimator, HasOutputCols):
    """Fits the mean and population standard deviation of scalar columns.

    MLlib's ``StandardScaler`` requires a vector column and uses the sample standard deviation.
    """

    model_class = ZScalerModel

    def _learn(self, df: DataFrame) -> DataFrame:
        return feature_moments(df, self.getInputCols())
