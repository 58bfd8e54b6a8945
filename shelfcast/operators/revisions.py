"""Validate and deduplicate planner forecasts, whose revisions can arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shelfcast.functions.dates import shift_date
from shelfcast.functions.numbers import finite_or_null

FORECAST_KEY = ("material_id", "origin_date", "horizon")
REVISION_SCHEMA = (
    "material_id bigint, origin_date date, horizon int, calendar_date date, "
    "issued_at timestamp_ntz, forecast_id bigint, pre_sales double"
)


def valid_entries(entries_df: DataFrame, n_horizons: int) -> DataFrame:
    """Return valid entries with their target date and their quantity floored at 0. Supports streaming DataFrames."""
    return entries_df.where(_rejection_reason(n_horizons).isNull()).select(
        *FORECAST_KEY,
        shift_date(col("origin_date"), col("horizon")).alias("calendar_date"),
        "issued_at",
        "forecast_id",
        when(col("quantity") > 0, col("quantity")).otherwise(0.0).alias("pre_sales"),
    )


def invalid_entries(entries_df: DataFrame, n_horizons: int) -> DataFrame:
    """Return the entries to quarantine, unchanged except for an added rejection ``reason``."""
    return entries_df.withColumn("reason", _rejection_reason(n_horizons)).where(
        col("reason").isNotNull()
    )


def revision() -> Column:
    """Return a valid entry as a struct whose maximum is the latest revision, by ``issued_at`` then ``forecast_id``."""
    return struct("issued_at", "forecast_id", "pre_sales")


def latest_revisions(valid_df: DataFrame) -> DataFrame:
    """Return the latest revision per material, origin and horizon, using partial aggregation before the shuffle."""
    latest_df = valid_df.groupBy(*FORECAST_KEY, "calendar_date").agg(
        F.max(revision()).alias("revision")
    )
    return latest_df.select(*FORECAST_KEY, "calendar_date", "revision.*")


def _rejection_reason(n_horizons: int) -> Column:
    horizon = col("horizon")
    return (
        when(col("material_id").isNull(), "no_material")
        .when(col("origin_date").isNull(), "no_origin")
        .when(horizon.isNull() | ~horizon.between(0, n_horizons - 1), "bad_horizon")
        .when(finite_or_null(col("quantity")).isNull(), "bad_quantity")
    )
