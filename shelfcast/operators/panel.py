"""Aggregate cleaned sales lines into daily time series.

Lines are partially aggregated per day in each scan task before the shuffle, so high-volume materials do not cause
skew. After that a series has at most one row per calendar day, which bounds every per-series window and array.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lead,
    lit,
    reverse,
    sequence,
    sort_array,
    struct,
    when,
)

from shelfcast.config import MATERIAL_KEYS
from shelfcast.functions.dates import as_date, shift_date


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy("calendar_date")


def daily_totals(
    cleaned_df: DataFrame, keys: Sequence[str] = MATERIAL_KEYS, *extra_aggs: Column
) -> DataFrame:
    """Aggregate cleaned lines per series and day into ``sales`` and ``n_lines``, plus any ``extra_aggs``."""
    return cleaned_df.groupBy(*keys, "calendar_date").agg(
        F.sum("quantity").alias("sales"), count("*").alias("n_lines"), *extra_aggs
    )


def sum_daily_totals(
    dfs: Sequence[DataFrame], keys: Sequence[str] = MATERIAL_KEYS
) -> DataFrame:
    """Union and re-aggregate daily totals, summing every column of the first DataFrame except the keys and date."""
    grain = [*keys, "calendar_date"]
    measures = [name for name in dfs[0].columns if name not in grain]
    union_df = reduce(DataFrame.union, (df.select(*grain, *measures) for df in dfs))
    return union_df.groupBy(*grain).agg(*(F.sum(name).alias(name) for name in measures))


def date_bounds(
    df: DataFrame, column: str = "calendar_date"
) -> tuple[date | None, date | None]:
    """Return the minimum and maximum date; both are ``None`` if the DataFrame is empty."""
    return tuple(df.agg(F.min(column), F.max(column)).first())


def latest_date(df: DataFrame) -> date | None:
    """Return the latest ``calendar_date`` of a table, or ``None`` if it is empty."""
    return df.agg(F.max("calendar_date")).first()[0]


def resample_daily(
    totals_df: DataFrame,
    keys: Sequence[str] = MATERIAL_KEYS,
    since: Column | None = None,
    extend_to: Column | None = None,
    measures: Sequence[str] = ("sales",),
) -> DataFrame:
    """Resample each series to one row per day between its first and last date, filling missing days with 0.

    Each row is exploded up to the day before the next one. This avoids a calendar join and keeps the result
    partitioned by series for downstream window functions. ``is_filled`` flags the generated rows.

    Args:
        since: Earliest date to generate. Older totals still determine where a series starts, so do not pre-filter
            the input instead: that would drop the leading zeros of the period.
        extend_to: Zero-pad each series up to this date. Series that ended before ``since`` are not extended.
    """
    day = col("calendar_date")
    start = col("start")
    until = col("until")
    ranges_df = totals_df.withColumns(
        {
            "start": day if since is None else greatest(day, since),
            "until": shift_date(lead(day).over(series_window(keys)), -1),
        }
    )
    last_day = (
        day if extend_to is None else when(day >= start, greatest(day, extend_to))
    )
    ranges_df = ranges_df.withColumn("until", coalesce(until, last_day)).where(
        until >= start
    )
    is_filled = col("each_day") != day
    return ranges_df.withColumn("each_day", explode(sequence(start, until))).select(
        *keys,
        col("each_day").alias("calendar_date"),
        *(when(is_filled, 0).otherwise(col(name)).alias(name) for name in measures),
        is_filled.alias("is_filled"),
    )


def trim_lookback(
    totals_df: DataFrame,
    last_date: date | None,
    lookback_days: int,
    keys: Sequence[str] = MATERIAL_KEYS,
    extend_to: Column | None = None,
    measures: Sequence[str] = ("sales",),
) -> DataFrame:
    """Return the panel of gap-filled series starting ``lookback_days`` before ``last_date``, both ends inclusive.

    Older totals only indicate that a series had already started, so they are reduced to one row per series before
    the shuffle, regardless of history length.
    """
    day = col("calendar_date")
    since = shift_date(last_date, -lookback_days)
    older_df = (
        totals_df.where(day < since)
        .groupBy(*keys)
        .agg(F.max(day).alias("calendar_date"))
    )
    trimmed_df = totals_df.where(day >= since).unionByName(
        older_df, allowMissingColumns=True
    )
    return resample_daily(trimmed_df, keys, since, extend_to, measures).drop(
        "is_filled"
    )


def filter_series(
    df: DataFrame, ids: Sequence[int | str] | None, key: str = "material_id"
) -> DataFrame:
    """Filter to the given materials, or return all rows if ``ids`` is ``None``."""
    return df if ids is None else df.where(col(key).isin(list(ids)))


def filter_date_range(
    df: DataFrame, start: Column | date | None, end: Column | date | None = None
) -> DataFrame:
    """Filter to dates from ``start`` to ``end`` inclusive, or to ``start`` alone if ``end`` is omitted."""
    return df.where(
        col("calendar_date").between(
            as_date(start), as_date(start if end is None else end)
        )
    )


def sort_chronological(df: DataFrame, keys: Sequence[str] = MATERIAL_KEYS) -> DataFrame:
    """Sort by date, with the keys as tiebreakers so that a single date can span multiple partitions."""
    return df.orderBy("calendar_date", *keys)


def union_series(sources: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Union several sources, each given as a DataFrame and the name of its material column.

    The result is keyed by ``source`` and ``material``, the material id or code cast to string.
    """
    source_dfs = (
        df.select(
            lit(source).alias("source"),
            col(key).cast("string").alias("material"),
            *df.drop(key).columns,
        )
        for source, (df, key) in sources.items()
    )
    return reduce(DataFrame.unionByName, source_dfs)


def series_bounds(
    totals_df: DataFrame, keys: Sequence[str] = MATERIAL_KEYS, *extra_aggs: Column
) -> DataFrame:
    """Return the ``first_date`` and ``last_date`` of each series, plus any ``extra_aggs``."""
    return totals_df.groupBy(*keys).agg(
        F.min("calendar_date").alias("first_date"),
        F.max("calendar_date").alias("last_date"),
        *extra_aggs,
    )


def collect_series_arrays(
    daily_df: DataFrame, keys: Sequence[str] = MATERIAL_KEYS
) -> DataFrame:
    """Aggregate gap-filled daily rows into one row per series, with a ``daily_sales`` array sorted oldest first."""
    sorted_days = sort_array(collect_list(struct("calendar_date", "sales")))
    return series_bounds(daily_df, keys, sorted_days["sales"].alias("daily_sales"))


def recent_sales(
    totals_df: DataFrame, days: int, keys: Sequence[str] = MATERIAL_KEYS
) -> DataFrame:
    """Return one row per series, dated the day after it ends, with up to ``days`` days of prior sales in ``recent``.

    ``recent`` is gap-filled and sorted newest first, as ``build_recent_features`` expects.
    """
    unbounded_window = series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    since = shift_date(F.max("calendar_date").over(unbounded_window), 1 - days)
    return collect_series_arrays(resample_daily(totals_df, keys, since), keys).select(
        *keys,
        shift_date(col("last_date"), 1).alias("calendar_date"),
        reverse("daily_sales").alias("recent"),
    )
