"""Point-in-time features for late-arriving data: shops post some lines days after the sale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, sequence, when

from shelfcast.functions.date_formats import DATE_FORMATS
from shelfcast.functions.dates import as_date, shift_date
from shelfcast.operators.cleaning import clean_lines, deduplicate_lines
from shelfcast.operators.features import DAYS_PER_WEEK
from shelfcast.operators.panel import daily_totals, date_bounds, filter_date_range
from shelfcast.storage.staging import stage


def posted_date() -> Column:
    """Return the date on which a feed line was posted."""
    return col("posted_at").cast("date")


def point_in_time_lag_features(
    extract: DataFrame, feed: DataFrame, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return point-in-time and final sales for the previous day and week, per material and ``run_date``.

    A run takes place on the morning after each posting date. It sees the full extract and the feed lines
    posted before its ``run_date``.
    """
    run_date = col("run_date")
    sale_date = col("calendar_date")
    run_dates = feed.select(shift_date(posted_date(), 1).alias("run_date")).distinct()
    previous_week = explode(
        sequence(shift_date(run_date, -DAYS_PER_WEEK), shift_date(run_date, -1))
    )
    run_weeks = stage(run_dates.withColumn("calendar_date", previous_week))
    date_range = date_bounds(run_weeks)

    def aggregate_postings(lines: DataFrame, posted_on: Column) -> DataFrame:
        in_range = filter_date_range(
            clean_lines(lines, formats=formats), *date_range
        ).withColumn("posted_date", posted_on)
        return daily_totals(in_range, ["material_id", "posted_date"])

    totals = aggregate_postings(extract, as_date(None)).union(
        aggregate_postings(deduplicate_lines(feed), posted_date())
    )

    def sum_sales_if(condition: Column) -> Column:
        return F.sum(when(condition, col("sales")).otherwise(0.0))

    is_known = col("posted_date").isNull() | (col("posted_date") < run_date)
    is_previous_day = sale_date == shift_date(run_date, -1)
    # Safe to broadcast: run_weeks has seven rows per posting date, regardless of the number of lines.
    grouped = totals.join(broadcast(run_weeks), "calendar_date").groupBy(
        "run_date", "material_id"
    )
    return grouped.agg(
        sum_sales_if(is_previous_day & is_known).alias("known_lag_1"),
        sum_sales_if(is_previous_day).alias("final_lag_1"),
        sum_sales_if(is_known).alias("known_week"),
        F.sum("sales").alias("final_week"),
        F.sum(when(is_known, 0).otherwise(col("n_lines"))).alias("n_unknown_lines"),
    )
