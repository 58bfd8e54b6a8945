"""Jobs that update stored tables incrementally instead of rebuilding them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, when

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.date_formats import DATE_FORMATS
from shelfcast.operators.revisions import FORECAST_KEY
from shelfcast.sources.tables import read_table
from shelfcast.state.exports import ExportTotalsStore
from shelfcast.state.features import FeatureStore
from shelfcast.state.forecasts import LatestForecastStore
from shelfcast.state.totals import DAY_KEY, DailyTotalsStore
from shelfcast.storage.outputs import Outputs


def upsert_current_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    batches: int = 2,
) -> DataFrame:
    """Upsert planner entries in arrival order, and return the current stored forecasts."""
    store = LatestForecastStore(
        spark, Outputs(spark, out_dir).path("planners"), config.forecast_days
    )
    for batch in _split_into_batches(
        read_table(spark, data_dir, "planner_forecasts"), "forecast_id", batches
    ):
        store.apply(batch)
    return store.table.read().select(
        *FORECAST_KEY, "calendar_date", "pre_sales", "forecast_id"
    )


def merge_late_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 2,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Merge the feed into the extract's stored daily totals, and return each total with its merge status."""
    store = DailyTotalsStore(
        spark, Outputs(spark, out_dir).path("stored"), date_formats
    )
    store.start_from(read_table(spark, data_dir, "shop_sales"))
    for batch in _split_into_batches(
        read_table(spark, data_dir, "sales_feed"), "line_id", batches
    ):
        store.merge(batch)

    status = (
        when(col("extract_lines") == 0, "inserted")
        .when(col("n_lines") > col("extract_lines"), "updated")
        .otherwise("unchanged")
    )
    previous_sales = col("extract_sales").alias("previous_sales")
    return store.table.read().select(
        *DAY_KEY, "sales", "n_lines", previous_sales, status.alias("status")
    )


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Refresh the stored panel and features from the feed; only the first run reads the extract.

    Returns the stored features, with ``is_new`` marking the rows inserted by the latest refresh.
    """
    store = FeatureStore(spark, Outputs(spark, out_dir).path("stored"), config)
    if not store.is_started():
        store.start_from(read_table(spark, data_dir, "shop_sales"))
    store.refresh(read_table(spark, data_dir, "sales_feed"))
    return store.with_novelty()


def replay_quarantined_lines(
    spark: SparkSession,
    out_dir: str,
    date_formats: Sequence[str],
    totals_of: Literal["exports", "streamed_exports", "extract"] = "exports",
) -> DataFrame:
    """Reprocess lines quarantined for unparseable dates after new point-of-sale formats are added to ``date_formats``.

    Updates the totals stored in ``out_dir`` by the nightly runs, ``stream_sales_files`` or ``merge_late_lines`` from
    the corresponding quarantine. Lines whose dates still cannot be parsed stay quarantined. The replay is idempotent.

    Returns the stored totals with the ``n_recovered`` line count and ``previous_sales``, which is null for a new day.
    """
    outputs = Outputs(spark, out_dir)
    store_class, path = {
        "exports": (ExportTotalsStore, outputs.root),
        "streamed_exports": (ExportTotalsStore, outputs.path("streams/exports")),
        "extract": (DailyTotalsStore, outputs.path("stored")),
    }[totals_of]
    store = store_class(spark, path, date_formats)
    store.replay_quarantine()
    return store.beside_last_replay()


def _split_into_batches(df: DataFrame, id_column: str, batches: int) -> list[DataFrame]:
    """Split a backlog into consecutive ID ranges of similar size, so an interruption loses at most one batch of work."""
    row_id = col(id_column)
    quantiles = percentile_approx(row_id, [i / batches for i in range(batches)], 100)
    boundaries = (df.agg(quantiles).first()[0] or [])[1:]
    boundary_predicates = [
        lit(True),
        *(row_id > boundary for boundary in boundaries),
        lit(False),
    ]
    return [
        df.where(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(boundary_predicates)
    ]
