"""Next-day features and forecasts for each material, updated from the live feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode
from pyspark.sql.streaming import StreamingQuery

from shelfcast.config import DEFAULT_CONFIG, MATERIAL_KEYS, ForecastConfig
from shelfcast.functions.dates import calendar_features, shift_date
from shelfcast.functions.recent import array_mean, build_recent_features
from shelfcast.models.direct import DirectForecaster
from shelfcast.models.store import SavedModel
from shelfcast.operators.features import DAYS_PER_WEEK, drop_incomplete
from shelfcast.operators.panel import sum_daily_totals, recent_sales
from shelfcast.state.features import build_history_features_schema
from shelfcast.state.settings import pin_settings
from shelfcast.state.totals import EXTRACT_BATCH_ID
from shelfcast.storage.keyed import KeyedTable
from shelfcast.streaming.inputs import clean_and_deduplicate_feed
from shelfcast.streaming.runner import with_materialized_batches, start_stream

_FORECAST_SCHEMA = "material_id bigint, horizon int, origin_date date, calendar_date date, week_mean double, pre_sales double"


class NextDayFeatureStore:
    """Stores one row per material: its next day, that day's features, and the recent sales they are computed from.

    A material's next day only moves forward, so sales older than the warm-up window are never needed again. Rows
    therefore have a fixed size, and a batch reads only the stored rows of the materials it updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        config: ForecastConfig = DEFAULT_CONFIG,
    ) -> None:
        pin_settings(spark, state_dir, lags=config.lags, widths=config.widths)
        schema = (
            f"material_id bigint, calendar_date date, {build_history_features_schema(config)}, "
            "recent array<double>, updated_in bigint"
        )
        self.state_dir = state_dir
        self.config = config
        self.table = KeyedTable(
            spark, f"{state_dir}/next_day_features", schema, MATERIAL_KEYS
        )

    def start_from(self, totals_df: DataFrame) -> None:
        """Initialize the table from historical daily totals, unless it is already initialized."""
        self._store(EXTRACT_BATCH_ID, totals_df)

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over the feed."""
        lines_df = clean_and_deduplicate_feed(feed_df, self.config.date_formats)
        return start_stream(
            lines_df,
            "append",
            self.state_dir,
            with_materialized_batches(self.apply),
            interval,
        )

    def apply(self, batch_id: int, cleaned_df: DataFrame) -> None:
        """Merge a batch of cleaned, deduplicated lines into the stored rows of their materials."""
        date_col = col("calendar_date")
        stored_df = self.table.lookup(cleaned_df.select(*MATERIAL_KEYS).distinct())
        exploded_df = stored_df.select(
            *MATERIAL_KEYS, date_col, posexplode("recent").alias("age", "sales")
        )
        history_df = exploded_df.select(
            *MATERIAL_KEYS,
            shift_date(date_col, -1 - col("age")).alias("calendar_date"),
            "sales",
        )
        self._store(
            batch_id,
            sum_daily_totals(
                [history_df, cleaned_df.withColumnRenamed("quantity", "sales")]
            ),
        )

    def updated_since(self, batch_id: int) -> DataFrame:
        """Return the rows of the materials updated in batch ``batch_id`` or later."""
        return self.table.read().where(col("updated_in") >= batch_id)

    def _store(self, batch_id: int, totals_df: DataFrame) -> None:
        columns = build_recent_features(col("recent"), self.config) | {
            "updated_in": lit(batch_id).cast("bigint")
        }
        self.table.upsert(
            batch_id,
            recent_sales(totals_df, self.config.warm_up_days).withColumns(columns),
        )


class NextDayForecastStore:
    """Stores forecasts starting at each material's next day, scored with the forecaster's current models."""

    def __init__(
        self, spark: SparkSession, state_dir: str, forecaster: DirectForecaster
    ) -> None:
        self.state_dir = state_dir
        self.forecaster = forecaster
        self.features = NextDayFeatureStore(spark, state_dir, forecaster.config)
        self.table = KeyedTable(
            spark,
            f"{state_dir}/forecasts",
            _FORECAST_SCHEMA,
            [*MATERIAL_KEYS, "horizon"],
        )

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Load the models, then start or resume the streaming query over the feed. No models are trained."""
        models = self.forecaster.current_models()

        def process_batch(batch_id: int, cleaned_df: DataFrame) -> None:
            self.features.apply(batch_id, cleaned_df)
            self.table.upsert(
                batch_id, self._score(models, self.features.updated_since(batch_id))
            )

        lines_df = clean_and_deduplicate_feed(
            feed_df, self.forecaster.config.date_formats
        )
        return start_stream(
            lines_df,
            "append",
            self.state_dir,
            with_materialized_batches(process_batch),
            interval,
        )

    def _score(
        self, models: Sequence[SavedModel], materials_df: DataFrame
    ) -> DataFrame:
        columns = calendar_features(col("calendar_date")) | {
            "week_mean": array_mean(F.slice("recent", 1, DAYS_PER_WEEK))
        }
        features_df = (
            drop_incomplete(materials_df, self.forecaster.config)
            .withColumns(columns)
            .drop("recent")
        )
        horizons = lit([model.spec.horizon for model in models])
        return self.forecaster.predict(
            models, features_df.withColumn("horizon", explode(horizons))
        )
