"""Loading, forecasting and evaluation steps shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from shelfcast.config import ForecastConfig
from shelfcast.functions.dates import as_date, shift_date
from shelfcast.models.direct import (
    DirectForecaster,
    horizon_report,
    filter_with_actuals,
)
from shelfcast.models.learner import Learner
from shelfcast.models.store import ModelStore, SavedModel
from shelfcast.operators.cleaning import deduplicate_lines
from shelfcast.operators.features import DAYS_PER_WEEK, trailing_mean
from shelfcast.operators.history import SalesHistory, period_start_date
from shelfcast.operators.holidays import calendar_period
from shelfcast.operators.panel import latest_date
from shelfcast.operators.splits import add_horizon_targets, explode_examples
from shelfcast.session import map_concurrently
from shelfcast.sources.calendar import calendar_days
from shelfcast.sources.tables import read_table
from shelfcast.storage.outputs import Outputs
from shelfcast.storage.staging import stage


def load_shop_history(
    spark: SparkSession, data_dir: str, config: ForecastConfig
) -> SalesHistory:
    """Load the sales history from the main chain's extract."""
    return SalesHistory.from_lines(read_table(spark, data_dir, "shop_sales"), config)


def append_feed(history: SalesHistory, data_dir: str) -> SalesHistory:
    """Return the history extended with the deduplicated feed lines posted after the extract."""
    return history.with_lines(
        deduplicate_lines(
            read_table(history.totals.sparkSession, data_dir, "sales_feed")
        )
    )


def load_lookback_calendar(history: SalesHistory, data_dir: str) -> DataFrame:
    """Load the company calendar for the history's lookback period."""
    calendar_df = calendar_days(
        read_table(history.totals.sparkSession, data_dir, "calendar_days")
    )
    start, end = (
        shift_date(history.last_date, days)
        for days in (-history.config.lookback_days, 0)
    )
    return calendar_period(calendar_df, start, end)


def create_forecaster(
    outputs: Outputs,
    config: ForecastConfig,
    learner: Learner,
    store_dir: str = "models",
) -> DirectForecaster:
    """Create a forecaster that stores its models under the output directory."""
    return DirectForecaster(
        ModelStore(outputs.spark, outputs.path(store_dir)), config, learner
    )


def forecast_after_history(
    forecaster: DirectForecaster, history: SalesHistory
) -> DataFrame:
    """Forecast from the day after the last recorded sale, including the ``week_mean`` of the previous seven days.

    The panel is zero-padded up to the origin. The zero on the origin is a placeholder: no feature reads it, and
    examples with a target on or after the origin are excluded from training.
    """
    origin = history.next_day
    week_mean = trailing_mean(DAYS_PER_WEEK, history.config.keys)
    examples_df = history.examples(
        panel=history.panel(extend_to=as_date(origin)).withColumn(
            "week_mean", week_mean
        )
    )
    return forecaster.forecast(
        forecaster.train(examples_df, origin), examples_df, origin
    )


@dataclass(frozen=True)
class Evaluation:
    """Saved results for one forecast origin: forecasts with their actuals, and a per-horizon report."""

    comparison: DataFrame
    report: DataFrame
    models: Sequence[SavedModel] = ()

    @classmethod
    def finished(cls, outputs: Outputs, name: str) -> Evaluation | None:
        """Load a previous ``evaluate`` result saved under ``name``, or return ``None`` if it has no report."""
        return (
            cls(outputs.read(f"{name}/comparison"), outputs.read(f"{name}/report"))
            if outputs.has(f"{name}/report")
            else None
        )

    def with_scores(self, *columns: str) -> DataFrame:
        """Join the given report columns to the comparison. The report has one row per horizon, so it is broadcast."""
        return self.comparison.join(
            broadcast(self.report.select("horizon", *columns)), "horizon"
        )


def evaluate(
    outputs: Outputs,
    name: str,
    forecaster: DirectForecaster,
    examples_df: DataFrame,
    origin: date | None,
    days: int | None = None,
    extra_cols: Sequence[str] = (),
) -> Evaluation:
    """Get the models for ``origin``, forecast ``days`` days, and write ``<name>/comparison`` and ``<name>/report``.

    The comparison contains ``horizon``, the keys, ``calendar_date``, ``pre_sales``, ``sales`` and ``extra_cols``.
    """
    config = forecaster.config
    models = forecaster.train(examples_df, origin, range(days or config.forecast_days))
    forecasts_df = filter_with_actuals(forecaster.forecast(models, examples_df, origin))
    columns = [
        "horizon",
        *config.keys,
        "calendar_date",
        "pre_sales",
        "sales",
        *extra_cols,
    ]
    return write_evaluation(outputs, name, models, forecasts_df.select(*columns))


def write_evaluation(
    outputs: Outputs, name: str, models: Sequence[SavedModel], forecasts_df: DataFrame
) -> Evaluation:
    """Write forecasts to ``<name>/comparison``, and metrics for those with actuals to ``<name>/report``."""
    comparison_df = outputs.write(f"{name}/comparison", forecasts_df)
    report_df = horizon_report(
        models, comparison_df.where(col("pre_sales").isNotNull())
    )
    return Evaluation(comparison_df, outputs.write(f"{name}/report", report_df), models)


def evaluate_forecast_and_holdout(
    outputs: Outputs,
    name: str,
    features_df: DataFrame,
    config: ForecastConfig,
    learner: Learner,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the forecast and holdout periods on the same feature table, with separate models for each.

    The forecast period's models are promoted to current in their store. Returns the union of both comparisons,
    identified by ``run``, with the forecast as ``prediction`` and ``n_train`` and ``accuracy`` per run and horizon.
    """
    targets_df = stage(
        add_horizon_targets(
            features_df, max(config.forecast_days, config.holdout_days), config.keys
        )
    )
    examples_df = explode_examples(targets_df)
    last_date = latest_date(targets_df)
    periods = {
        "forecast": (
            period_start_date(last_date, config.forecast_days),
            config.forecast_days,
        ),
        "holdout": (
            period_start_date(last_date, config.forecast_days + config.holdout_days),
            config.holdout_days,
        ),
    }

    def evaluate_period(period: str) -> DataFrame:
        forecaster = create_forecaster(
            outputs, config, learner, f"{name}/{period}/models"
        )
        evaluation = evaluate(
            outputs,
            f"{name}/{period}",
            forecaster,
            examples_df,
            *periods[period],
            extra_cols,
        )
        if period == "forecast":
            forecaster.promote(evaluation.models)
        return evaluation.with_scores("n_train", "accuracy").select(
            lit(period).alias("run"), "*"
        )

    forecast_df, holdout_df = map_concurrently(outputs.spark, evaluate_period, periods)
    return forecast_df.union(holdout_df).withColumnRenamed("pre_sales", "prediction")
