"""End-to-end nightly jobs, from file ingestion to forecast evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.models.boosting import QUICK
from shelfcast.models.learner import Learner
from shelfcast.operators.history import SalesHistory
from shelfcast.operators.scoring import score_forecasts
from shelfcast.plans.common import evaluate_forecast_and_holdout, create_forecaster
from shelfcast.plans.ingest import store_calendar
from shelfcast.plans.lifecycle import ensure_current_models, score_history
from shelfcast.session import run_concurrently
from shelfcast.sources.calendar import read_calendar_csv
from shelfcast.sources.deliveries import resolve_export_source
from shelfcast.sources.tables import read_table
from shelfcast.state.exports import ExportTotalsStore
from shelfcast.storage.outputs import Outputs


def daily_forecast_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    learner: Learner = QUICK,
    sales_folder: str | None = None,
    calendar_file: str | None = None,
) -> DataFrame:
    """Load the sales exports and the calendar, build features, train per horizon, forecast and backtest.

    Exports are read from ``sales_folder`` (a directory or a single file, of any size) and the calendar from
    ``calendar_file``; each defaults to its archive table in ``data_dir``. The calendar is stored for other jobs and
    does not affect the forecasts. Rejected files, rejected records and lines with unparseable dates are quarantined.
    Formats added to ``config.date_formats`` apply only to new files; use ``replay_quarantined_lines`` for earlier ones.

    Runs that share an ``out_dir`` add only new files to the stored daily totals, and a restart does not retrain
    completed models. The forecast models are promoted to current for use by ``warm_nightly_run``.

    Returns forecasts joined to actuals for the ``forecast`` and ``holdout`` runs, with the accuracy per horizon.
    """
    outputs = Outputs(spark, out_dir)
    if calendar_file:
        calendar = read_calendar_csv(spark, calendar_file)
    else:
        calendar = read_table(spark, data_dir, "calendar_days")

    store = ExportTotalsStore(spark, outputs.root, config.date_formats)
    source = resolve_export_source(spark, data_dir, sales_folder)
    run_concurrently(
        spark, lambda: store.load(source), lambda: store_calendar(outputs, calendar)
    )
    features = SalesHistory(store.table.read(), config).features()
    return evaluate_forecast_and_holdout(
        outputs, "nightly", features, config, learner
    ).drop("n_train")


def warm_nightly_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    learner: Learner = QUICK,
    sales_folder: str | None = None,
) -> DataFrame:
    """Run the routine nightly job: add new sales exports to the stored totals and forecast with the current models.

    Shares totals and models with ``daily_forecast_run`` on the same ``out_dir``, and trains only if no current
    models exist. Writes the forecasts and their accuracy per horizon; reruns are idempotent.
    """
    outputs = Outputs(spark, out_dir)
    store = ExportTotalsStore(spark, outputs.root, config.date_formats)
    forecaster = create_forecaster(outputs, config, learner, "nightly/forecast/models")
    store.load(resolve_export_source(spark, data_dir, sales_folder))
    history = SalesHistory(store.table.read(), config)
    ensure_current_models(forecaster, history)

    forecasts = outputs.write(
        "nightly/warm/forecasts", score_history(forecaster, history)
    )
    outputs.write("nightly/warm/report", score_forecasts(forecasts, ["horizon"]))
    return forecasts
