"""Tests for tree-based forecast jobs: output rows, joined actuals, and accuracy against a constant baseline."""

import shutil

import numpy as np
import pytest

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.errors import MissingTableError, NoTrainingRowsError
from shelfcast.models.alternatives import SeriesMean
from shelfcast.models.direct import scores_to_forecasts
from shelfcast.models.recursive import forecast_recursively
from shelfcast.operators.history import SalesHistory
from shelfcast.operators.panel import filter_date_range
from shelfcast.plans import features, nightly
from shelfcast.plans.common import create_forecaster, load_shop_history
from shelfcast.plans.common_sql import EXTRACT_AND_FEED, HORIZONS, series_ctes
from shelfcast.sources.exports import read_forecast_csv, write_forecast_csv
from shelfcast.sources.tables import read_table
from shelfcast.state.exports import ExportTotalsStore
from shelfcast.storage.outputs import Outputs
from tests.datasets import (
    WEEKLY_SEASONALITY,
    count,
    daily,
    day,
    make_export_file,
    line,
    ramp,
    make_seasonal_tables,
    write_tables,
)
from tests.support import (
    SMALL_TREES,
    Stopped,
    assert_same_table,
    compute_relative_rmsle,
    no_training,
    list_rewritten_partitions,
    collect_sorted_rows,
    run_sql,
    stop_before_commit,
)


def assert_forecast_rows(
    result,
    data_dir,
    days_back=2,
    source="shop_sales",
    keys="material_id",
    needs_actual=True,
):
    """Assert that each series with features at the origin has one row per horizon, with the matching actual."""
    sql = f"""
        WITH {series_ctes(source, keys)},
        cases AS (
            SELECT horizon, {keys}, calendar_date + horizon AS calendar_date FROM warm, {HORIZONS}
            WHERE calendar_date = (SELECT max(calendar_date) - {days_back} FROM warm)
        )
        SELECT * FROM cases {"" if needs_actual else "LEFT"} JOIN warm USING ({keys}, calendar_date)"""
    expected = run_sql(sql, data_dir)
    assert_same_table(result.select(*expected.column_names), expected)


def mean_accuracy(pdf, forecast_col):
    positive = pdf[pdf[forecast_col] > 0]
    return (
        1 - (positive.sales - positive[forecast_col]).abs() / positive[forecast_col]
    ).mean()


def test_nightly_run_reads_export_directory_and_resumes_after_interruption(
    spark, seasonal_dir, tmp_path
):
    export_dir = tmp_path / "exports"
    calendar_file = tmp_path / "calendar 2018.csv"
    outputs = Outputs(spark, tmp_path / "out")
    export_dir.mkdir()
    for file in make_seasonal_tables()["sales_files"]:
        (export_dir / f"daily {file['file_id']}.csv").write_bytes(
            file["content"] + b"\nsoon,1,,,,,,2\n"
        )
    calendar_file.write_bytes(
        "calendar_date,holiday_name\n20180801,灯河节\n".encode("gb18030")
    )

    def run_nightly():
        return nightly.daily_forecast_run(
            spark,
            "",
            outputs.root,
            DEFAULT_CONFIG,
            SMALL_TREES,
            export_dir,
            calendar_file,
        )

    with stop_before_commit("comparison/"), pytest.raises(Stopped):
        run_nightly()
    with no_training():
        result = run_nightly()

    for run_name, days_back in (("forecast", 2), ("holdout", 5)):
        assert_forecast_rows(
            result.where(result.run == run_name), seasonal_dir, days_back
        )
        assert outputs.read(f"nightly/{run_name}/report").dropna().count() == 3
    result_pdf = result.toPandas()
    assert compute_relative_rmsle(result_pdf, "prediction") < 0.5
    for _, group in result_pdf.groupby(["run", "horizon"]):
        assert np.allclose(group.accuracy, mean_accuracy(group, "prediction"))
    assert (
        collect_sorted_rows(outputs.read("export_totals/quarantine"), "calendar_date")
        == [("soon",)] * 3
    )
    assert collect_sorted_rows(outputs.read("calendar"), "holiday_name") == [
        ("灯河节",)
    ]


def test_nightly_run_loads_new_files_incrementally(spark, tmp_path):
    config = ForecastConfig(forecast_days=1, holdout_days=1)
    files = [make_export_file(1, ramp())]
    for night, new_files in enumerate(
        [[], [make_export_file(2, [line(0, 1, 20.0), line(1, 1, 7.0)])]]
    ):
        data_dir = write_tables(
            tmp_path / f"night{night}", sales_files=files + new_files
        )
        result = nightly.daily_forecast_run(
            spark, data_dir, tmp_path / "out", config, SeriesMean()
        )

    assert collect_sorted_rows(result, "run", "calendar_date", "sales") == [
        ("forecast", day(1), 7),
        ("holdout", day(0), 200),
    ]
    assert list_rewritten_partitions(
        tmp_path / "out/export_totals/daily_totals", 1
    ) == {"part=201808", "part=201809"}
    assert ExportTotalsStore(spark, tmp_path / "out").exports.lines(load=1).count() == 2


def test_warm_run_scores_new_files_without_retraining(spark, seasonal_dir, tmp_path):
    nightly.daily_forecast_run(
        spark, seasonal_dir, tmp_path / "out", learner=SMALL_TREES
    )
    new_lines = {
        record["line_id"]: record for record in make_seasonal_tables()["sales_feed"]
    }.values()
    (tmp_path / "tonight.csv").write_bytes(make_export_file(0, new_lines)["content"])
    with no_training():
        first_df, rerun_df = (
            nightly.warm_nightly_run(
                spark,
                "",
                tmp_path / "out",
                DEFAULT_CONFIG,
                SMALL_TREES,
                tmp_path / "tonight.csv",
            )
            for _ in range(2)
        )

    assert_same_table(rerun_df, first_df)
    assert_forecast_rows(
        first_df, seasonal_dir, source=EXTRACT_AND_FEED, needs_actual=False
    )
    result_pdf = first_df.toPandas()
    assert (
        set(result_pdf.model_origin) == {day(-2)}
        and compute_relative_rmsle(result_pdf) < 0.5
    )
    assert np.allclose(
        result_pdf.week_mean, result_pdf.material_id * np.mean(WEEKLY_SEASONALITY)
    )
    assert (
        Outputs(spark, tmp_path / "out").read("nightly/warm/report").dropna().count()
        == 3
    )


def test_nightly_run_raises_without_training_rows(spark, empty_dir):
    with pytest.raises(NoTrainingRowsError):
        nightly.daily_forecast_run(spark, empty_dir)


def test_csv_readers_see_only_latest_export_after_interrupted_write(spark, tmp_path):
    write_forecast_csv(spark.range(50), tmp_path)
    with stop_before_commit("_SUCCESS"), pytest.raises(Stopped):
        write_forecast_csv(spark.range(60, 70), tmp_path)
    with pytest.raises(MissingTableError):
        read_forecast_csv(spark, tmp_path)
    (tmp_path / "_notes.txt").write_text("keep me")
    write_forecast_csv(spark.range(100, 103), tmp_path)

    assert collect_sorted_rows(spark.read.csv(str(tmp_path), header=True)) == [
        ("100",),
        ("101",),
        ("102",),
    ]
    assert (tmp_path / "_notes.txt").read_text() == "keep me"


def test_recursive_forecast_matches_rebuilding_features_from_forecasts(
    spark, seasonal_dir, tmp_path
):
    config = ForecastConfig(lookback_days=60, lags=(1,), widths=(2, 3))
    origin = day(-7)
    history = load_shop_history(spark, seasonal_dir, config)
    (saved,) = create_forecaster(Outputs(spark, tmp_path), config, SMALL_TREES).train(
        history.examples(1), origin, [0]
    )
    recursive_df = forecast_recursively(saved.model, history.panel(), origin, 8, config)
    forecast_df = recursive_df.select("material_id", "calendar_date", "pre_sales")

    extended_history = SalesHistory(
        filter_date_range(history.panel(), day(-60), day(-8)).union(forecast_df), config
    )
    rescored_df = scores_to_forecasts(
        saved.model.predict(
            filter_date_range(extended_history.examples(1), origin, day(0))
        )
    )
    assert_same_table(forecast_df, rescored_df.select(*forecast_df.columns))
