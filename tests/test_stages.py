"""Tests for the library's ``pyspark.ml`` stages: pipeline composition, persistence, and preprocessing for a learner."""

import math
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from shelfcast.config import DEFAULT_CONFIG
from shelfcast.errors import MissingColumnsError, MissingModelError, NoTrainingRowsError
from shelfcast.models.chains import load_pipeline, save_pipeline
from shelfcast.operators.imputing import MixedImputer
from shelfcast.plans import encoding, text_codes, text_codes_sql
from shelfcast.session import create_summary_df, temporary_settings
from shelfcast.storage.outputs import Outputs
from tests.datasets import daily, day, make_feed_line, frame, line, write_tables
from tests.support import (
    Stopped,
    compute_relative_rmsle,
    collect_sorted_rows,
    run_sql,
    stop_before_commit,
)

SALES_SCHEMA = "shop string, units double"


def test_imputer_accepts_per_call_params_and_reports_missing_columns(spark):
    df = create_summary_df(spark, [("a", 2.0), (None, math.inf)], SALES_SCHEMA)
    imputer = MixedImputer(inputCols=df.columns)
    model = imputer.fit(df, {imputer.fillInfinite: True})

    assert collect_sorted_rows(model.transform(df)) == [("a", 2, 0), ("a", 2, 2)]
    assert collect_sorted_rows(model.transform(df, {model.inputCols: ["shop"]})) == [
        ("a", 2, 0),
        ("a", math.inf, 1),
    ]
    for method in (imputer.fit, model.transform):
        with pytest.raises(MissingColumnsError, match="units"):
            method(df.drop("units"))


@pytest.mark.parametrize(
    ("kind", "value"),
    [("timestamp_ntz", datetime(2024, 3, 1, 9, 30)), ("binary", b"\xb2\xe8")],
)
def test_timestamp_ntz_and_binary_values_are_imputed_exactly(spark, kind, value):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        df = create_summary_df(spark, [(value,), (None,)], f"seen {kind}")
        assert collect_sorted_rows(
            MixedImputer(inputCols=["seen"]).fit(df).transform(df)
        ) == [(value, 0), (value, 1)]


@pytest.mark.parametrize(
    ("quantities", "expected"),
    [
        ([0.1, 0.1, 0.1, None], [(0.1, 0, 1), (9, 0, 0)]),
        ([None, math.inf], [(9, None, 0), (None, None, 0)]),
    ],
    ids=["constant", "nothing to learn"],
)
def test_preprocessing_handles_zero_or_undefined_variance(spark, quantities, expected):
    pipeline_model = encoding.line_preprocessing(["category"]).fit(
        frame(spark, [line(0, 1, qty) for qty in quantities])
    )
    prepared_df = pipeline_model.transform(
        frame(spark, [line(0, 1, 9.0, category="Tea"), line(0, 1, -math.inf)])
    )
    assert (
        collect_sorted_rows(prepared_df, "quantity", "quantity_z", "n_imputed")
        == expected
    )
    assert {row.indicators.size for row in prepared_df.collect()} == {0}


def test_saved_pipeline_preprocesses_feed_without_extract(spark, tmp_path):
    history = [
        line(0, 1, 1.0, category="Tea"),
        line(0, 1, 3.0, category="Rice", shop_name="North"),
    ]
    feed = [
        make_feed_line(1, 1, 1, 1, 4.0, category="Tea", shop_name="South"),
        *[make_feed_line(2, 1, 1, 1, None)] * 2,
    ]
    data_dir = write_tables(tmp_path / "data", shop_sales=history, sales_feed=feed)
    expected = [
        (1, None, "Tea", "South", None, 4, 2, 0, 3, [1]),
        (2, None, "Rice", "North", None, 2, 0, 3, 3, [0, 2]),
    ]
    assert (
        collect_sorted_rows(
            encoding.apply_saved_preprocessing(spark, data_dir, tmp_path)
        )
        == expected
    )

    (tmp_path / "data" / "shop_sales.parquet").unlink()
    pipeline_path = tmp_path / "preprocessing"
    with stop_before_commit("preprocessing"), pytest.raises(Stopped):
        save_pipeline(
            spark,
            PipelineModel([MixedImputer(inputCols=["quantity"]).fit(frame(spark, []))]),
            pipeline_path,
        )
    assert (
        collect_sorted_rows(
            encoding.apply_saved_preprocessing(
                spark, data_dir, saved_chain=pipeline_path
            )
        )
        == expected
    )
    with pytest.raises(MissingModelError):
        load_pipeline(spark, tmp_path / "nowhere")


def test_imputation_job_saves_pipeline_that_imputes_streaming_data(spark, tmp_path):
    history = [
        line(0, 1, 1.0, category="Tea"),
        line(0, None, 4.0, category="Rice"),
        line(0, 1, None),
    ]
    data_dir = write_tables(tmp_path / "data", shop_sales=history)
    imputed_df = encoding.impute_missing_values(spark, data_dir, tmp_path)
    assert collect_sorted_rows(
        imputed_df, "material_id", "category", "quantity", "n_imputed"
    ) == [
        (1, "Rice", 2.5, 2),
        (1, "Tea", 1, 0),
        (None, "Rice", 4, 0),
    ]

    incoming_df = frame(spark, [line(1, 2, math.nan)])
    incoming_df.write.parquet(str(tmp_path / "landing"))
    stream_df = load_pipeline(spark, tmp_path / "imputer").transform(
        spark.readStream.schema(incoming_df.schema).parquet(str(tmp_path / "landing"))
    )
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.start(str(tmp_path / "filled")).awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "filled")), "category", "quantity"
    ) == [("Rice", 2.5)]


def test_one_hot_forecast_on_sample_data(spark, sample_dir, tmp_path):
    result_pdf = text_codes.one_hot_forecast(spark, sample_dir, tmp_path).toPandas()
    sql_pdf = (
        run_sql(text_codes_sql.TEXT_CODE_FRAMES, sample_dir)
        .to_pandas()
        .set_index("material_code")
    )
    features = sql_pdf[DEFAULT_CONFIG.feature_columns[:-1]]
    codes = sorted(set(sql_pdf.index[sql_pdf.frame == "train"]))
    scaled = ((features - features.mean()) / features.std(ddof=0)).fillna(0)[
        sql_pdf.frame == "score"
    ]

    assert sorted(result_pdf.material_code) == sorted([*scaled.index] * 3) and set(
        result_pdf.n_indicators
    ) == {len(codes) + 2}
    assert np.allclose(
        np.stack(result_pdf.scaled), scaled.loc[result_pdf.material_code]
    )
    assert [list(indices) for indices in result_pdf.hot_indices] == [
        [codes.index(code), len(codes)] if code in codes else [len(codes)]
        for code in result_pdf.material_code
    ]
    assert compute_relative_rmsle(result_pdf) < 0.8
    assert Outputs(spark, tmp_path).read("outlet/one_hot/report").dropna().count() == 3


def test_one_hot_forecast_handles_codes_unseen_in_training(spark, tmp_path, empty_dir):
    series_specs = {
        "low": (-140, 0, 1.0),
        "high": (-140, -1, 50.0),
        "new": (-121, 0, 7.0),
    }
    lines = [
        record
        for code, spec in series_specs.items()
        for record in daily(None, *spec, material_code=code)
    ]
    result = text_codes.one_hot_forecast(
        spark, write_tables(tmp_path, outlet_sales=lines)
    )
    high, low, new = collect_sorted_rows(
        result.where("horizon = 2"),
        "material_code",
        "hot_indices",
        "sales",
        "pre_sales",
    )

    assert high == ("high", [0, 2], None, pytest.approx(50, rel=0.01))
    assert low == ("low", [1, 2], 1, pytest.approx(1, rel=0.01))
    assert new[:3] == ("new", [2], 7) and 1 < new[3] < 50
    with pytest.raises(NoTrainingRowsError):
        text_codes.one_hot_forecast(spark, empty_dir)
