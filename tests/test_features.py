"""Tests for features, targets and train/validation splits."""

import math
import random
import statistics
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.recent import build_recent_features
from shelfcast.operators.features import split_features_by_type
from shelfcast.operators.history import SalesHistory
from shelfcast.operators.panel import filter_date_range, recent_sales
from shelfcast.operators.splits import random_validation_split, training_examples
from shelfcast.plans import features
from shelfcast.plans.common import load_shop_history
from shelfcast.storage.outputs import Outputs
from tests.datasets import daily, day, frame, line, ramp
from tests.support import assert_same_table, get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def ramp_history(spark):
    return SalesHistory.from_lines(frame(spark, ramp()))


def test_lag_and_rolling_features_for_linear_series(ramp_history):
    rows = ramp_history.features().collect()

    assert sorted(row.sales for row in rows) == list(range(119, 181))
    for row in rows:
        assert [row[f"lag_{lag}"] for lag in range(1, 8)] == [
            row.sales - lag for lag in range(1, 8)
        ]
        for width in (14, 30, 60):
            assert row[f"rolling_mean_{width}"] == pytest.approx(
                row.sales - (3 * width - 1) / 2
            )
            assert row[f"rolling_std_{width}"] == pytest.approx(
                math.sqrt(width * (width + 1) / 12)
            )


def test_rolling_std_is_zero_for_constant_sales_after_large_outlier(spark):
    history = SalesHistory.from_lines(
        frame(spark, [line(-180, 1, 1e12), *daily(1, -179, 0, quantity=0.1)])
    )
    recent_df = filter_date_range(history.features(), day(-60), day(0))
    assert set(
        collect_sorted_rows(
            recent_df, "rolling_std_14", "rolling_std_30", "rolling_std_60"
        )
    ) == {(0, 0, 0)}


@pytest.mark.parametrize("level", [0, 1e9])
def test_rolling_windows_of_any_width_match_direct_computation(spark, level):
    widths = (2, 13, 14, 25, 60)
    rng = random.Random(1)
    sales = [level + rng.randint(0, 40) / 4 for _ in range(125)]
    lines = [line(index - 124, 1, quantity) for index, quantity in enumerate(sales)]
    latest_df = filter_date_range(
        SalesHistory.from_lines(
            frame(spark, lines), ForecastConfig(widths=widths)
        ).features(),
        day(0),
    )

    row = latest_df.first()
    for width in widths:
        window = sales[-2 * width : -width]
        assert row[f"rolling_mean_{width}"] == pytest.approx(
            statistics.mean(window), rel=1e-12
        )
        assert row[f"rolling_std_{width}"] == pytest.approx(
            statistics.stdev(window), rel=1e-12
        )


def test_lags_and_window_widths_are_configurable(ramp_history):
    history = replace(
        ramp_history, config=ForecastConfig(lookback_days=9, lags=(2, 9), widths=(3,))
    )
    assert collect_sorted_rows(
        history.features(), "sales", *history.config.history_features
    ) == [(180, 178, 171, 176, 1)]


@pytest.mark.parametrize(
    ("origin", "sizes", "largest"), [(-2, [59, 58, 57], 177), (-5, [56, 55, 54], 174)]
)
def test_training_targets_precede_forecast_origin(ramp_history, origin, sizes, largest):
    by_horizon = training_examples(ramp_history.examples(), day(origin)).groupBy(
        "horizon"
    )
    assert collect_sorted_rows(by_horizon.agg(count("*"), F.max("target"))) == [
        (h, n, largest) for h, n in enumerate(sizes)
    ]


def test_sales_on_or_after_origin_do_not_leak_into_training_rows_or_scoring_features(
    spark, ramp_history
):
    modified_history = SalesHistory.from_lines(
        frame(spark, ramp() + daily(1, -2, 0, quantity=1000.0))
    )
    assert_same_table(modified_history.labelled_rows(), ramp_history.labelled_rows())
    assert_same_table(
        *(
            filter_date_range(history.features(), day(-2)).drop("sales")
            for history in (modified_history, ramp_history)
        )
    )


def test_features_from_recent_sales_match_panel_features(spark, awkward_dir):
    history = load_shop_history(spark, awkward_dir, DEFAULT_CONFIG)
    expected_df = filter_date_range(history.features(), day(-20)).select(
        "material_id", *DEFAULT_CONFIG.history_features
    )

    recent_df = recent_sales(
        filter_date_range(history.panel(), day(-180), day(-21)),
        DEFAULT_CONFIG.warm_up_days,
    )
    actual_df = recent_df.withColumns(
        build_recent_features(col("recent"), DEFAULT_CONFIG)
    ).select(*expected_df.columns)
    assert_same_table(actual_df.dropna(), expected_df)


def test_features_and_targets_add_no_shuffle_to_the_panel(ramp_history):
    plan = get_physical_plan(ramp_history.features_with_targets())
    after_gap_filling, before_gap_filling = plan.split("Generate explode")
    assert "Join" not in plan and "Exchange" not in after_gap_filling
    # One shuffle aggregates totals before the lookback window to one row per series; the other groups the rest.
    assert before_gap_filling.count("Exchange") == 2


def test_excluding_features_preserves_remaining_order(
    spark, ramp_history, seasonal_dir, tmp_path
):
    config = ForecastConfig(excluded_features=("lag_2", "year"))
    expected = [
        name for name in DEFAULT_CONFIG.model_features if name not in ("lag_2", "year")
    ]
    vectors_df = features.feature_vectors(spark, seasonal_dir, tmp_path, config)

    assert split_features_by_type(ramp_history.features(), config) == (
        expected[:-1],
        ["weekend"],
    )
    assert {len(row.features) for row in vectors_df.collect()} == {17}
    assert [
        name
        for _, name, _ in collect_sorted_rows(
            Outputs(spark, tmp_path).read("feature_names")
        )
    ] == expected


def test_random_split_is_uniform_and_depends_only_on_seed(spark, sample_dir):
    split_df = features.random_validation_split(spark, sample_dir)
    split_pdf = split_df.toPandas().assign(
        held_out=lambda pdf: pdf.split_name == "valid"
    )

    for group_keys in (["horizon"], ["horizon", "calendar_date"], ["material_id"]):
        groups = split_pdf.groupby(group_keys).held_out
        assert (
            (groups.sum() - 0.05 * groups.size()).abs() <= 2 + groups.size() ** 0.5
        ).all()
    assert_same_table(
        random_validation_split(split_df.repartition(5), 0.05, seed=1), split_df
    )
    assert (
        not random_validation_split(split_df, 0.05, seed=2)
        .exceptAll(split_df)
        .isEmpty()
    )
