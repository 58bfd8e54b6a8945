"""Test jobs on small datasets against results computed by hand from the business rules."""

import math
import statistics

import pytest
from pytest import approx

from shelfcast.config import ForecastConfig
from shelfcast.plans import (
    diagnostics,
    encoding,
    features,
    incremental,
    ingest,
    planners,
)
from shelfcast.plans.common import load_shop_history
from shelfcast.session import create_summary_df
from tests.datasets import (
    calendar,
    count,
    day,
    entry,
    make_feed_line,
    line,
    ramp,
    write_tables,
)
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    """Write a dataset where material 1 sells 4, 6, 0, 2 on days -8, -7, -1, 0 (a Friday) and material 2 sells 5 on day -1."""
    north, south = (
        {"shop_name": shop, "business": "Food", "category": "Tea"}
        for shop in ("North", "South")
    )
    calendar_rows = calendar(-7, 0)
    calendar_rows[0] |= {"holiday_name": "Kite Fair", "is_workday": False}
    return write_tables(
        tmp_path_factory.mktemp("small"),
        shop_sales=[
            line(-8, 1, 4.0, **north, material_name="b"),
            line(-7, 1, 6.0, **south, material_name="a"),
            line(-4, 1, -3.0, **north),
            line(-1, 1, None, **north),
            line(0, 1, 2.0, **north | {"category": "Rice"}),
            line(-1, 2, 5.0, **south),
            line(0, 3, 1.0, **south) | {"calendar_date": " 0"},
            line(0, None, 7.0, **south),
        ],
        outlet_sales=[line(2, None, 9.0, material_code="1")],
        sales_feed=[
            make_feed_line(1, 1, 1, 1, 3.0),
            make_feed_line(1, 1, 1, 1, 3.0),
            make_feed_line(2, 20, 1, 1, 10.0),
        ],
        planner_forecasts=[
            entry(1, 1, -2, 0, 0.0),
            entry(2, 1, -2, 1, 9.0, issued_hour=7),
            entry(3, 1, -2, 1, 5.0),
            entry(4, 1, -2, 2, 4.0),
            entry(5, 2, -2, 0, 8.0),
            entry(6, 2, -2, 1, 2.0),
        ],
        calendar_days=calendar_rows,
        shop_stock=[
            *(
                count(-6, 1, "North", 0.0),
                count(-6, 1, "South", -2.0),
                count(-6, 1, "South", -2.0),
            ),
            *(
                count(-5, 1, "North", 0.0),
                count(-5, 1, "North", 3.0),
                count(-5, 1, "South", 0.0),
            ),
            *(
                count(-4, 1, None, 0.0),
                count(-4, 1, "North", math.nan),
                count(0, 1, "North", 0.0),
            ),
        ],
    )


@pytest.fixture(scope="module")
def ramp_dir(tmp_path_factory):
    """Write a dataset where one material sells 180 + d on day d, with day 1 coming from the sales feed."""
    return write_tables(
        tmp_path_factory.mktemp("ramp"),
        shop_sales=ramp(),
        sales_feed=[make_feed_line(1, 1, 1, 1, 181.0)],
    )


def approx_rms(*errors):
    return approx(math.sqrt(statistics.mean(error**2 for error in errors)))


def test_forecasts_join_recorded_and_zero_filled_actuals_within_series_range(
    spark, small_dir
):
    assert collect_sorted_rows(planners.forecasts_beside_actuals(spark, small_dir)) == [
        (1, day(-2), 0, day(-2), 0, 0, 0, None),
        (1, day(-2), 1, day(-1), 5, 0, 5, 0),
        (1, day(-2), 2, day(0), 4, 2, 2, 0.5),
        (2, day(-2), 1, day(-1), 2, 5, 3, -0.5),
    ]


def test_panel_on_builds_only_requested_dates(spark, small_dir):
    keys = [
        (1, day(-8)),
        (1, day(-7)),
        (1, day(-3)),
        (1, day(-3)),
        (1, day(1)),
        (9, day(0)),
    ]
    keys_df = create_summary_df(spark, keys, "material_id bigint, calendar_date date")
    panel_df = load_shop_history(
        spark, small_dir, ForecastConfig(lookback_days=7)
    ).panel_on(keys_df)
    assert collect_sorted_rows(panel_df) == [(1, day(-7), 6), (1, day(-3), 0)]
    assert "Generate" not in get_physical_plan(panel_df)


def test_forecast_scorecard_reports_metrics_per_horizon(spark, small_dir):
    assert collect_sorted_rows(planners.forecast_scorecard(spark, small_dir)) == [
        (day(-2), 0, 2, 1, 1, None, 0),
        (day(-2), 1, 2, 2, 0, -0.25, approx_rms(math.log(6), math.log(2))),
        (day(-2), 2, 1, 1, 0, 0.5, approx_rms(math.log(5 / 3))),
    ]


def test_forecast_value_added_requires_prior_week_actuals(spark, small_dir):
    assert collect_sorted_rows(planners.forecast_value_added(spark, small_dir)) == [
        (
            1,
            2,
            1,
            1,
            approx_rms(math.log(6), math.log(5 / 3)),
            approx_rms(math.log(5), math.log(7 / 3)),
        )
    ]


def test_ranks_worst_materials_by_category(spark, small_dir):
    assert collect_sorted_rows(
        planners.worst_materials_by_category(spark, small_dir)
    ) == [
        (1, "Tea", 1, 3, 7, 7),
        (2, "Tea", 2, 1, 3, -3),
    ]


def test_allocates_forecasts_by_shop_sales_share_before_origin(spark, small_dir):
    allocated_df = planners.allocate_forecasts_to_shops(spark, small_dir).where(
        "horizon = 1"
    )
    assert collect_sorted_rows(allocated_df.drop("origin_date", "horizon")) == [
        (1, "North", 4, 0.4, 2),
        (1, "South", 6, 0.6, 3),
        (2, None, 0, 1, 2),
    ]


def test_point_in_time_lags(spark, small_dir):
    assert collect_sorted_rows(diagnostics.point_in_time_lags(spark, small_dir)) == [
        (day(2), 1, 3, 13, 5, 15, 1),
        (day(2), 2, 0, 0, 5, 5, 0),
    ]


def test_holiday_features_include_last_non_holiday_sales(spark, small_dir):
    assert collect_sorted_rows(features.holiday_features(spark, small_dir))[:4] == [
        (1, day(-8), False, False, False, None, None, None, 1, None),
        (1, day(-7), False, False, False, False, "Kite Fair", 0, 0, 4),
        (1, day(-6), True, False, True, False, None, 1, None, 4),
        (1, day(-5), False, True, True, False, None, 2, None, 0),
    ]


def test_dropped_lines_report_assigns_one_outcome_per_line(spark, small_dir):
    assert collect_sorted_rows(ingest.dropped_lines_report(spark, small_dir)) == [
        ("North", "kept", 2, 6, 0.5),
        ("North", "kept_as_zero", 1, 0, 0.25),
        ("North", "return", 1, -3, 0.25),
        ("South", "kept", 2, 11, 0.5),
        ("South", "no_material", 1, 7, 0.25),
        ("South", "zero_date", 1, 1, 0.25),
    ]


def test_feature_drift_for_lag_1(spark, ramp_dir):
    stddev = statistics.pstdev(range(118, 177))
    assert collect_sorted_rows(
        diagnostics.feature_drift(spark, ramp_dir).where("feature = 'lag_1'")
    ) == [("lag_1", 59, approx(147), approx(stddev), 1, 178, 0, approx(31 / stddev))]


def test_autocorrelation_of_alternating_sales_follows_lag_parity(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, shop_sales=[line(offset, 1, 3.0) for offset in (-6, -4, -2, 0)]
    )
    assert collect_sorted_rows(diagnostics.lag_autocorrelation(spark, data_dir)) == [
        *((1, lag, 7 - lag, approx((-1) ** lag)) for lag in range(1, 6)),
        (1, 6, 1, None),
        *((1, lag, 0, None) for lag in (7, 14, 30, 60)),
    ]


def test_origin_date_sales_are_masked_for_scoring_and_kept_in_actuals(spark, ramp_dir):
    assert collect_sorted_rows(
        features.train_and_score_frames(spark, ramp_dir),
        "frame",
        "calendar_date",
        "sales",
        "lag_1",
    ) == [
        *(
            ("actual", day(offset), 180 + offset, 179 + offset)
            for offset in (-2, -1, 0)
        ),
        ("score", day(-2), None, 177),
        *(
            ("train", day(offset), 180 + offset, 179 + offset)
            for offset in range(-61, -2)
        ),
    ]


def test_validation_split_holds_out_last_three_dates_per_horizon(spark, ramp_dir):
    assert collect_sorted_rows(features.time_validation_split(spark, ramp_dir)) == [
        (
            horizon,
            1,
            day(offset),
            approx(math.log(181 + offset + horizon)),
            day(-3 - horizon),
            "valid" if offset >= -5 - horizon else "fit",
        )
        for horizon in range(3)
        for offset in range(-61, -2 - horizon)
    ]


def test_cleans_sales_lines_and_reports_raw_date_values(spark, small_dir):
    expected_rows = [
        (day(-8), 1, 4),
        (day(-7), 1, 6),
        (day(-1), 1, 0),
        (day(-1), 2, 5),
        (day(0), 1, 2),
    ]
    assert (
        collect_sorted_rows(ingest.cleaned_sales_lines(spark, small_dir))
        == expected_rows
    )
    assert collect_sorted_rows(ingest.date_spellings(spark, small_dir)) == [
        (" 0", None, 1),
        *(
            (f"201808{31 + offset}", day(offset), n_lines)
            for offset, n_lines in {-8: 1, -7: 1, -4: 1, -1: 2, 0: 2}.items()
        ),
    ]


def test_backfill_keeps_warm_up_rows_and_shop_features_use_separate_series(
    spark, small_dir
):
    config = ForecastConfig(lags=(1,), widths=(2,))
    columns = ("lag_1", "rolling_mean_2", "rolling_std_2")
    history_df = features.backfill_feature_history(spark, small_dir, config=config)
    assert collect_sorted_rows(history_df, "calendar_date", *columns, "is_complete")[
        :5
    ] == [
        (day(-8), None, None, None, False),
        (day(-7), 4, None, None, False),
        (day(-6), 6, None, None, False),
        (day(-5), 0, 5, approx(2**0.5), True),
        (day(-4), 0, 3, approx(18**0.5), True),
    ]
    shop_features_df = features.shop_material_features(spark, small_dir, config=config)
    assert collect_sorted_rows(
        shop_features_df, "shop_name", "calendar_date", *columns
    ) == [
        ("North", day(-5), 0, 2, approx(8**0.5)),
        *(("North", day(offset), 0, 0, 0) for offset in range(-4, 1)),
    ]


def test_training_sets_end_before_origin_and_labels_correlate_with_lag(spark, ramp_dir):
    config = ForecastConfig(lookback_days=6, lags=(1,), widths=())
    train_df = features.horizon_training_sets(spark, ramp_dir, config=config)
    targets = [
        (0, -5, 175),
        (0, -4, 176),
        (0, -3, 177),
        (1, -5, 176),
        (1, -4, 177),
        (2, -5, 177),
    ]
    assert collect_sorted_rows(
        train_df, "horizon", "calendar_date", "lag_1", "target", "label"
    ) == [
        (horizon, day(offset), 179 + offset, target, approx(math.log(1 + target)))
        for horizon, offset, target in targets
    ]
    correlations_df = diagnostics.feature_label_correlation(spark, ramp_dir, config)
    # The two rows for horizon 1 fall on a Sunday and the following Monday.
    assert dict(
        collect_sorted_rows(
            correlations_df.where("horizon = 1 AND n_rows = 2"),
            "feature",
            "correlation",
        )
    ) == {
        **dict.fromkeys(["material_id", "year", "month"]),
        **dict.fromkeys(["lag_1", "dom"], approx(1)),
        **dict.fromkeys(["dow", "weekend"], approx(-1)),
    }


def test_standard_scaling_uses_only_training_and_scoring_rows(spark, ramp_dir):
    config = ForecastConfig(lookback_days=5, lags=(1,), widths=())
    scaled_df = encoding.standard_scale_features(spark, ramp_dir, config=config)
    assert collect_sorted_rows(
        scaled_df, "calendar_date", "frame", "material_z", "lag_1", "month"
    ) == [
        (day(-4), "train", 0, approx(-(1.5**0.5)), 0),
        (day(-3), "train", 0, 0, 0),
        (day(-2), "score", 0, approx(1.5**0.5), 0),
    ]


def test_label_encoding_fits_on_train_and_score_but_one_hot_on_train_only(
    spark, tmp_path
):
    sales = [
        (-4, "Food", "Tea"),
        (-3, None, "Rice"),
        (-2, "Food", "Oil"),
        (0, "Food", "Salt"),
    ]
    data_dir = write_tables(
        tmp_path,
        shop_sales=[
            line(offset, 1, 1.0, business=business, category=category)
            for offset, business, category in sales
        ],
    )
    assert collect_sorted_rows(encoding.label_encode_text_columns(spark, data_dir)) == [
        ("business", "Food", 0, 1, 1),
        ("category", "Oil", 0, 0, 1),
        ("category", "Rice", 1, 1, 0),
        ("category", "Tea", 2, 1, 0),
    ]
    encoded_df = encoding.one_hot_encode_text_columns(spark, data_dir)
    assert collect_sorted_rows(
        encoded_df, "calendar_date", "frame", "n_indicators", "hot_indices"
    ) == [
        (day(-4), "train", 3, [0, 2]),
        (day(-3), "train", 3, [1]),
        (day(-2), "score", 3, [0]),
    ]


def test_upsert_keeps_latest_revision_across_batches(spark, small_dir):
    latest_df = incremental.upsert_current_forecasts(spark, small_dir, batches=3)
    assert collect_sorted_rows(
        latest_df, "forecast_id", "material_id", "calendar_date", "pre_sales"
    ) == [
        (1, 1, day(-2), 0),
        (3, 1, day(-1), 5),
        (4, 1, day(0), 4),
        (5, 2, day(-2), 8),
        (6, 2, day(-1), 2),
    ]
