"""Tests for cleaning, gap filling and the lookback window."""

import pytest
from pyspark.sql import functions as F

from shelfcast.config import MATERIAL_KEYS, ForecastConfig
from shelfcast.errors import MissingColumnsError
from shelfcast.functions.dates import as_date
from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.history import SalesHistory, prepare_panel, sales_per_day
from shelfcast.sources.tables import read_table
from tests.datasets import daily, day, frame, line, ramp, write_tables
from tests.support import get_physical_plan, collect_sorted_rows

DIRTY_LINES = [
    line(-4, 1, 5.0),
    line(-4, 1, 3.0),
    line(-4, 1, -2.0),
    line(-2, 1, 4.0),
    line(0, 1, -1.0),
    line(-3, 2, None),
    line(-1, 2, 7.0),
    line(-1, None, 9.0),
    line(0, 2, 6.0) | {"calendar_date": "0"},
]


def count_days_per_material(df):
    return dict(df.groupBy("material_id").count().collect())


def test_returns_are_dropped_and_interior_gaps_are_zero_filled(spark):
    assert collect_sorted_rows(prepare_panel(frame(spark, DIRTY_LINES))) == [
        (1, day(-4), 8),
        (1, day(-3), 0),
        (1, day(-2), 4),
        (2, day(-3), 0),
        (2, day(-2), 0),
        (2, day(-1), 7),
    ]


def test_sales_per_day_prunes_columns_and_partially_aggregates_before_shuffle(
    spark, awkward_dir
):
    plan = get_physical_plan(
        sales_per_day(read_table(spark, awkward_dir, "shop_sales"), MATERIAL_KEYS)
    )
    _, before_shuffle = plan.split("Exchange")
    assert (
        "partial_sum" in before_shuffle
        and "PushedFilters: [IsNotNull(material_id)]" in before_shuffle
    )
    assert (
        "ReadSchema: struct<calendar_date:string,material_id:bigint,quantity:double>"
        in before_shuffle
    )


def test_clean_lines_reports_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="quantity"):
        clean_lines(frame(spark, DIRTY_LINES).drop("quantity"))


def test_each_series_keeps_its_own_date_range(spark):
    lines = (
        ramp()
        + [line(-300, 2, 1.0), line(0, 2, 5.0), line(-200, 3, 1.0)]
        + daily(4, -118, 0)
        + daily(5, -180, -10)
    )
    history = SalesHistory.from_lines(frame(spark, lines))

    assert count_days_per_material(history.panel()) == {1: 181, 2: 181, 4: 119, 5: 171}
    assert count_days_per_material(history.features()) == {1: 62, 2: 62, 5: 52}
    assert collect_sorted_rows(
        history.panel().where("material_id = 2 AND sales > 0")
    ) == [(2, day(0), 5)]
    assert collect_sorted_rows(history.feature_spans()) == [
        (1, day(-61), day(0)),
        (2, day(-61), day(0)),
        (5, day(-61), day(-10)),
    ]


def test_new_series_shifts_lookback_window_but_not_forecast_origin(spark):
    history = SalesHistory.from_lines(frame(spark, [*ramp(), line(1, 2, 1.0)]))

    assert history.panel().agg(F.min("calendar_date")).first()[0] == day(-179)
    assert (history.last_date, history.forecast_origin, history.holdout_origin) == (
        day(1),
        day(-2),
        day(-5),
    )


@pytest.mark.parametrize(("newcomer", "expected"), [(61, day(0)), (62, None)])
def test_last_feature_date_matches_max_date_of_built_features(
    spark, newcomer, expected
):
    history = SalesHistory.from_lines(frame(spark, [*ramp(), line(newcomer, 2, 1.0)]))
    assert (
        history.last_feature_date
        == history.features().agg(F.max("calendar_date")).first()[0]
        == expected
    )


def test_padding_excludes_series_that_end_before_lookback_window(spark):
    lines = [line(-20, 1, 1.0), line(-5, 2, 1.0), line(0, 3, 1.0)]
    history = SalesHistory.from_lines(
        frame(spark, lines), ForecastConfig(lookback_days=10)
    )
    assert count_days_per_material(history.panel(extend_to=as_date(day(1)))) == {
        2: 7,
        3: 2,
    }
