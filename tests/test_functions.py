"""Tests for column expressions against manually computed values."""

import math
import re
import statistics
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct

from shelfcast.config import ForecastConfig
from shelfcast.functions import dates, metrics, numbers, recent
from shelfcast.operators.cleaning import with_parsed_date
from shelfcast.session import create_summary_df
from tests.datasets import INVALID_DATES


def evaluate(spark, expression, values, data_type):
    df = create_summary_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression(col("value"))).collect()]


def aggregate(spark, expression, pairs):
    return (
        create_summary_df(spark, pairs, "a double, b double")
        .agg(expression(col("a"), col("b")))
        .first()[0]
    )


def parse_and_check_dates(spark, values, data_type="string"):
    """Parse values with ``parse_date`` and assert that the ``with_parsed_date`` fast path gives the same dates."""
    lines_df = create_summary_df(
        spark, [(value,) for value in values], f"calendar_date {data_type}"
    )
    parsed_dates = evaluate(spark, dates.parse_date, values, data_type)
    assert [
        row.day for row in with_parsed_date(lines_df, "day").collect()
    ] == parsed_dates
    return parsed_dates


def parse_date_reference(text):
    match = re.fullmatch(r" *([0-9]{4})([-/]?)([0-9]{2})\2([0-9]{2}) *", text)
    try:
        return match and date(*map(int, match.group(1, 3, 4)))
    except ValueError:
        return None


def test_parses_all_supported_date_formats(spark):
    days = [date(2023, 12, 25) + timedelta(days=n) for n in range(440)]
    for date_format in ("%Y%m%d", "%Y-%m-%d", "%Y/%m/%d", "  %Y%m%d ", " %Y/%m/%d"):
        assert (
            parse_and_check_dates(spark, [day.strftime(date_format) for day in days])
            == days
        )


def test_invalid_dates_parse_to_null(spark):
    assert parse_and_check_dates(spark, INVALID_DATES) == [None] * len(INVALID_DATES)


date_like_strings = st.from_regex(
    r" ?[0-2+][09][0-9]{2}[-/ ]?[01][0-9][-/]?[0-3][0-9.]?[ \n]?", fullmatch=True
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(date_like_strings, min_size=40, max_size=40))
def test_date_parsing_matches_reference_parser(spark, date_strings):
    assert parse_and_check_dates(spark, date_strings) == [
        parse_date_reference(text) for text in date_strings
    ]


def test_parses_integer_dates(spark):
    assert parse_and_check_dates(spark, [20180831, 0], "int") == [
        date(2018, 8, 31),
        None,
    ]


def test_parse_compact_date_returns_null_for_other_formats(spark):
    date_strings = ["20180831", " 20180831", "2018-08-31", " 2018083"]
    assert evaluate(spark, dates.parse_compact_date, date_strings, "string") == [
        date(2018, 8, 31),
        None,
        None,
        None,
    ]


def test_weekend_feature_is_sunday_only_but_weekend_flags_include_saturday(spark):
    days = [date(2018, 6, 29), date(2018, 6, 30), date(2018, 7, 1)]
    features = evaluate(
        spark, lambda day: struct(*dates.calendar_features(day).values()), days, "date"
    )
    flags = evaluate(
        spark, lambda day: array(*dates.weekend_flags(day).values()), days, "date"
    )

    assert features == [
        (2018, 6, 4, 29, False),
        (2018, 6, 5, 30, False),
        (2018, 7, 6, 1, True),
    ]
    assert flags == [[False, False, False], [True, False, True], [False, True, True]]


def test_row_key_has_no_separator(spark):
    assert evaluate(
        spark, lambda day: dates.row_key(day, lit(42)), [date(2018, 8, 1)], "date"
    ) == ["2018-08-01 00:00:0042"]


def test_scores_are_clipped_on_log_scale(spark):
    scores = [-0.5, 0.0, math.log(3), None]
    sales = evaluate(
        spark,
        lambda score: numbers.inverse_target(numbers.clip_prediction(score)),
        scores,
        "double",
    )
    assert sales == [0, 0, pytest.approx(2), None]


def test_non_finite_quantities_are_replaced_with_zero(spark):
    values = [None, math.nan, math.inf, -math.inf, -2.5]
    assert evaluate(spark, numbers.finite_or_zero, values, "double") == [
        0,
        0,
        0,
        0,
        -2.5,
    ]


def test_accuracy_divides_by_forecast_and_skips_zero_forecasts(spark):
    pairs = [(10.0, 8.0), (5.0, 10.0), (0.0, 0.0), (3.0, 0.0), (None, 0.0)]
    assert aggregate(spark, metrics.accuracy, pairs) == 0.625
    assert aggregate(spark, metrics.zero_forecasts, pairs) == 2
    assert aggregate(spark, metrics.accuracy, [(3.0, 0.0)]) is None


def test_rmsle_uses_log_scale(spark):
    assert aggregate(
        spark, metrics.rmsle, [(0.0, math.e - 1), (math.e - 1, 0.0)]
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 6.0), (2.0, 4.0), (3.0, 2.0), (9.0, None)], pytest.approx(-1)),
        ([(0.1, float(n)) for n in range(100)], None),
        ([(1.0, 2.0)], None),
    ],
)
def test_correlation_is_null_only_when_undefined(spark, pairs, expected):
    assert aggregate(spark, metrics.correlation, pairs) == expected


def test_array_std_is_numerically_stable(spark):
    arrays = [[0.1] * 60, [1e9 + 0.25, 1e9, 1e9 - 0.5]]
    assert evaluate(spark, recent.array_std, arrays, "array<double>") == [
        0,
        pytest.approx(statistics.stdev(arrays[1])),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"lags": (0, 1)},
        {"widths": (1,)},
        {"forecast_days": 0},
        {"validation_share": 1},
        {"excluded_features": ("x",)},
    ],
)
def test_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        ForecastConfig(**settings)
