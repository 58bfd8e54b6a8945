"""Tests for custom date formats and for replaying lines quarantined before their format was configured."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from shelfcast.cli import main
from shelfcast.config import ForecastConfig
from shelfcast.errors import MissingTableError
from shelfcast.functions.date_formats import DATE_FORMATS
from shelfcast.functions.dates import parse_date
from shelfcast.models.alternatives import SeriesMean
from shelfcast.operators.cleaning import with_parsed_date
from shelfcast.operators.history import SalesHistory
from shelfcast.plans.incremental import replay_quarantined_lines
from shelfcast.plans.nightly import daily_forecast_run
from shelfcast.session import create_summary_df
from shelfcast.state.features import FeatureStore
from tests.datasets import (
    daily,
    day,
    make_export_file,
    make_feed_line,
    frame,
    line,
    write_tables,
)
from tests.support import assert_same_table, collect_sorted_rows

EXTENDED_DATE_FORMATS = (*DATE_FORMATS, "yyyy-MM-dd HH:mm:ss", "yyyy/M/d", "M/d/yyyy")
SHORT_LOOKBACK_OPTIONS = {"lookback_days": 12, "lags": (1,), "widths": (2,)}


def read(spark, date_strings, formats):
    parsed_df = with_parsed_date(
        create_summary_df(spark, zip(date_strings), "calendar_date string"),
        "day",
        formats,
    )
    rows = parsed_df.select("day", parse_date(col("calendar_date"), formats)).collect()
    assert all(optimized == reference for optimized, reference in rows)
    return [row.day for row in rows]


def respelled(sale):
    sale_date = date.fromisoformat(sale["calendar_date"])
    return sale | {
        "calendar_date": f"{sale_date.month}/{sale_date.day}/{sale_date.year}"
    }


def test_custom_formats_are_as_strict_as_defaults(spark):
    valid = [
        "20240105",
        " 2024-01-05 23:59:59 ",
        "2024/1/5",
        "2024/01/5",
        "1/5/2024",
        "01/05/2024",
    ]
    invalid = [
        None,
        "",
        "2024-01-05 24:00:00",
        "2024-01-05 00:60:00",
        "2024-01-05 0:00:00",
        "2024-1-5",
        "2024/001/5",
    ]
    invalid += [
        "2023/2/29",
        "13/1/2024",
        "0/5/2024",
        "1/5/0000",
        "1/5/24",
        "1/5/+2024",
        "１/5/2024",
        "1/5/2024\n",
    ]
    assert read(spark, valid + invalid, EXTENDED_DATE_FORMATS) == [
        date(2024, 1, 5)
    ] * len(valid) + [None] * len(invalid)
    assert read(spark, valid, DATE_FORMATS) == [date(2024, 1, 5)] + [None] * 5


def test_parses_month_names_literals_and_two_digit_years(spark):
    examples_by_format = {
        "yyyy年M月d日": "2024年2月29日",
        "dd-MMM-yy": "29-FEB-24",
        "d.M.yyyy H:mm": "29.2.2024 7:05",
        "yyyy-MM-dd'T'HH:mm:ss.SSS": "2024-02-29T23:00:00.5",
    }
    assert read(
        spark,
        [*examples_by_format.values(), "29x2x2024 7:05"],
        list(examples_by_format),
    ) == [date(2024, 2, 29)] * 4 + [None]


def test_uses_first_format_that_yields_valid_date(spark):
    parsed_dates = read(
        spark,
        ["1/2/2024", "1/13/2024", "10111012", "2024-01-05"],
        ["d/M/yyyy", "M/d/yyyy", "ddMMyyyy"],
    )
    assert parsed_dates == [
        date(2024, 2, 1),
        date(2024, 1, 13),
        date(1012, 11, 10),
        None,
    ]


@pytest.mark.parametrize(
    "formats",
    [(), ("yyyy-MM",), ("yyyy-MM-dd-dd",), ("YYYY-MM-dd",), ("yyyy-MM-dd'T",)],
)
def test_config_rejects_invalid_date_formats(formats):
    with pytest.raises(ValueError, match="date format"):
        ForecastConfig(date_formats=formats)


def test_nightly_run_uses_configured_date_formats(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        sales_files=[make_export_file(1, map(respelled, daily(1, -20, 0, 4.0)))],
    )
    config = ForecastConfig(
        **SHORT_LOOKBACK_OPTIONS,
        forecast_days=1,
        holdout_days=1,
        date_formats=EXTENDED_DATE_FORMATS,
    )
    result_df = daily_forecast_run(
        spark, data_dir, tmp_path / "out", config, SeriesMean()
    )
    assert collect_sorted_rows(result_df, "calendar_date", "sales") == [
        (day(-1), 4),
        (day(0), 4),
    ]


def test_feature_store_reflects_replayed_lines(spark, tmp_path):
    config = ForecastConfig(
        **SHORT_LOOKBACK_OPTIONS, date_formats=EXTENDED_DATE_FORMATS
    )
    extract = [
        *daily(1, -20, 0),
        *map(respelled, [line(-3, 1, 5.0), line(2, 1, 5.0), line(-60, 2, 1.0)]),
    ]
    feed = [respelled(make_feed_line(1, 3, 3, 2, 6.0))]
    FeatureStore(
        spark, tmp_path / "stored", ForecastConfig(**SHORT_LOOKBACK_OPTIONS)
    ).start_from(frame(spark, extract))
    replay_quarantined_lines(spark, tmp_path, EXTENDED_DATE_FORMATS, "extract")

    store = FeatureStore(spark, tmp_path / "stored", config)
    store.refresh(frame(spark, feed, "sales_feed"))
    assert_same_table(
        store.features.read(),
        SalesHistory.from_lines(frame(spark, extract + feed), config).features(),
    )


def test_replay_before_initial_load_raises(spark, tmp_path):
    with pytest.raises(MissingTableError):
        replay_quarantined_lines(spark, tmp_path, EXTENDED_DATE_FORMATS)
