"""State tables match a full rebuild regardless of how batches are split, replayed or interrupted."""

import pytest

from shelfcast.config import ForecastConfig
from shelfcast.errors import MissingTableError, SettingsChangedError
from shelfcast.operators.history import SalesHistory
from shelfcast.plans.incremental import merge_late_lines, refresh_feature_table
from shelfcast.state.features import FeatureStore
from shelfcast.state.forecasts import LatestForecastStore
from shelfcast.state.totals import DailyTotalsStore
from tests.datasets import daily, day, entry, make_feed_line, frame, line, write_tables
from tests.support import (
    Stopped,
    assert_same_table,
    corrupt_files,
    list_rewritten_partitions,
    collect_sorted_rows,
    stop_before_commit,
)

SHORT_LOOKBACK_CONFIG = ForecastConfig(lookback_days=12, lags=(1,), widths=(2,))


@pytest.mark.parametrize("stopped_table", ["merged_lines", "quarantine"])
def test_interrupted_merge_recovers_on_next_merge(spark, tmp_path, stopped_table):
    first_batch = [
        make_feed_line(1, 1, 0, 1, 2.0),
        make_feed_line(2, 1, 1, 1, 4.0),
        make_feed_line(3, 1, 1, None, 1.0),
    ]
    second_batch = [*first_batch, first_batch[0], make_feed_line(4, 2, 1, 1, 4.0)]
    store = DailyTotalsStore(spark, tmp_path)
    store.start_from(frame(spark, [line(0, 1, 2.0)]))

    with stop_before_commit(stopped_table), pytest.raises(Stopped):
        store.merge(frame(spark, first_batch, "sales_feed"))
    store.merge(frame(spark, second_batch, "sales_feed"))
    last_batch = store.table.last_batch()
    store.merge(frame(spark, second_batch, "sales_feed"))

    assert store.table.last_batch() == last_batch
    assert collect_sorted_rows(store.table.read()) == [
        (1, day(0), 4, 2, 2, 1),
        (1, day(1), 8, 2, None, 0),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "line_id", "reason") == [
        (3, "no_material")
    ]


def test_incremental_refresh_matches_full_rebuild_after_each_retried_batch(
    spark, tmp_path
):
    extract = (
        daily(1, -20, 0)
        + daily(2, -6, -4, quantity=3.0)
        + daily(3, -20, 0, quantity=2.0)
        + daily(4, -40, -30)
    )
    batches = [
        [make_feed_line(1, 1, -3, 1, 5.0), make_feed_line(2, 1, -30, 2, 1.0)],
        [
            make_feed_line(3, 4, 4, 2, 7.0),
            make_feed_line(4, 4, 2, 4, 1.0),
            make_feed_line(5, 4, 3, 5, 1.0),
        ],
    ]
    store = FeatureStore(spark, tmp_path, SHORT_LOOKBACK_CONFIG)
    store.start_from(frame(spark, extract))

    for batch in batches:
        with stop_before_commit("feature_table"), pytest.raises(Stopped):
            store.refresh(frame(spark, batch, "sales_feed"))
        store.refresh(frame(spark, batch, "sales_feed"))
        extract += batch
        rebuilt = SalesHistory.from_lines(frame(spark, extract), SHORT_LOOKBACK_CONFIG)
        assert_same_table(store.panel.read(), rebuilt.panel())
        assert_same_table(store.features.read(), rebuilt.features())

    assert list_rewritten_partitions(tmp_path / "feature_table", 1) == {"part=201808"}


def test_refresh_prunes_totals_partitions_before_lookback_window(spark, tmp_path):
    extract = [line(-100, 1, 9.0), line(-70, 2, 9.0), *daily(3, -5, 0)]
    feed = [make_feed_line(1, 1, 1, 1, 5.0)]
    store = FeatureStore(spark, tmp_path, SHORT_LOOKBACK_CONFIG)
    store.start_from(frame(spark, extract))
    corrupt_files(
        file
        for file in tmp_path.glob("daily_totals/*/*/*.parquet")
        if file.parent.name != "part=201808"
    )

    store.refresh(frame(spark, feed, "sales_feed"))
    assert_same_table(
        store.features.read(),
        SalesHistory.from_lines(
            frame(spark, extract + feed), SHORT_LOOKBACK_CONFIG
        ).features(),
    )
    assert set(collect_sorted_rows(store.with_novelty(), "material_id", "is_new")) == {
        (1, True),
        (3, False),
    }


def test_repeated_refresh_is_idempotent_and_does_not_require_extract(spark, tmp_path):
    feed = [make_feed_line(1, 2, 2, 1, 5.0)]
    data_dir = write_tables(
        tmp_path / "both", shop_sales=daily(1, -20, 0), sales_feed=feed
    )
    initial_rows = collect_sorted_rows(
        refresh_feature_table(spark, data_dir, tmp_path / "out", SHORT_LOOKBACK_CONFIG)
    )
    rerun_df = refresh_feature_table(
        spark,
        write_tables(tmp_path / "feed", sales_feed=feed),
        tmp_path / "out",
        SHORT_LOOKBACK_CONFIG,
    )
    assert (
        collect_sorted_rows(rerun_df) == initial_rows
        and sum(row[-1] for row in initial_rows) == 2
    )


def test_jobs_do_not_read_superseded_partitions(spark, tmp_path):
    feed = []
    for run_day in (1, 2):
        feed.append(make_feed_line(run_day, run_day, run_day - 1, 1, 5.0))
        data_dir = write_tables(
            tmp_path / f"night{run_day}", shop_sales=daily(1, -20, 0), sales_feed=feed
        )
        refreshed_rows = collect_sorted_rows(
            refresh_feature_table(
                spark, data_dir, tmp_path / "out", SHORT_LOOKBACK_CONFIG
            )
        )

    store = FeatureStore(spark, tmp_path / "out" / "stored", SHORT_LOOKBACK_CONFIG)
    tables = (store.totals.table, store.panel, store.features)
    active_files = {
        file.rpartition("/stored/")[2]
        for table in tables
        for file in table.read().inputFiles()
    }
    all_files = tmp_path.glob("out/stored/*/*/part=*/*.parquet")
    corrupt_files(
        file
        for file in all_files
        if str(file).rpartition("/stored/")[2] not in active_files
    )
    assert (
        collect_sorted_rows(
            refresh_feature_table(
                spark, data_dir, tmp_path / "out", SHORT_LOOKBACK_CONFIG
            )
        )
        == refreshed_rows
    )
    assert collect_sorted_rows(merge_late_lines(spark, data_dir, tmp_path / "out"))[
        -3:
    ] == [
        (1, day(-1), 1, 1, 1, "unchanged"),
        (1, day(0), 6, 2, 1, "updated"),
        (1, day(1), 5, 1, None, "inserted"),
    ]


def test_feature_store_rejects_missing_state_and_changed_config(spark, tmp_path):
    with pytest.raises(MissingTableError):
        FeatureStore(spark, tmp_path, SHORT_LOOKBACK_CONFIG).refresh(
            frame(spark, [], "sales_feed")
        )
    with pytest.raises(SettingsChangedError):
        FeatureStore(spark, tmp_path, ForecastConfig())


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_upsert_keeps_latest_revision_regardless_of_batch_order(spark, tmp_path, order):
    batches = [
        [
            entry(1, 1, 0, 0, 5.0, issued_hour=10),
            entry(2, 1, 0, 1, 5.0),
            entry(3, None, 0, 0, 1.0),
        ],
        [
            entry(4, 1, 0, 0, 9.0, issued_hour=9),
            entry(5, 1, 0, 1, -2.0),
            entry(6, 1, 0, 0, None, issued_hour=11),
        ],
    ]
    store = LatestForecastStore(spark, tmp_path, horizons=3)
    for batch_index in order:
        store.apply(frame(spark, batches[batch_index], "planner_forecasts"))

    assert collect_sorted_rows(
        store.table.read(), "horizon", "forecast_id", "pre_sales"
    ) == [(0, 1, 5), (1, 5, 0)]
    assert collect_sorted_rows(store.quarantine.read(), "forecast_id", "reason") == [
        (3, "no_material"),
        (6, "bad_quantity"),
    ]
