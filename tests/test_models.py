"""Tests for early stopping, the model store and alternative learners."""

import json
import math
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, when

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.errors import (
    FeatureMismatchError,
    MissingModelError,
    NoTrainingRowsError,
)
from shelfcast.models import boosting
from shelfcast.models.alternatives import Regressor, SeriesMean
from shelfcast.models.boosting import (
    PRESETS,
    BoostedTrees,
    feature_importance,
    find_early_stopping_rounds,
)
from shelfcast.models.direct import DirectForecaster
from shelfcast.models.learner import TrainingSet, evaluate_rmsle
from shelfcast.models.store import ModelStore
from shelfcast.operators.history import SalesHistory
from shelfcast.plans.common import load_shop_history
from shelfcast.session import create_summary_df
from tests.datasets import daily, day, frame
from tests.support import (
    SMALL_TREES,
    Stopped,
    no_training,
    collect_sorted_rows,
    stop_before_commit,
)

ORIGIN = day(-2)


@pytest.fixture(scope="module")
def examples(spark, seasonal_dir):
    return load_shop_history(spark, seasonal_dir, DEFAULT_CONFIG).examples()


@pytest.fixture
def forecaster(spark, tmp_path):
    return DirectForecaster(
        ModelStore(spark, tmp_path / "new" / "store"), DEFAULT_CONFIG, SMALL_TREES
    )


@pytest.fixture(scope="module")
def misleading(spark):
    """Return a training set whose validation split shares only the coarse signal, so later trees overfit."""
    coarse = col("id") % 2
    fine = col("id") % 25
    is_validation = col("id") >= 400
    label = 10 + 5 * coarse + when(is_validation, -0.1).otherwise(0.1) * (fine - 12)
    split_name = when(is_validation, "valid").otherwise("fit")
    df = spark.range(500, numPartitions=1).withColumns(
        {"coarse": coarse, "fine": fine, "label": label, "split_name": split_name}
    )
    return TrainingSet(0, df, ("coarse", "fine"), n_rows=500, n_valid=100)


@pytest.mark.parametrize(
    ("errors", "expected"),
    [
        ([5, 4, 3], (3, 3)),
        ([5, 4, 4, 4, 1], (2, 4)),
        ([5, 6, 4, 6, 3, 6], (5, 6)),
        ([1], (1, 1)),
    ],
)
def test_patience_counts_from_earliest_best_round(errors, expected):
    assert find_early_stopping_rounds(errors, patience=2) == expected


def test_early_stopping_truncates_ensemble_to_best_round(misleading):
    model = BoostedTrees(depth=1, feature_share=1, max_rounds=8000, patience=2).fit(
        misleading
    )

    assert (
        model.curve.best_round,
        len(model.curve.valid_rmse),
        model.ensemble.getNumTrees,
    ) == (1, 3, 1)
    assert model.curve.stopped_by == "patience"
    assert evaluate_rmsle(model, misleading.valid_rows) == pytest.approx(
        model.curve.valid_rmse[0]
    )


def test_monitoring_training_error_matches_boosting_in_single_batch(misleading):
    learner = BoostedTrees(
        depth=1, row_share=1, feature_share=1, max_rounds=12, patience=1, watch="train"
    )
    model, single_batch_model = (
        replace(learner, head_start=n_trees).fit(misleading) for n_trees in (2, 12)
    )

    assert (
        model.ensemble.getNumTrees == 12
        and model.curve.valid_rmse[-1] > model.curve.valid_rmse[0]
    )
    assert model.curve.train_rmse == pytest.approx(single_batch_model.curve.train_rmse)
    assert evaluate_rmsle(model, misleading.fit_rows) == pytest.approx(
        model.curve.train_rmse[-1]
    )
    assert model.notes() == {
        "rounds": 12,
        "trees_kept": 12,
        "stopped_by": "round_limit",
    }


def test_learning_rate_scales_every_tree_when_head_start_is_zero(misleading):
    learner = BoostedTrees(
        depth=1,
        rate=0.01,
        row_share=1,
        feature_share=1,
        max_rounds=25,
        patience=5,
        head_start=0,
    )
    errors = learner.fit(misleading).curve.train_rmse
    # The coarse signal has standard deviation 2.5. The fine signal, which the stumps never fit, has variance 0.52.
    assert errors == pytest.approx(
        [((2.5 * 0.99**n) ** 2 + 0.52) ** 0.5 for n in range(1, 26)], rel=0.02
    )


def test_each_tree_fits_residuals_of_all_previous_trees(spark):
    x = np.arange(240) % 12
    labels = np.sin(x) + x / 5
    df = create_summary_df(
        spark,
        zip(x, labels, ["fit"] * len(x)),
        "x int, label double, split_name string",
    )
    learner = BoostedTrees(
        depth=1,
        rate=0.007,
        row_share=1,
        feature_share=1,
        max_rounds=20,
        patience=9,
        head_start=0,
    )
    curve = learner.fit(TrainingSet(0, df, ("x",), n_rows=len(x))).curve

    residuals, expected = labels - labels.mean(), []
    for _ in range(learner.max_rounds):
        stumps = (
            np.where(
                x < split, residuals[x < split].mean(), residuals[x >= split].mean()
            )
            for split in range(1, 12)
        )
        residuals = residuals - learner.rate * max(
            stumps, key=lambda stump: stump @ stump
        )
        expected.append(np.sqrt(np.mean(residuals**2)))
    assert curve.train_rmse == pytest.approx(expected, rel=1e-12)


def test_initial_rounds_are_independent_of_row_count(misleading):
    learner = BoostedTrees(
        depth=2, row_share=0.5, max_rounds=5, patience=5, head_start=2
    )
    assert (
        learner.fit(misleading).curve
        == learner.fit(replace(misleading, n_rows=10**9)).curve
    )
    assert learner.settings()["head_start"] == 2


def test_fitting_and_validation_read_only_their_own_splits(spark, misleading):
    row_counts = {"fit": [], "errors": []}
    make_grower = boosting.tree_grower
    learning_curve = boosting.learning_curve

    def tree_grower_spy(params):
        return lambda dataset, seed: row_counts["fit"].append(
            dataset.count()
        ) or make_grower(params)(dataset, seed)

    def learning_curve_spy(ensemble, dataset):
        return row_counts["errors"].append(dataset.count()) or learning_curve(
            ensemble, dataset
        )

    scan_count = spark.sparkContext.accumulator(0)
    df = misleading.rows.mapInArrow(
        lambda batches: scan_count.add(1) or batches, misleading.rows.schema
    )
    with patch.multiple(
        boosting, tree_grower=tree_grower_spy, learning_curve=learning_curve_spy
    ):
        BoostedTrees(depth=1, rate=0.1, max_rounds=7, patience=3, head_start=0).fit(
            replace(misleading, rows=df)
        )
    assert row_counts == {"fit": [400] * 6, "errors": [100, 100, 100, 400]}
    # The source is scanned once per split, once for the training error of all rounds, and once for the spy's count.
    assert scan_count.value == 4


def test_full_preset_stops_early_when_patience_is_exhausted(misleading):
    negated_valid_label = when(col("split_name") == "valid", -col("label")).otherwise(
        col("label")
    )
    model = PRESETS["full"].fit(
        replace(
            misleading, rows=misleading.rows.withColumn("label", negated_valid_label)
        )
    )
    curve = model.curve
    assert (
        curve.stopped_by == "patience"
        and len(curve.valid_rmse) == curve.best_round + 100
    )
    assert (
        model.ensemble.getNumTrees
        == curve.best_round
        == np.argmin(curve.valid_rmse) + 1
    )
    assert (np.diff(curve.train_rmse) < 0).all()


def test_perfect_fit_stops_early_without_validation_rows(misleading):
    noiseless_df = misleading.fit_rows.withColumn("label", col("coarse") / 3)
    learner = BoostedTrees(
        depth=1, rate=0.99, feature_share=1, patience=1, head_start=0
    )
    fit_summary = learner.fit(
        replace(misleading, rows=noiseless_df, n_rows=400, n_valid=0)
    ).notes()
    assert fit_summary == {"rounds": 6, "trees_kept": 5, "stopped_by": "patience"}


def test_full_preset_hyperparameters():
    preset = PRESETS["full"]
    assert (preset.depth, preset.rate, preset.max_rounds, preset.patience) == (
        10,
        0.007,
        8000,
        100,
    )
    assert (preset.min_leaf_rows, preset.row_share, preset.feature_share) == (
        3,
        0.9,
        0.7,
    )


@pytest.mark.parametrize("kind", ["trees", "mean", "linear"])
def test_reloaded_model_produces_identical_forecasts(forecaster, examples, kind):
    learners = {
        "trees": SMALL_TREES,
        "mean": SeriesMean(),
        "linear": Regressor(LinearRegression(regParam=0.01)),
    }
    forecaster = replace(forecaster, learner=learners[kind])
    trained = forecaster.train(examples, ORIGIN, [1])
    loaded = forecaster.train(examples.repartition(3), ORIGIN, [1])

    assert (trained[0].was_loaded, loaded[0].was_loaded) == (False, True)
    assert loaded[0].spec == trained[0].spec
    assert collect_sorted_rows(
        forecaster.forecast(loaded, examples, ORIGIN)
    ) == collect_sorted_rows(forecaster.forecast(trained, examples, ORIGIN))


def test_model_is_reused_only_when_training_data_and_settings_match(
    forecaster, examples
):
    forecaster = replace(forecaster, learner=SeriesMean())

    def is_reused(candidate=forecaster, df=examples, origin=ORIGIN, horizon=0):
        return candidate.train(df, origin, [horizon])[0].was_loaded

    def increment_label_on(day_offset):
        return examples.withColumn(
            "label", col("label") + (col("target_date") == day(day_offset)).cast("int")
        )

    assert not is_reused()
    assert not is_reused(horizon=1)
    assert not is_reused(origin=day(-5))
    assert not is_reused(df=increment_label_on(-3))
    assert not is_reused(replace(forecaster, learner=SeriesMean(("dow",))))
    assert not is_reused(replace(forecaster, config=ForecastConfig(seed=2)))
    assert not is_reused(
        replace(forecaster, config=ForecastConfig(excluded_features=("dom",)))
    )
    assert is_reused(df=increment_label_on(-2))


def test_manifest_and_split_counts_match_saved_model(spark, forecaster, examples):
    (saved,) = forecaster.train(examples, ORIGIN, [2])
    spec = json.loads(
        Path(forecaster.store.folder.path, saved.name, "manifest.json").read_text()
    )["spec"]
    importance_df = feature_importance(
        spark, forecaster.store.model_path(saved.name), saved.spec.features
    )
    debug_string = saved.model.ensemble.toDebugString
    split_counts = {
        name: debug_string.count(f"If (feature {i} ")
        for i, name in enumerate(DEFAULT_CONFIG.model_features)
    }

    assert (spec["horizon"], spec["origin"], spec["features"]) == (
        2,
        str(ORIGIN),
        DEFAULT_CONFIG.model_features,
    )
    assert spec["settings"]["depth"] == SMALL_TREES.depth
    assert dict(collect_sorted_rows(importance_df, "feature", "n_splits")) == {
        name: n for name, n in split_counts.items() if n
    }


def test_interrupted_promotion_keeps_previous_model_current(forecaster, examples):
    forecaster = replace(
        forecaster, learner=SeriesMean(), config=ForecastConfig(forecast_days=1)
    )
    with pytest.raises(MissingModelError):
        forecaster.current_models()

    old_models, new_models = (
        forecaster.train(examples, origin) for origin in (day(-5), ORIGIN)
    )
    forecaster.promote(old_models)
    with stop_before_commit("current/"), pytest.raises(Stopped):
        forecaster.promote(new_models)
    assert forecaster.current_models()[0].spec.origin == day(-5)
    forecaster.promote(new_models)
    assert forecaster.current_models()[0].spec.origin == ORIGIN
    with pytest.raises(MissingModelError, match="series_mean"):
        replace(forecaster, learner=SMALL_TREES).current_models()


def test_forecast_raises_on_feature_mismatch(forecaster, examples):
    models = forecaster.train(examples, ORIGIN, [0])
    with no_training(), pytest.raises(FeatureMismatchError):
        replace(forecaster, config=ForecastConfig(excluded_features=("dom",))).forecast(
            models, examples, ORIGIN
        )


def test_train_raises_on_insufficient_history(spark, forecaster):
    history = SalesHistory.from_lines(frame(spark, daily(1, -100, 0)))
    with pytest.raises(NoTrainingRowsError, match="horizon 0"):
        forecaster.train(history.examples(), history.forecast_origin)


def test_trains_on_single_row_even_if_sampled_for_validation(spark, forecaster):
    config = ForecastConfig(forecast_days=1, validation_share=0.999)
    examples = SalesHistory.from_lines(
        frame(spark, daily(1, -120, 0, quantity=4.0)), config
    ).examples()
    forecaster = replace(forecaster, config=config)
    models = forecaster.train(examples, day(0))

    assert (models[0].spec.n_rows, models[0].spec.n_valid, models[0].valid_rmsle) == (
        1,
        0,
        None,
    )
    assert collect_sorted_rows(
        forecaster.forecast(models, examples, day(0)), "pre_sales"
    ) == [(pytest.approx(4),)]


def test_one_validation_row_is_reassigned_to_training_and_recorded_in_manifest(
    spark, forecaster
):
    config = ForecastConfig(forecast_days=1, validation_share=0.999)
    examples = SalesHistory.from_lines(
        frame(spark, daily(1, -124, 0, quantity=4.0)), config
    ).examples()
    (saved,) = replace(forecaster, config=config).train(examples, day(0))
    manifest = json.loads(
        Path(forecaster.store.folder.path, saved.name, "manifest.json").read_text()
    )

    assert [
        manifest["spec"][name] for name in ("n_rows", "n_valid", "n_reclaimed")
    ] == [5, 4, 1]
    assert (
        manifest["valid_rmsle"] == pytest.approx(0)
        and manifest["fit"]["stopped_by"] == "patience"
    )
