"""Direct multi-step forecasting: one global model per horizon, using features as of the forecast origin."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.errors import FeatureMismatchError
from shelfcast.functions.dates import shift_date
from shelfcast.functions.numbers import clip_prediction, inverse_target
from shelfcast.models.boosting import QUICK
from shelfcast.models.learner import Learner, TrainingSet, evaluate_rmsle, training_sets
from shelfcast.models.store import ModelSpec, ModelStore, SavedModel
from shelfcast.operators.panel import filter_date_range
from shelfcast.operators.scoring import score_forecasts
from shelfcast.operators.splits import (
    random_validation_split,
    move_earliest_to_fit,
    training_examples,
)
from shelfcast.session import map_concurrently, create_summary_df


@dataclass(frozen=True)
class DirectForecaster:
    """Trains, stores and applies one model per horizon."""

    store: ModelStore
    config: ForecastConfig = DEFAULT_CONFIG
    learner: Learner = QUICK

    def split(self, examples: DataFrame, origin: date | None) -> DataFrame:
        """Return the examples known before ``origin``, with a random fraction held out for validation."""
        config = self.config
        history_df = training_examples(examples, origin)
        return random_validation_split(
            history_df, config.validation_share, config.seed, config.keys
        )

    def train(
        self,
        examples: DataFrame,
        origin: date | None,
        horizons: Iterable[int] | None = None,
    ) -> list[SavedModel]:
        """Return one model per horizon, trained only on data before ``origin``. Matching saved models are reused.

        If the random split holds out every row, the earliest is moved back to the training split and recorded as
        ``n_reclaimed`` in the model's manifest.
        """
        horizons = range(self.config.forecast_days) if horizons is None else horizons
        splits = training_sets(self.split(examples, origin), horizons, self.config)
        datasets = [
            replace(
                _ensure_fit_row(split, self.config.keys), n_side_by_side=len(splits)
            )
            for split in splits
        ]
        for training in datasets:
            if not training.n_rows:
                # Fail fast if the learner requires training rows, before any other horizon's model is saved.
                self.learner.fit(training)
        return map_concurrently(
            self.store.spark,
            lambda training: self.load_or_train(training, origin),
            datasets,
        )

    def load_or_train(self, training: TrainingSet, origin: date | None) -> SavedModel:
        """Reuse a saved model with the same training data and settings, or fit, validate and save a new one."""
        spec = self.spec(training, origin)
        saved = self.store.find(spec, self.learner)
        if saved:
            return saved
        model = self.learner.fit(training)
        valid_rmsle = (
            evaluate_rmsle(model, training.valid_rows) if training.n_valid else None
        )
        return self.store.save(spec, model, training.label_std, valid_rmsle)

    def spec(self, training: TrainingSet, origin: date | None) -> ModelSpec:
        """Return the spec that identifies the model this forecaster's learner would fit on ``training``."""
        return ModelSpec(
            horizon=training.horizon,
            origin=origin,
            features=training.features,
            settings=self.learner.settings(),
            n_rows=training.n_rows,
            n_valid=training.n_valid,
            fingerprint=training.fingerprint,
            n_reclaimed=training.n_reclaimed,
        )

    def promote(self, models: Iterable[SavedModel]) -> None:
        """Promote each model to be the current model for its horizon."""
        for saved in models:
            self.store.promote(saved)

    def has_current_models(self) -> bool:
        """Return whether every horizon has a current model."""
        return all(map(self.store.current_name, range(self.config.forecast_days)))

    def current_models(self) -> list[SavedModel]:
        """Load the current model for every horizon without training."""
        horizons = range(self.config.forecast_days)
        return map_concurrently(
            self.store.spark, lambda h: self.store.current(h, self.learner), horizons
        )

    def forecast(
        self, models: Sequence[SavedModel], examples: DataFrame, origin: date | None
    ) -> DataFrame:
        """Forecast from the examples dated ``origin``. ``sales`` is the actual, or null if the series ended earlier."""
        origin_df = filter_date_range(examples, origin).drop("target_date", "label")
        return self.predict(models, origin_df).withColumnRenamed("target", "sales")

    def predict(self, models: Sequence[SavedModel], df: DataFrame) -> DataFrame:
        """Score each row with the model for its ``horizon`` and convert the result with ``scores_to_forecasts``."""
        features = tuple(self.config.model_features)
        for saved in models:
            if saved.spec.features != features:
                raise FeatureMismatchError(
                    f"{saved.name} was trained on {saved.spec.features}, not on {features}"
                )
        scored_dfs = (
            saved.model.predict(df.where(col("horizon") == saved.spec.horizon))
            for saved in models
        )
        return scores_to_forecasts(reduce(DataFrame.unionByName, scored_dfs))


def scores_to_forecasts(scored_df: DataFrame, keep_score: bool = False) -> DataFrame:
    """Convert scores to ``pre_sales`` in units, dated by target date. The input date becomes ``origin_date``."""
    origin_date = col("calendar_date")
    forecasts = scored_df.withColumns(
        {
            "origin_date": origin_date,
            "calendar_date": shift_date(origin_date, col("horizon")),
            "pre_sales": inverse_target(clip_prediction(col("score"))),
        }
    )
    return forecasts if keep_score else forecasts.drop("score")


def filter_with_actuals(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts that have non-null actual sales."""
    return forecasts.where(col("sales").isNotNull())


def horizon_report(
    models: Sequence[SavedModel], comparison: DataFrame, forecast_col: str = "pre_sales"
) -> DataFrame:
    """Return the validation error and forecast metrics for each horizon's model."""
    validation_df = create_summary_df(
        comparison.sparkSession,
        [
            (
                saved.spec.horizon,
                saved.spec.origin,
                saved.spec.n_rows,
                saved.valid_rmsle,
            )
            for saved in models
        ],
        "horizon int, origin_date date, n_train bigint, valid_rmsle double",
    )
    metrics_df = score_forecasts(comparison, ["horizon"], forecast_col)
    return validation_df.join(metrics_df, "horizon", "left").fillna(
        0, ["n_forecasts", "n_compared", "n_zero_pred"]
    )


def _ensure_fit_row(training: TrainingSet, keys: Sequence[str]) -> TrainingSet:
    if training.n_fit or not training.n_rows:
        return training
    return replace(
        training,
        rows=move_earliest_to_fit(training.rows, keys),
        n_valid=training.n_rows - 1,
        n_reclaimed=1,
    )
