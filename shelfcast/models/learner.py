"""Learner and model protocols used by the forecasting jobs, and the training sets passed to learners."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from shelfcast.config import ForecastConfig
from shelfcast.errors import NoTrainingRowsError
from shelfcast.functions.identity import fingerprint
from shelfcast.functions.metrics import deviation, rmse
from shelfcast.functions.numbers import clip_prediction
from shelfcast.operators.splits import is_held_out


@dataclass(frozen=True)
class TrainingSet:
    """The labelled rows for one horizon, split by ``split_name``, with summary statistics computed in one pass.

    ``n_reclaimed`` is the number of validation rows moved back to keep the training split non-empty.
    ``n_side_by_side`` is the number of training sets fitted concurrently, including this one.
    """

    horizon: int
    rows: DataFrame
    features: tuple[str, ...]
    n_rows: int = 0
    n_valid: int = 0
    label_std: float | None = None
    valid_label_std: float | None = None
    fingerprint: int = 0
    n_reclaimed: int = 0
    n_side_by_side: int = 1

    @property
    def n_fit(self) -> int:
        """Number of rows in the training split."""
        return self.n_rows - self.n_valid

    @property
    def fit_rows(self) -> DataFrame:
        """The rows in the training split."""
        return self.rows.where(~is_held_out())

    @property
    def valid_rows(self) -> DataFrame:
        """The rows in the validation split."""
        return self.rows.where(is_held_out())

    def require_rows(self) -> None:
        """Stop with an explanation if there is nothing to learn from."""
        if not self.n_fit:
            raise NoTrainingRowsError(
                f"no training rows for horizon {self.horizon}: no series has enough days before the origin to get "
                "past the warm-up of its features; load more history, lengthen the lookback or narrow the spans"
            )


class Model(Protocol):
    """A fitted model."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the predicted ``label``, and preserve all other columns."""

    def save(self, path: str) -> None:
        """Save the model to a directory that does not exist yet."""

    def notes(self) -> dict[str, Any]:
        """Return JSON-serializable training metadata for the manifest."""
        return {}


class Learner(Protocol):
    """A training algorithm that fits and loads models."""

    def settings(self) -> dict[str, Any]:
        """Return the ``learner`` type and all settings that affect training, as JSON-serializable values.

        A saved model is reused only if its settings match.
        """

    def fit(self, training: TrainingSet) -> Model:
        """Fit a model that predicts ``label``."""

    def load(self, spark: SparkSession, path: str, features: Sequence[str]) -> Model:
        """Load a model written by ``Model.save``."""


def training_sets(
    split_df: DataFrame, horizons: Iterable[int], config: ForecastConfig
) -> list[TrainingSet]:
    """Build one ``TrainingSet`` per horizon, computing all statistics and fingerprints in a single pass."""
    features = tuple(config.model_features)
    label = col("label")
    stats_df = split_df.groupBy("horizon").agg(
        count("*").alias("n_rows"),
        count_if(is_held_out()).alias("n_valid"),
        deviation(label).alias("label_std"),
        deviation(when(is_held_out(), label)).alias("valid_label_std"),
        fingerprint(
            [*config.keys, "calendar_date", "split_name"], [*features, "label"]
        ).alias("fingerprint"),
    )
    stats = {row.horizon: row.asDict() for row in stats_df.collect()}
    return [
        TrainingSet(
            rows=split_df.where(col("horizon") == h),
            features=features,
            **stats.get(h, {"horizon": h}),
        )
        for h in horizons
    ]


def evaluate_rmsle(model: Model, df: DataFrame) -> float | None:
    """Return the model's RMSLE on labelled rows, or ``None`` if ``df`` is empty. Scores are clipped as in forecasts."""
    return (
        model.predict(df)
        .agg(rmse(col("label"), clip_prediction(col("score"))))
        .first()[0]
    )
