"""Drop-in alternatives to the boosted trees learner for any forecasting job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    raise_error,
    try_divide,
)
from pyspark.sql.types import BooleanType, NumericType

from shelfcast.config import MATERIAL_KEYS
from shelfcast.functions.names import column_named
from shelfcast.models.learner import Model, TrainingSet
from shelfcast.operators.features import assemble_features
from shelfcast.storage.staging import stage

# Wider feature sets tend to consist of indicator columns, whose vectors should stay sparse.
_MAX_DENSE_FEATURES = 64


@dataclass(frozen=True)
class SeriesMeanModel(Model):
    """The label sum and count for each series, stored as a DataFrame."""

    sums: DataFrame
    keys: tuple[str, ...]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``n_labels`` and ``score``: the series' mean label, falling back to the global mean and then to 0."""
        global_mean = self.sums.agg(
            try_divide(F.sum("label_sum"), F.sum("n_labels"))
        ).scalar()
        score = coalesce(col("label_sum") / col("n_labels"), global_mean, lit(0.0))
        scored_df = rows.join(self.sums, list(self.keys), "left").withColumn(
            "score", score
        )
        return scored_df.drop("label_sum").fillna({"n_labels": 0})

    def save(self, path: str) -> None:
        """Write the per-series aggregates as Parquet."""
        self.sums.write.parquet(path)


@dataclass(frozen=True)
class SeriesMean:
    """Baseline learner that predicts each series' mean sales on the log scale, ignoring the features."""

    keys: tuple[str, ...] = MATERIAL_KEYS

    def settings(self) -> dict[str, Any]:
        """Return all parameters that affect training."""
        return {"learner": "series_mean", "keys": list(self.keys)}

    def fit(self, training: TrainingSet) -> SeriesMeanModel:
        """Sum and count the labels per series. An empty training set is allowed."""
        per_series = training.fit_rows.groupBy(*self.keys)
        sums_df = per_series.agg(
            F.sum("label").alias("label_sum"), count("*").alias("n_labels")
        )
        return SeriesMeanModel(stage(sums_df), self.keys)

    def load(
        self, spark: SparkSession, path: str, features: Sequence[str]
    ) -> SeriesMeanModel:
        """Load a model from its saved per-series aggregates."""
        return SeriesMeanModel(spark.read.parquet(path), self.keys)


@dataclass(frozen=True)
class RegressorModel(Model):
    """A fitted ``pyspark.ml`` regressor."""

    fitted: PipelineModel
    features: tuple[str, ...]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the prediction as a ``score`` column."""
        scored_df = self.fitted.transform(assemble_features(rows, self.features))
        return scored_df.select(*rows.columns, col("prediction").alias("score"))

    def save(self, path: str) -> None:
        """Write the model in MLlib's format."""
        self.fitted.save(path)


@dataclass(frozen=True)
class Regressor:
    """Adapter for any ``pyspark.ml`` regressor that reads ``features`` and ``label`` and writes ``prediction``."""

    estimator: Estimator

    def settings(self) -> dict[str, Any]:
        """Return the estimator's class name and its explicitly set parameters."""
        estimator = self.estimator
        params = {
            param.name: repr(estimator.getOrDefault(param))
            for param in filter(estimator.isSet, estimator.params)
        }
        return {"learner": type(estimator).__name__, **params}

    def fit(self, training: TrainingSet) -> RegressorModel:
        """Fit the estimator on the training split."""
        training.require_rows()
        model = Pipeline(stages=[self.estimator]).fit(
            _assemble_training_vectors(training.fit_rows, training.features)
        )
        return RegressorModel(model, training.features)

    def load(
        self, spark: SparkSession, path: str, features: Sequence[str]
    ) -> RegressorModel:
        """Load a saved model."""
        return RegressorModel(
            PipelineModel.read().session(spark).load(path), tuple(features)
        )


def ridge_regression(reg_param: float) -> Regressor:
    """Return an L2-regularized linear learner for wide, sparse inputs. L-BFGS avoids building the Gram matrix."""
    return Regressor(
        LinearRegression(regParam=reg_param, standardization=False, solver="l-bfgs")
    )


def _assemble_training_vectors(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Like ``assemble_features``, with a fast path for numeric columns, as estimators rebuild vectors on every pass."""
    numeric_cols = {
        f.name
        for f in df.schema
        if isinstance(f.dataType, (NumericType, BooleanType)) and not f.metadata
    }
    if not 0 < len(features) <= _MAX_DENSE_FEATURES or not numeric_cols.issuperset(
        features
    ):
        return assemble_features(df, features)
    null_error = raise_error(
        "features must not be null; drop or fill the missing ones first"
    )
    feature_cols = (
        coalesce(column_named(name).cast("double"), null_error) for name in features
    )
    return df.withColumn("features", array_to_vector(array(*feature_cols)))
