"""Persist fitted preprocessing pipelines, either standalone or bundled with a downstream model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from shelfcast.errors import MissingModelError
from shelfcast.models.learner import Learner, Model, TrainingSet
from shelfcast.operators.fitted import TableModel
from shelfcast.session import run_concurrently
from shelfcast.storage.staging import stage
from shelfcast.storage.versions import Version, VersionedTable

_PIPELINE_FOLDER = "chain"
_MODEL_FOLDER = "fitted"


def save_pipeline(spark: SparkSession, pipeline: PipelineModel, path: str) -> None:
    """Save ``pipeline`` as the latest version. The previous version stays current until all stages are written."""
    versions = VersionedTable(spark, path)
    version = Version.new(versions.last_number() + 1, snapshot=True)
    pipeline.write().session(spark).save(
        versions.folder.child(f"{version.name}/{_PIPELINE_FOLDER}")
    )
    versions.mark(
        version,
        {"stages": [type(transformer).__name__ for transformer in pipeline.stages]},
    )


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest pipeline version saved at ``path``."""
    versions = VersionedTable(spark, path)
    if not (version := versions.newest()):
        raise MissingModelError(f"no preprocessing chain has been saved at {path}")
    return (
        PipelineModel.read()
        .session(spark)
        .load(versions.folder.child(f"{version.name}/{_PIPELINE_FOLDER}"))
    )


@dataclass(frozen=True)
class PreprocessedModel(Model):
    """A model bundled with its preprocessing pipeline, so it can score raw rows wherever it is loaded."""

    chain: PipelineModel
    model: Model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and preserve all input columns, including those the pipeline overwrites."""
        preprocessed_df = self.chain.transform(
            df.withColumn("_unprepared", struct("*"))
        )
        return self.model.predict(preprocessed_df).select("_unprepared.*", "score")

    def save(self, path: str) -> None:
        """Save the pipeline and the model concurrently under ``path``."""
        writer = self.chain.write()
        run_concurrently(
            writer.sparkSession,
            lambda: writer.save(f"{path}/{_PIPELINE_FOLDER}"),
            lambda: self.model.save(f"{path}/{_MODEL_FOLDER}"),
        )

    def notes(self) -> dict[str, Any]:
        """Return the wrapped model's training metadata."""
        return self.model.notes()


@dataclass(frozen=True)
class PreprocessedLearner:
    """Wraps a learner with a fitted preprocessing pipeline of ``TableModel`` stages.

    Attributes:
        inputs: The pipeline's numeric and vector output columns to pass to the learner, in order.
    """

    chain: PipelineModel
    inputs: tuple[str, ...]
    learner: Learner

    def __post_init__(self) -> None:
        if not all(
            isinstance(transformer, TableModel) for transformer in self.chain.stages
        ):
            raise ValueError(
                "only stages with a fingerprint can tell whether a saved model may be reused"
            )

    def settings(self) -> dict[str, Any]:
        """Return the learner settings and pipeline state, so a model is not reused if preprocessing changes."""
        base = self.learner.settings()
        return base | {
            "learner": f"preprocessed_{base['learner']}",
            "inputs": list(self.inputs),
            "chain": self._stages,
        }

    def fit(self, training: TrainingSet) -> PreprocessedModel:
        """Fit the learner, materializing the preprocessed rows first to avoid recomputing them on every pass."""
        training.require_rows()
        staged_df = stage(
            self.chain.transform(training.rows).select(
                *self.inputs, "label", "split_name"
            )
        )
        return PreprocessedModel(
            self.chain,
            self.learner.fit(replace(training, rows=staged_df, features=self.inputs)),
        )

    def load(
        self, spark: SparkSession, path: str, features: Sequence[str]
    ) -> PreprocessedModel:
        """Load a model and the pipeline it was trained with, which may differ from this learner's pipeline."""
        pipeline = (
            PipelineModel.read().session(spark).load(f"{path}/{_PIPELINE_FOLDER}")
        )
        return PreprocessedModel(
            pipeline, self.learner.load(spark, f"{path}/{_MODEL_FOLDER}", self.inputs)
        )

    @cached_property
    def _stages(self) -> list[dict[str, Any]]:
        return [
            {
                "stage": type(transformer).__name__,
                "fingerprint": transformer.fingerprint(),
            }
            | {
                param.name: value
                for param, value in transformer.extractParamMap().items()
                if transformer.isSet(param)
            }
            for transformer in self.chain.stages
        ]
