"""Base classes for the library's custom ``pyspark.ml`` stages.

Each stage's fitted state is a table, saved alongside its parameters. The stages can be combined with each other and
with MLlib stages in a ``Pipeline``, and a vocabulary of any size is saved and loaded without collecting to the driver.
"""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from shelfcast.functions.identity import fingerprint
from shelfcast.sources.tables import require_columns
from shelfcast.storage.staging import stage

_TABLE_FOLDER = "data"


class TableModel(Model, HasInputCols, MLReadable, MLWritable):
    """A model whose entire fitted state is stored in ``table``."""

    def __init__(self, table: DataFrame | None = None) -> None:
        super().__init__()
        self.table = table

    def fingerprint(self) -> int | None:
        """Return a hash of the fitted table that ignores floating-point noise, or ``None`` if the table is empty."""
        double_cols = [name for name, dtype in self.table.dtypes if dtype == "double"]
        return self.table.agg(
            fingerprint(self.table.drop(*double_cols).columns, double_cols)
        ).first()[0]

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the parameters and the fitted table."""
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved by ``write``. A loaded model reads its table lazily from the saved path."""
        return _TableReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.getInputCols())
        return self._apply(dataset)

    def _apply(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError


class TableEstimator(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """An estimator that fits a ``TableModel`` on ``inputCols``. Parameters are passed as keyword arguments."""

    model_class: type[TableModel]

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> TableModel:
        require_columns(dataset, self.getInputCols())
        # Staging truncates the lineage, so the fitted table no longer depends on the training data.
        return self._copyValues(self.model_class(stage(self._learn(dataset))))

    def _learn(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.table.write.parquet(f"{path}/{_TABLE_FOLDER}")
        super().saveImpl(path)


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TableModel:
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(f"{path}/{_TABLE_FOLDER}")
        return model
