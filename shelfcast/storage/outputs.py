"""The output folder for a job's tables, models and state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.storage.files import generate_unique_name
from shelfcast.storage.staging import get_shared_folder
from shelfcast.storage.versions import VersionedTable


class Outputs:
    """A job's output folder. ``out_dir`` defaults to a new folder inside the cluster's shared folder.

    Rerunning a job with the same ``out_dir`` replaces its tables and reuses its saved models and state.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(out_dir)
            if out_dir
            else f"{get_shared_folder(spark)}/{generate_unique_name('run')}"
        )

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.root}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Atomically replace the table ``name`` with ``df``, and return a DataFrame that reads the written data."""
        table = VersionedTable(self.spark, self.path(name))
        version = table.commit(df, snapshot=True, partition_by=partition_by)
        return table.scan([version.name], df.schema)

    def has(self, name: str) -> bool:
        """Return whether the table ``name`` has a committed version."""
        return bool(VersionedTable(self.spark, self.path(name)).live_versions())

    def read(self, name: str) -> DataFrame:
        """Read the latest committed state of the table ``name``."""
        return VersionedTable(self.spark, self.path(name)).read()
