"""Storage for the latest revision of each planner forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.revisions import (
    FORECAST_KEY,
    REVISION_SCHEMA,
    latest_revisions,
    invalid_entries,
    valid_entries,
)
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import PLANNER_FORECAST_SCHEMA
from shelfcast.storage.keyed import KeyedTable


class LatestForecastStore:
    """Store for the latest forecast per material, origin and horizon, with a quarantine for invalid entries.

    Conflicts with stored entries are resolved by issue time, so batches can arrive out of order or be replayed.
    """

    def __init__(self, spark: SparkSession, path: str, horizons: int) -> None:
        self.spark = spark
        self.horizons = horizons
        self.table = KeyedTable(
            spark, f"{path}/forecasts", REVISION_SCHEMA, FORECAST_KEY
        )
        self.quarantine = KeyedTable(
            spark,
            f"{path}/quarantine",
            f"{PLANNER_FORECAST_SCHEMA}, reason string",
            ["forecast_id"],
        )

    def apply(self, entries: DataFrame) -> None:
        """Upsert the latest revisions from a batch of planner entries and quarantine invalid entries."""
        incoming = latest_revisions(valid_entries(entries, self.horizons))
        latest = latest_revisions(incoming.unionByName(self.table.lookup(incoming)))
        rejected = invalid_entries(entries, self.horizons)
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(self.table.last_batch() + 1, latest),
            lambda: self.quarantine.upsert(self.quarantine.last_batch() + 1, rejected),
        )
