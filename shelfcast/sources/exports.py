"""Exports for downstream systems: forecasts as CSV and the panel as date-partitioned Parquet.

An export is stored directly in its folder, so any reader can load it, and is complete while ``_SUCCESS`` exists. A
rerun archives the previous export under ``_replaced``, which readers ignore. Other files in the folder are not touched.
"""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shelfcast.errors import MissingTableError
from shelfcast.operators.panel import filter_date_range
from shelfcast.storage.files import Folder, generate_unique_name

# Standard RFC 4180 CSV that preserves whitespace in padded codes. Doubles are written at full precision.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_SUCCESS_MARKER = "_SUCCESS"
_MANIFEST_FILE = "_contents.json"


def write_forecast_csv(forecasts_df: DataFrame, folder: str) -> None:
    """Replace the export in ``folder`` with one CSV file per task, each with a header. Creates the folder if needed."""
    _write_and_swap(
        Folder(forecasts_df.sparkSession, folder),
        forecasts_df.write.format("csv").options(**_CSV_OPTIONS),
        forecasts_df,
    )


def read_forecast_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV export in ``folder`` using the schema stored in its manifest."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        str(folder), _read_manifest_schema(Folder(spark, folder))
    )


def write_partitioned_by_date(df: DataFrame, folder: str) -> None:
    """Replace the table in ``folder`` with ``df``, partitioned by date. Input sorted by date produces fewer files."""
    _write_and_swap(
        Folder(df.sparkSession, folder),
        df.write.format("parquet").partitionBy("calendar_date"),
        df,
    )


def read_date_range(
    spark: SparkSession, folder: str, start: date | None, end: date | None = None
) -> DataFrame:
    """Read a single date, or ``start`` to ``end`` inclusive, using partition pruning to skip other dates."""
    return filter_date_range(
        spark.read.schema(_read_manifest_schema(Folder(spark, folder))).parquet(
            str(folder)
        ),
        start,
        end,
    )


def _write_and_swap(folder: Folder, writer: DataFrameWriter, df: DataFrame) -> None:
    """Write the new files to a staging directory, then swap them in. A rerun recovers from an interrupted swap."""
    staging_dir = generate_unique_name("_drafts/export")
    archive_dir = generate_unique_name("_replaced/export")
    writer.save(folder.child(staging_dir))
    entries = [
        name for name in folder.names(staging_dir) if not name.startswith(("_", "."))
    ]
    if folder.has(_MANIFEST_FILE):
        previous_entries = json.loads(folder.read_text(_MANIFEST_FILE))["entries"]
        for name in filter(
            folder.has, [_SUCCESS_MARKER, *previous_entries, _MANIFEST_FILE]
        ):
            folder.move(name, f"{archive_dir}/{name}")
    folder.write_text(
        _MANIFEST_FILE,
        json.dumps({"entries": entries, "schema": df.schema.jsonValue()}),
    )
    for name in entries:
        folder.move(f"{staging_dir}/{name}", name)
    folder.write_text(_SUCCESS_MARKER, "")


def _read_manifest_schema(folder: Folder) -> StructType:
    if not folder.has(_SUCCESS_MARKER):
        raise MissingTableError(f"{folder.path} holds no complete export")
    return StructType.fromJson(json.loads(folder.read_text(_MANIFEST_FILE))["schema"])
