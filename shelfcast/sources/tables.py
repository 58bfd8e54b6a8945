"""Input tables, each stored as a Parquet file or folder in a shared data directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import MissingColumnsError

DESCRIPTIVE_COLUMNS = ("material_name", "business", "category", "shop_name", "sfs_name")

SALES_LINE_SCHEMA = (
    "calendar_date string, material_id bigint, material_name string, business string, category string, "
    "shop_name string, sfs_name string, quantity double"
)
SALES_FEED_SCHEMA = f"line_id bigint, posted_at timestamp_ntz, {SALES_LINE_SCHEMA}"
PLANNER_FORECAST_SCHEMA = (
    "forecast_id bigint, material_id bigint, origin_date date, horizon int, quantity double, "
    "issued_at timestamp_ntz, note string"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Check for required columns, failing fast with all missing names rather than partway through a job."""
    present = df.columns
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(f"the input lacks {missing}; it has {present}")
