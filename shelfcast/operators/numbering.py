"""Global row numbering for a sorted DataFrame, without moving it to a single partition."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfcast.storage.staging import stage


def add_row_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive zero-based row numbers to a sorted DataFrame as ``output_col``.

    Rows are numbered within each range partition and offset by the sizes of the preceding partitions; only
    per-partition statistics are collected. Range boundaries are sampled, so the row positions are staged first
    to keep the numbering stable across task retries.
    """
    staged = stage(
        sorted_df.withColumns(
            {"_block": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        staged.groupBy("_block").agg(F.min("_place"), count("*")).collect()
    )

    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    cumulative_rows = 0
    for partition_id, min_row_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = cumulative_rows - min_row_id
        cumulative_rows += n_rows
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_block")]
    return staged.withColumn(output_col, col("_place") + offset).drop(
        "_block", "_place"
    )
