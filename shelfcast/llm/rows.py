"""Helpers for building document row keys, joining findings back to documents and materialising DataFrames."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    nullif,
    struct,
    translate,
    xxhash64,
)

from shelfcast.session import temporary_settings
from shelfcast.sources.tables import require_columns
from shelfcast.storage.staging import (
    rolling_stage,
    stage,
    new_staging_path,
    staging_scope,
)

ROW_KEY = ["id_key", "text_key"]

_MISSING_ID = 2**63 - 1
_MATERIALISE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def valid_text_bytes(column: str = "text") -> Column:
    """Like ``text_bytes``, but substitute the replacement character for invalid UTF-8 sequences."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, which are never null and sort by ``doc_id`` with null ids last.

    The key includes a hash of the text, so findings join to the correct row even when ids are null or duplicated.
    """
    return [
        coalesce(doc_id(), lit(_MISSING_ID)).alias("id_key"),
        xxhash64(text_bytes()).alias("text_key"),
    ]


def key_to_doc_id(id_key: Column) -> Column:
    """Convert an ``id_key`` back to its nullable ``doc_id``."""
    return nullif(id_key, lit(_MISSING_ID))


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and the text bytes as ``data``."""
    require_columns(docs, ["doc_id", "text"])
    return docs.select(*row_key(), text_bytes().alias("data"))


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to findings on ``ROW_KEY``, nesting the document columns in a ``row`` struct."""
    return docs.select(*row_key(), struct("*").alias("row")).join(
        findings, ROW_KEY, how
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``n_folds`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared staging directory and clean up its shuffle files, which retries no longer need.

    Materialise an aggregate before joining it back to its input. Otherwise Spark runs the final aggregation in the
    join stage and cannot split a skewed key there.
    """
    with temporary_settings(df.sparkSession, _MATERIALISE_CONF):
        return stage(df)


def materialise_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the DataFrame returned by ``compute`` and delete any intermediate data it staged."""
    path = new_staging_path(spark)
    with staging_scope(spark), temporary_settings(spark, _MATERIALISE_CONF):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def settling_in_turn(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialise`` for iterative state: each call deletes the previous call's output."""
    with rolling_stage(spark) as replace, temporary_settings(spark, _MATERIALISE_CONF):
        yield replace
