"""Staging of intermediate results in the cluster's shared folder."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import MissingSharedDirError
from shelfcast.storage.files import Folder, generate_unique_name

Rows = TypeVar("Rows")

_SCOPE_PROPERTY = "shelfcast.staging.scope"

# A scan may decompress a whole row group at once, so cap the rows per group regardless of compressed size.
_SMALL_ROW_GROUP_OPTIONS = {
    "compression": "zstd",
    "parquet.block.row.count.limit": "2",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every machine of the cluster can reach: ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise MissingSharedDirError(
            "set spark.checkpoint.dir to a folder that all executors can read and write"
        )
    return _create_local_temp_folder(context)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder, and return a DataFrame that reads the result.

    Unlike a cache this survives executor loss, and later steps get column pruning, filter pushdown and accurate
    sizes for join planning. The files are kept until the enclosing ``staging_scope``, or else the application, exits.
    """
    return _write_and_read_back(rows, new_staging_path(rows.sparkSession))


def stage_large_rows(rows: DataFrame) -> DataFrame:
    """Like ``stage``, for rows of several MB each. Tasks write and read only a few rows at a time."""
    return _write_and_read_back(
        rows, new_staging_path(rows.sparkSession), **_SMALL_ROW_GROUP_OPTIONS
    )


def new_staging_path(spark: SparkSession, beyond_scope: bool = False) -> str:
    """Return a new path for an intermediate result. With ``beyond_scope`` it is kept until the application exits."""
    scope = (
        None if beyond_scope else spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    )
    return f"{scope or _create_staging_folder(spark, get_shared_folder(spark))}/{generate_unique_name('step')}"


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data staged inside the ``with`` block by this thread and the jobs it starts.

    A long-lived session should run each job in its own scope, and write the job's result before the scope exits.
    """
    context = spark.sparkContext
    outer_scope = context.getLocalProperty(_SCOPE_PROPERTY)
    with Folder(spark, _create_staging_folder(spark, get_shared_folder(spark))).scratch(
        "scope"
    ) as folder:
        context.setLocalProperty(_SCOPE_PROPERTY, folder)
        try:
            yield
        finally:
            context.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


@contextmanager
def rolling_stage(
    spark: SparkSession, store: Callable[[Rows, str], Rows] | None = None
) -> Iterator[Callable[[Rows], Rows]]:
    """Yield a function like ``stage`` for loop state: each call deletes the previous call's output.

    ``store`` writes rows to a path and reads them back. The default writes a DataFrame as Parquet.
    """
    parent, store = (
        Folder(spark, _create_staging_folder(spark, get_shared_folder(spark))),
        store or _write_and_read_back,
    )
    with ExitStack() as stack:

        def stage_next(rows: Rows) -> Rows:
            with stack.pop_all():
                return store(
                    rows, f"{stack.enter_context(parent.scratch('state'))}/rows"
                )

        yield stage_next


@contextmanager
def mounted_scratch(spark: SparkSession) -> Iterator[str | None]:
    """Yield a temporary folder that tasks can open directly, or ``None`` if the shared folder is not mounted."""
    with Folder(spark, _create_staging_folder(spark, get_shared_folder(spark))).scratch(
        "mapped"
    ) as path:
        yield Folder(spark, path).mounted_path()


def _write_and_read_back(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _create_local_temp_folder(context: SparkContext) -> str:
    return tempfile.mkdtemp(prefix=f"shelfcast-{context.applicationId}-")


@cache
def _create_staging_folder(spark: SparkSession, parent: str) -> str:
    return Folder(spark, parent).create_scratch("staging")
