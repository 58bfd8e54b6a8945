"""Streaming sources for landing folders, and helpers to replay archived tables through them."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.streaming import DataStreamReader

from shelfcast.config import MATERIAL_KEYS
from shelfcast.errors import UnsupportedStorageError
from shelfcast.functions.date_formats import DATE_FORMATS
from shelfcast.operators.cleaning import clean_lines, drop_descriptive_columns
from shelfcast.sources.raw_files import BINARY_FILE_SCHEMA
from shelfcast.storage.files import Folder
from shelfcast.storage.versions import VersionedTable

FILES_PER_BATCH = 1_000


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using an explicit schema."""
    return _create_stream_reader(spark, schema, files_per_batch).parquet(str(folder))


def stream_file_arrivals(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``name`` of each new file that Spark detects in a folder, plus a null heartbeat row per micro-batch.

    Spark does not report empty, hidden or modified files. Heartbeats keep triggering batches that can check for them.
    """
    # Partition-style subfolder names and temporary files renamed after listing must not fail the stream.
    reader = _create_stream_reader(spark, BINARY_FILE_SCHEMA, files_per_batch).format(
        "binaryFile"
    )
    files = reader.options(recursiveFileLookup=True, ignoreMissingFiles=True).load(
        str(folder)
    )
    heartbeats = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return files.select(substring_index("path", "/", -1).alias("name")).union(
        heartbeats.select(lit(None))
    )


def clean_and_deduplicate_feed(
    feed: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Clean a stream of feed lines and deduplicate it by ``line_id``, however far apart the duplicates arrive."""
    return deduplicate_by_line_id(
        clean_lines(drop_descriptive_columns(feed), MATERIAL_KEYS, date_formats)
    )


def deduplicate_by_line_id(lines: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``line_id``.

    Spark shuffles all duplicates of an ID to one task, so each Arrow batch is deduplicated first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["line_id"].unique(), batch["line_id"]))

    return lines.mapInArrow(deduplicate_batches, lines.schema).dropDuplicates(
        ["line_id"]
    )


def replay_table(
    archive: DataFrame, folder: str, schema: str, n_batches: int
) -> DataFrame:
    """Stream an archived table in about ``n_batches`` batches. Its files are written once and reused on restart."""
    spark = archive.sparkSession
    table = VersionedTable(
        spark,
        folder,
        options={
            "maxRecordsPerFile": str(compute_batch_size(archive.count(), n_batches))
        },
    )
    (version,) = table.live_versions() or [table.commit(archive, snapshot=True)]
    version_folder = Folder(spark, table.folder.child(version.name))
    n_files = sum(name.endswith(".parquet") for name in version_folder.names())
    return read_parquet_stream(
        spark, version_folder.path, schema, compute_batch_size(n_files, n_batches)
    )


def write_landing_files(archive: DataFrame, folder: str) -> int:
    """Write each archived export as ``<file_id>.csv``, skipping existing files, and return the total export count.

    Executors write the files through Arrow, which shares the cluster's settings only for a mounted folder or HDFS.
    """
    landing = Folder(archive.sparkSession, folder)
    uri = landing.uri()
    if not uri.startswith(("file:", "hdfs:", "viewfs:")):
        raise UnsupportedStorageError(
            f"exports can be landed in a mounted folder or on HDFS, but not in {uri}"
        )
    landing.create()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                # Loaders ignore hidden temporary files, so a failed task's partial output is never read.
                target = f"{root}/{file_id}.csv"
                temp_path = f"{root}/.{uuid.uuid4().hex}.tmp"
                if filesystem.get_file_info(target).type == fs.FileType.NotFound:
                    with filesystem.open_output_stream(temp_path) as stream:
                        stream.write(content.as_buffer())
                    filesystem.move(temp_path, target)
            yield batch.select(["file_id"])

    return (
        archive.select("file_id", "content")
        .mapInArrow(write_files, "file_id bigint")
        .count()
    )


def compute_batch_size(n_items: int, n_batches: int) -> int:
    """Return the batch size that splits ``n_items`` items into about ``n_batches`` batches."""
    return max(math.ceil(n_items / n_batches), 1)


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    # By default Spark ignores files more than a week older than the newest one.
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
