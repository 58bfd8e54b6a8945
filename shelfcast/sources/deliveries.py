"""Sales export sources: an archive table or a landing directory.

Both return their files as *parts*, each a small self-contained CSV file. A part has a ``file_id``, its ``content``, an
``opens_file`` flag marking the first part, any ``defect`` detected so far, the ``max_record_bytes`` limit, and the
file's ``source``, ``stamp`` and ``checksum``. The stamp is a metadata fingerprint that identifies unchanged files
without reading them; the checksum detects content changes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64

from shelfcast.sources.csv_blocks import UNREADABLE, split_into_parts
from shelfcast.sources.raw_files import Storage, resolve_storage
from shelfcast.sources.tables import read_table
from shelfcast.storage.staging import stage

BLOCK_BYTES = 8 << 20
MAX_RECORD_BYTES = 256 << 20

# Matches the marker and checksum files that writers create alongside their output, and in-progress temporary files.
_MARKER_OR_TEMP_FILE_PATTERN = (
    r"(\A|/)(_SUCCESS\z|_COMMITTED\z|_temporary/)|\.(?i:tmp|part|crc|_COPYING_)\z"
)


@dataclass(frozen=True)
class ArchivedExports:
    """Exports stored as rows with ``file_id`` and ``content``. An id always identifies the same file."""

    files: DataFrame
    max_record_bytes: int = MAX_RECORD_BYTES

    def unseen(self, seen_df: DataFrame) -> ArchivedExports:
        """Exclude files whose ``file_id`` is in ``seen_df``."""
        return replace(
            self,
            files=self.files.join(seen_df.select("file_id"), "file_id", "left_anti"),
        )

    def is_empty(self) -> bool:
        """Return whether the source has no files."""
        return self.files.isEmpty()

    def parts(self, encoding: str) -> DataFrame:
        """Return each file as a single part."""
        null_metadata_cols = {
            "source": lit(None).cast("string"),
            "stamp": lit(None).cast("bigint"),
        }
        parts_df = _as_single_parts(self.files.withColumns(null_metadata_cols))
        return parts_df.withColumn("max_record_bytes", lit(self.max_record_bytes))


@dataclass(frozen=True)
class FileExports:
    """Export files of any name or size under a path, excluding marker and temporary files.

    Attributes:
        files: The file listing.
        block_bytes: Larger files are read in parallel, in blocks of this size. Does not affect the results.
        max_record_bytes: A file with a longer record is assumed to have an unclosed quote and is rejected.
    """

    storage: Storage
    files: DataFrame
    block_bytes: int = BLOCK_BYTES
    max_record_bytes: int = MAX_RECORD_BYTES

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        block_bytes: int = BLOCK_BYTES,
        max_record_bytes: int = MAX_RECORD_BYTES,
    ) -> FileExports:
        """Create a source from a single file or by recursively listing a folder."""
        storage = resolve_storage(spark, path)
        files_df = storage.listing(spark, path).where(
            ~col("name").rlike(_MARKER_OR_TEMP_FILE_PATTERN)
        )
        return cls(storage, files_df, block_bytes, max_record_bytes)

    def unseen(self, seen_df: DataFrame) -> FileExports:
        """Exclude files that are in ``seen_df`` with the same path, size and modification time."""
        return replace(
            self,
            files=stage(self.files.join(seen_df.select("stamp"), "stamp", "left_anti")),
        )

    def is_empty(self) -> bool:
        """Return whether the source has no files."""
        return self.files.isEmpty()

    def parts(self, encoding: str) -> DataFrame:
        """Return the files as parts of up to roughly ``block_bytes``, which bounds how much of a file a task holds."""
        is_large = col("size") > self.block_bytes
        bytes_by_size_class = dict(self.files.groupBy(is_large).sum("size").collect())
        parts_df = _as_single_parts(
            self.storage.read_whole(
                self.files.where(~is_large), bytes_by_size_class.get(False, 0)
            )
        )
        if large_bytes := bytes_by_size_class.get(True):
            large_files_df = self.files.where(is_large)
            blocks_df = self.storage.read_blocks(
                large_files_df, large_bytes, self.block_bytes, self.max_record_bytes
            )
            split_parts_df = split_into_parts(
                blocks_df, encoding, self.max_record_bytes
            )
            parts_df = parts_df.unionByName(
                split_parts_df.join(
                    large_files_df.select("file_id", "source", "stamp"), "file_id"
                )
            )
        return parts_df.withColumn("max_record_bytes", lit(self.max_record_bytes))


ExportSource = ArchivedExports | FileExports


def resolve_export_source(
    spark: SparkSession, data_dir: str, sales_folder: str | None
) -> ExportSource:
    """Return the source for ``sales_folder`` (a folder or file) if given, otherwise for the ``sales_files`` table."""
    if sales_folder:
        return FileExports.at(spark, sales_folder)
    return ArchivedExports(read_table(spark, data_dir, "sales_files"))


def _as_single_parts(files_df: DataFrame) -> DataFrame:
    defect = when(col("content").isNull(), UNREADABLE)
    metadata_cols = {
        "opens_file": lit(True),
        "defect": defect,
        "checksum": xxhash64("content"),
    }
    return files_df.select("file_id", "content", "source", "stamp").withColumns(
        metadata_cols
    )
