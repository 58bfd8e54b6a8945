"""List files and read their raw bytes, regardless of file name or size.

Spark's file readers skip some names, fail on others, decompress files by extension and strip the byte order mark (BOM).
On mounted storage, tasks therefore list and open files directly. Other storage is only accessible from the JVM, so it
uses Spark's readers with a workaround for each of these behaviors. Both backends return the same rows:

* A *listing* follows ``LISTING_SCHEMA``. ``name`` is relative to the listed path, and ``source`` is the full path.
* ``read_whole`` adds a ``content`` column to a listing. It is null for unreadable files.
* ``read_blocks`` returns ``BLOCK_SCHEMA`` rows: complete lines with their terminators, sequenced by ``split`` and
  ``number``. Every file has at least one block. The blocks of an unreadable file total fewer bytes than ``file_size``.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
import stat
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial, reduce
from itertools import pairwise
from typing import Any, BinaryIO
from urllib.parse import quote, unquote_to_bytes, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    sequence,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.errors import MissingTableError
from shelfcast.session import create_summary_df
from shelfcast.storage.files import FileEntry, Folder
from shelfcast.storage.staging import stage, new_staging_path

_FILE_ENTRY_SCHEMA = "name string, uri string, size bigint, modified bigint"
LISTING_SCHEMA = f"{_FILE_ENTRY_SCHEMA}, source string, file_id bigint, stamp bigint"
BLOCK_SCHEMA = (
    "file_id bigint, file_size bigint, split bigint, number bigint, content binary"
)
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

Record = dict[str, Any]

_BYTES_PER_TASK = 64 << 20
_BYTES_PER_BATCH = 8 << 20
_ROWS_PER_BATCH = 10_000
_FOLDER_SIZE_SENTINEL = -1

_NUMBERED_CSV_PATTERN = re.compile(r"(0|-?[1-9][0-9]*)\.csv")
# Matches a colon or the file extension of a Hadoop compression codec.
_HADOOP_UNSAFE_NAME_PATTERN = re.compile(
    r":|\.(gz|gzip|bz2|deflate|lz4|lzo|snappy|zst|zstd)$", re.IGNORECASE
)


class MountedStorage:
    """Storage backend for ``file:`` paths. As with Spark's readers, the path must be accessible on every executor."""

    def listing(self, spark: SparkSession, path: str) -> DataFrame:
        """List files breadth-first on the executors. Entries for which ``stat`` fails are listed as empty files."""
        root = _uri_to_path_bytes(Folder(spark, path).uri())
        if not os.path.lexists(root):
            raise MissingTableError(f"{path} does not exist")
        root_entry = _stat_path(
            root,
            "" if os.path.isdir(root) else _escape_non_utf8(os.path.basename(root)),
        )
        levels = [create_summary_df(spark, [root_entry.values()], LISTING_SCHEMA)]
        is_folder = col("size") == _FOLDER_SIZE_SENTINEL
        n_folders = int(root_entry["size"] == _FOLDER_SIZE_SENTINEL)
        while n_folders:
            folders = levels[-1].where(is_folder)
            if n_folders > 1:
                folders = folders.repartition(
                    min(n_folders, spark.sparkContext.defaultParallelism), "uri"
                )
            levels.append(
                stage(flat_map_records(folders, _list_folder, LISTING_SCHEMA))
            )
            n_folders = levels[-1].where(is_folder).count()
        return reduce(DataFrame.union, levels).where(~is_folder)

    def read_whole(self, files: DataFrame, n_bytes: int) -> DataFrame:
        """Read each file into a single row. ``n_bytes`` is the total size of the files."""

        def read_file(file: Record) -> list[Record]:
            return [
                file
                | {"content": _read(file, lambda stream: stream.read(file["size"]))}
            ]

        return flat_map_records(
            _repartition_by_size(files, n_bytes, "file_id"),
            read_file,
            f"{LISTING_SCHEMA}, content binary",
        )

    def read_blocks(
        self, files: DataFrame, n_bytes: int, block_bytes: int, max_line_bytes: int
    ) -> DataFrame:
        """Read the lines that start in each block's byte range. Only lines over ``max_line_bytes`` may be truncated."""

        def read_block(block: Record) -> list[Record]:
            lines = _read(
                block,
                partial(
                    _read_lines_in_range, block["split"], block_bytes, max_line_bytes
                ),
            )
            return [
                block
                | {"file_size": block["size"], "number": 0, "content": lines or b""}
            ]

        offsets = explode(sequence(lit(0), col("size") - 1, lit(block_bytes)))
        return flat_map_records(
            _repartition_by_size(
                files.withColumn("split", offsets), n_bytes, "file_id", "split"
            ),
            read_block,
            BLOCK_SCHEMA,
        )


class HadoopStorage:
    """Storage backend for all other paths. As in any file scan, the driver lists files and keeps their names in memory."""

    def listing(self, spark: SparkSession, path: str) -> DataFrame:
        """List a folder recursively, or a single file."""
        return create_summary_df(
            spark,
            (_to_listing_record(file).values() for file in Folder(spark, path).files()),
            LISTING_SCHEMA,
        )

    def read_whole(self, files: DataFrame, n_bytes: int) -> DataFrame:
        """Read each file into a single row."""
        scan, file_lookup = self._scan(
            files.where(col("size") > 0), "binaryFile", BINARY_FILE_SCHEMA
        )
        with_content = files.join(
            scan.join(file_lookup, "file_key").select("file_id", "content"),
            "file_id",
            "left",
        )
        return with_content.withColumn(
            "content", when(col("size") == 0, lit(b"")).otherwise(col("content"))
        )

    def read_blocks(
        self, files: DataFrame, n_bytes: int, block_bytes: int, max_line_bytes: int
    ) -> DataFrame:
        """Group lines from Spark's text reader into blocks. The reader buffers each line in full, with no size limit."""
        scan, file_lookup = self._scan(files, "text", "value string", lineSep="\n")
        lines = scan.select(
            "file_key", "split", col("value").cast("binary").alias("line")
        )
        schema = "file_key bigint, split bigint, number bigint, content binary"
        blocks = lines.mapInArrow(
            partial(_group_lines_into_blocks, block_bytes), schema
        ).join(file_lookup, "file_key")

        is_first = (col("split") == 0) & (col("number") == 0)
        content = when(is_first, concat("dropped_mark", "content")).otherwise(
            col("content")
        )
        # Prepend an empty block to every file. An outer join would shuffle all blocks of a file to a single task.
        empty_blocks = files.select("file_id", "size", lit(-1), lit(0), lit(b""))
        return (
            blocks.withColumn("content", content)
            .select(*StructType.fromDDL(BLOCK_SCHEMA).names)
            .union(empty_blocks)
        )

    def _scan(
        self, files: DataFrame, file_format: str, schema: str, **options: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return a scan of the readable files and a lookup from ``file_key`` to ``file_id`` and ``file_size``.

        The join key includes the size and modification time, so a file modified since the listing has no match.
        """
        spark = files.sparkSession
        entries = {
            row.file_id: FileEntry(*row[1:])
            for row in files.select("file_id", *FileEntry._fields).collect()
        }
        staging_folder = Folder(spark, new_staging_path(spark))
        peeked = zip(
            entries,
            staging_folder.peek(list(entries.values()), len(codecs.BOM_UTF8)),
            strict=True,
        )
        prefixes = {file_id: prefix for file_id, prefix in peeked if prefix}
        ids_to_copy = (
            file_id
            for file_id in prefixes
            if entries[file_id].is_hidden
            or _HADOOP_UNSAFE_NAME_PATTERN.search(entries[file_id].name)
        )
        for name, copy in staging_folder.copy_in(
            {str(file_id): [entries[file_id]] for file_id in ids_to_copy}
        ).items():
            entries[int(name)] = copy._replace(size=entries[int(name)].size)

        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", entries[file_id].path)
            for file_id in prefixes
        ]
        # Data the reader skips is missing from the result, which is how it gets reported downstream.
        reader = spark.read.options(
            ignoreCorruptFiles=True, ignoreMissingFiles=True, **options
        )
        key_columns = (
            "_metadata.file_path",
            "_metadata.file_size",
            unix_millis("_metadata.file_modification_time"),
        )
        split_columns = {
            "file_key": xxhash64(*key_columns),
            "split": col("_metadata.file_block_start"),
        }
        lookup_rows = (
            (file_id, prefix if prefix == codecs.BOM_UTF8 else b"", *entries[file_id])
            for file_id, prefix in prefixes.items()
        )
        file_lookup = create_summary_df(
            spark,
            lookup_rows,
            f"file_id bigint, dropped_mark binary, {_FILE_ENTRY_SCHEMA}",
        )
        scan = reader.load(escaped_paths, file_format, schema).withColumns(
            split_columns
        )
        listing_key = xxhash64("uri", "size", "modified").alias("file_key")
        return scan, file_lookup.select(
            listing_key, "file_id", col("size").alias("file_size"), "dropped_mark"
        )


Storage = MountedStorage | HadoopStorage


def resolve_storage(spark: SparkSession, path: str) -> Storage:
    """Return the storage backend for a path."""
    return (
        MountedStorage()
        if Folder(spark, path).uri().startswith("file:")
        else HadoopStorage()
    )


def flat_map_records(
    df: DataFrame, func: Callable[[Record], Iterable[Record]], schema: str
) -> DataFrame:
    """Map each row (a folder, file or block) to zero or more rows, emitted in batches of a few MB."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        buffer, n_bytes = [], 0
        for record in (record for row in input_rows for record in func(row)):
            buffer.append(record)
            n_bytes += len(record.get("content") or b"")
            if n_bytes >= _BYTES_PER_BATCH or len(buffer) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _to_listing_record(file: FileEntry) -> Record:
    """Build a listing record. ``file_id`` is the number in a ``<number>.csv`` name, or else a hash of the full path."""
    source = _escape_non_utf8(unquote_to_bytes(file.uri))
    id_match = _NUMBERED_CSV_PATTERN.fullmatch(file.name)
    file_id = (
        int(id_match[1])
        if id_match and -(2**63) <= int(id_match[1]) < 2**63
        else _hash64(source)
    )
    fingerprint = _hash64(f"{file.size} {file.modified} {source}")
    return file._asdict() | {"source": source, "file_id": file_id, "stamp": fingerprint}


def _hash64(text: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(text.encode(), digest_size=8).digest(), signed=True
    )


def _escape_non_utf8(name: bytes) -> str:
    """Decode a name, escaping invalid UTF-8 bytes (e.g. in a GB18030 name from a point-of-sale terminal)."""
    return name.decode(errors="backslashreplace")


def _uri_to_path_bytes(uri: str) -> bytes:
    return unquote_to_bytes(urlsplit(uri).path)


def _stat_path(path: bytes, name: str) -> Record:
    size = modified = 0
    with suppress(OSError):
        status = os.stat(path)
        size, modified = (
            _FOLDER_SIZE_SENTINEL if stat.S_ISDIR(status.st_mode) else status.st_size
        ), status.st_mtime_ns // 10**6
    return _to_listing_record(FileEntry(name, f"file:{quote(path)}", size, modified))


def _list_folder(folder: Record) -> Iterator[Record]:
    path = _uri_to_path_bytes(folder["uri"])
    # Skip symlinks to an ancestor folder to avoid cycles.
    if folder["name"] and any(
        os.path.samefile(path, path[: slash.end()]) for slash in re.finditer(b"/", path)
    ):
        return
    try:
        with os.scandir(path) as entries:
            for entry in entries:
                yield _stat_path(
                    entry.path,
                    f"{folder['name']}/{_escape_non_utf8(entry.name)}".removeprefix(
                        "/"
                    ),
                )
    except OSError:
        yield folder | {"size": 0}


def _repartition_by_size(df: DataFrame, n_bytes: int, *keys: str) -> DataFrame:
    """Repartition by total file size, since Spark cannot infer the number of tasks from the small listing rows."""
    return df.repartition(
        max(
            n_bytes // _BYTES_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
        ),
        *keys,
    )


def _read(file: Record, read_func: Callable[[BinaryIO], bytes]) -> bytes | None:
    """Read a file with ``read_func``. Return ``None`` if it is not a regular file, is unreadable or changed since listing."""
    path = _uri_to_path_bytes(file["uri"])
    with suppress(OSError):
        if os.path.isfile(path):
            with open(path, "rb") as stream:
                content = read_func(stream)
            if _stat_path(path, file["name"])["stamp"] == file["stamp"]:
                return content
    return None


def _read_lines_in_range(
    start: int, n_bytes: int, max_line_bytes: int, stream: BinaryIO
) -> bytes:
    if start:
        stream.seek(start - 1)
        stream.readline(n_bytes + 1)
    lines = stream.read(start + n_bytes - stream.tell())
    if not lines or lines.endswith(b"\n"):
        return lines
    return lines + stream.readline(max_line_bytes).removesuffix(b"\n") + b"\n"


def _group_lines_into_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    previous_key, block_number = None, 0
    for batch in filter(len, batches):
        block_indices = (
            np.cumsum(pc.binary_length(batch["line"]).to_numpy() + 1, dtype=np.int64)
            // block_bytes
        )
        keys = np.stack(
            (batch["file_key"].to_numpy(), batch["split"].to_numpy(), block_indices)
        )
        boundaries = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            split_key = {"file_key": keys[0, start], "split": keys[1, start]}
            previous_key, block_number = split_key, (
                block_number + 1 if split_key == previous_key else 0
            )
            content = b"\n".join([*batch["line"][start:end].to_pylist(), b""])
            yield pa.RecordBatch.from_pylist(
                [split_key | {"number": block_number, "content": content}]
            )
