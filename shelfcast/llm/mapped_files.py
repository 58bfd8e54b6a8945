"""Lookup files that are built by tasks and memory-mapped from each executor's local disk instead of held in memory."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import GroupedData
from pyspark.sql.functions import col

from shelfcast.storage.files import Folder
from shelfcast.storage.staging import new_staging_path


def publish_groups(
    groups: GroupedData, build_table: Callable[[pa.Table], pa.Table]
) -> list[str]:
    """Apply ``build_table`` to each group, distribute the results as Arrow IPC files and return the file names.

    Each file is built in memory by a task, so groups and their results must be bounded in size.
    """

    def serialise(group: pa.Table) -> pa.Table:
        table = build_table(group).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        return pa.table({"content": [sink.getvalue().to_pybytes()]})

    files_df = groups.applyInArrow(serialise, "content binary")
    # The files must outlive the staging scope: a replacement executor fetches every added file whenever it starts.
    folder = Folder(
        files_df.sparkSession,
        new_staging_path(files_df.sparkSession, beyond_scope=True),
    )
    # The text writer writes the bytes unchanged, and Arrow ignores the trailing newline it adds.
    files_df.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(folder.path, "none")
    file_names = [
        file.name
        for file in folder.files()
        if file.name.startswith("part-") and file.size
    ]
    for file_name in file_names:
        files_df.sparkSession.sparkContext.addFile(f"{folder.uri()}/{file_name}")
    return file_names


def open_mapped(file_name: str) -> pa.RecordBatch:
    """Memory-map a published file. Reads are zero-copy, so workers on the same host share the mapped pages."""
    return pa.ipc.open_stream(
        pa.memory_map(SparkFiles.get(file_name))
    ).read_next_batch()
