"""Split CSV files of any size into small parts, processing each file across multiple tasks.

Files are split at newlines, but whether a newline is inside a quoted field depends on the preceding text. Each block
is therefore scanned for both possible starting quote states. Propagating the state through the file resolves the real
record boundaries, and the remainder of a record that spans blocks is appended to the block where it began. Only these
remainders are regrouped, so a task holds a few blocks at a time regardless of file size.

Scanning operates on raw bytes and supports any encoding in which quote, comma and newline bytes never occur inside a
multibyte character, such as GB18030 and UTF-8.
"""

from __future__ import annotations

import re
import zlib
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    greatest,
    lag,
    last,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfcast.sources.raw_files import BLOCK_SCHEMA, Record, flat_map_records
from shelfcast.storage.staging import stage, stage_large_rows

UNREADABLE = "unreadable"

# A quote only opens a quoted field at the start of the field. Inside it, a doubled quote is an escaped quote.
_QUOTED_FIELD_TAIL = rb'(?:[^"]++|"")*+"'
_RECORD = re.compile(rb'(?:[^"\n]++|(?<=[^,\n])"|"' + _QUOTED_FIELD_TAIL + rb")*+\n")
_RECORDS = re.compile(rb"(?:" + _RECORD.pattern + rb")*+")
_QUOTED_RECORD_TAIL = re.compile(_QUOTED_FIELD_TAIL + _RECORD.pattern)
_BLANK_LINES = re.compile(rb"(?:\r?\n)*+")

# head: number of leading bytes that complete a record from an earlier block.
# tail: number of trailing bytes that belong to an unterminated record.
# has_long_record: whether a record starting in this block exceeds the size limit.
_BLOCK_SCAN_SCHEMA = "struct<head: int, tail: int, has_long_record: boolean>"
_SCANNED_BLOCK_SCHEMA = (
    f"{BLOCK_SCHEMA}, size int, line_sum bigint, is_blank boolean, is_decodable boolean"
)
_BLOCK_KEY = ["file_id", "split", "number"]


def split_into_parts(
    blocks_df: DataFrame, encoding: str, max_record_bytes: int
) -> DataFrame:
    """Convert line-aligned blocks into record-aligned parts.

    Each part's ``content`` starts with its file's header, and ``opens_file`` marks the first part of a file. Every part
    has the file's ``checksum`` and ``defect``: ``broken_quoting`` (see ``has_long_record``), ``unreadable``,
    ``undecodable`` or null.
    """
    schema = f"{_SCANNED_BLOCK_SCHEMA}, if_plain {_BLOCK_SCAN_SCHEMA}, if_quoted {_BLOCK_SCAN_SCHEMA}"
    blocks_df = stage_large_rows(
        flat_map_records(
            blocks_df, partial(_scan_block, encoding, max_record_bytes), schema
        )
    )
    assignments_df = stage(
        _assign_blocks_to_parts(blocks_df.drop("content"), max_record_bytes)
    )
    layouts_df = stage(_build_part_layouts(blocks_df, assignments_df))
    parts_df = _assemble_parts(blocks_df, layouts_df)
    is_first_part = col("part") == 1

    # Headers are near the start of each file, so filtering on this bound lets the scan skip the other row groups.
    max_header_split = layouts_df.where(is_first_part).agg(F.max("split")).first()[0]
    first_parts_df = _assemble_parts(
        blocks_df.where(col("split") <= max_header_split),
        layouts_df.where(is_first_part),
    )
    headers_df = stage(
        first_parts_df.select(
            "file_id",
            arrow_udf(_extract_first_records, "binary")("content").alias("header"),
        )
    )
    content = when(is_first_part, col("content")).otherwise(concat("header", "content"))
    return parts_df.join(headers_df, "file_id").select(
        "file_id",
        content.alias("content"),
        is_first_part.alias("opens_file"),
        "defect",
        "checksum",
    )


def has_long_record(content: bytes, max_bytes: int, offset: int = 0) -> bool:
    """Return whether any record, even an unterminated final one, exceeds ``max_bytes`` without its trailing newline."""
    while len(content) - content.endswith(b"\n") - offset > max_bytes:
        if (
            not (record_match := _RECORD.match(content, offset))
            or record_match.end() - 1 - offset > max_bytes
        ):
            return True
        offset = record_match.end()
    return False


def _scan_block(encoding: str, max_record_bytes: int, block: Record) -> list[Record]:
    """Add block statistics and the scan results for both starting states: outside and inside a quoted field."""
    content = block["content"]

    def scan_from(offset: int) -> Record:
        tail_bytes = len(content) - _RECORDS.match(content, offset).end()
        return {
            "head": offset,
            "tail": tail_bytes,
            "has_long_record": has_long_record(content, max_record_bytes, offset),
        }

    try:
        is_decodable = content.decode(encoding) is not None
    except UnicodeDecodeError:
        is_decodable = False
    continuation_match = _QUOTED_RECORD_TAIL.match(content)
    metadata = {
        "size": len(content),
        "line_sum": sum(map(zlib.crc32, content.split(b"\n"))),
        "is_blank": _BLANK_LINES.fullmatch(content) is not None,
        "is_decodable": is_decodable,
        "if_plain": scan_from(0),
        "if_quoted": continuation_match and scan_from(continuation_match.end()),
    }
    return [block | metadata]


def _assign_blocks_to_parts(blocks_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Number each file's parts from 1. A block's first ``head`` bytes belong to ``head_part``, the rest to ``part``.

    ``holds_part`` marks each part's primary block. Other blocks contain at most blank lines after their head.
    """
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("split", "number")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    opens_quote = col("if_plain.tail") > 0
    stays_quoted = ~col("if_quoted.tail").eqNullSafe(0)
    # A block either preserves the quote state, toggles it, or resets it to a value independent of the starting state.
    toggle_count = count_if(opens_quote & ~stays_quoted).over(running_window)
    last_reset = last(
        when(opens_quote == stays_quoted, opens_quote.cast("int") + col("turns")), True
    ).over(running_window)
    starts_quoted = lag("ends_quoted", default=False).over(ordered_window)
    starts_part = (col("head") < col("size")) & ~col("is_blank")

    boundary_bytes = col("head") + coalesce(
        lag("reading.tail").over(ordered_window), lit(0)
    )
    spanning_record_bytes = (
        F.sum("crossing").over(Window.partitionBy("file_id", "head_part")) - 1
    )
    defect = (
        when(bool_or("has_long_record").over(file_window), "broken_quoting")
        .when(F.sum("size").over(file_window) < col("file_size"), UNREADABLE)
        .when(~bool_and("is_decodable").over(file_window), "undecodable")
    )
    has_records = col("defect").isNull() & bool_or(starts_part).over(file_window)
    is_primary_block = when(has_records, starts_part).otherwise(
        row_number().over(ordered_window) == 1
    )
    return (
        blocks_df.withColumn("turns", toggle_count)
        .withColumn(
            "ends_quoted", (coalesce(last_reset, lit(0)) + col("turns")) % 2 == 1
        )
        .withColumn(
            "reading", when(starts_quoted, col("if_quoted")).otherwise(col("if_plain"))
        )
        .withColumn("head", coalesce("reading.head", "size"))
        .withColumn(
            "part", greatest(count_if(starts_part).over(running_window), lit(1))
        )
        .withColumns(
            {
                "head_part": lag("part", default=1).over(ordered_window),
                "crossing": boundary_bytes,
            }
        )
        .withColumn(
            "has_long_record",
            col("reading.has_long_record") | (spanning_record_bytes > max_record_bytes),
        )
        .withColumn("defect", defect)
        .select(
            *(*_BLOCK_KEY, "head", "head_part", "part", "defect"),
            is_primary_block.alias("holds_part"),
            xxhash64(
                F.sum(col("line_sum").cast("decimal(28)")).over(file_window)
            ).alias("checksum"),
        )
    )


def _build_part_layouts(blocks_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Locate each part's primary block and collect the rest of its last record from later blocks as ``ending``."""
    continuations_df = assignments_df.where(col("defect").isNull() & (col("head") > 0))
    fragment = struct(
        "split", "number", expr("substring(content, 1, head)").alias("piece")
    )
    sorted_fragments = sort_array(collect_list(fragment))
    remainder = aggregate(
        sorted_fragments, lit(b""), lambda acc, x: concat(acc, x["piece"])
    )
    grouped_by_part = blocks_df.join(continuations_df, _BLOCK_KEY).groupBy(
        "file_id", col("head_part").alias("part")
    )
    return assignments_df.where("holds_part").join(
        grouped_by_part.agg(remainder.alias("ending")), ["file_id", "part"], "left"
    )


def _assemble_parts(blocks_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return the ``content`` of each ``part``. A file with a defect produces a single empty part."""
    records = concat(expr("substring(content, head + 1)"), coalesce("ending", lit(b"")))
    content = when(col("defect").isNull(), records).otherwise(lit(b""))
    return blocks_df.join(layouts_df, _BLOCK_KEY).select(
        "file_id", "part", "defect", "checksum", content.alias("content")
    )


def _extract_first_records(contents: pa.Array) -> pa.Array:
    matches = (
        _RECORD.match(content, _BLANK_LINES.match(content).end())
        for content in contents.to_pylist()
    )
    return pa.array([match.group() if match else b"" for match in matches], pa.binary())
