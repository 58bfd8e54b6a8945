"""Parse sales exports: GB18030-encoded CSV files whose column order varies by file.

Spark's CSV reader applies one header to all files and silently replaces undecodable bytes. Files are
therefore read as binary parts and parsed with Arrow on the executors; Spark then validates and casts the fields.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from operator import or_
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, when

from shelfcast.errors import RejectedFileError
from shelfcast.sources.csv_blocks import has_long_record
from shelfcast.sources.deliveries import FileExports

ENCODING = "gb18030"
# Spark's built-in CSV reader supports only a few encodings unless this is set during the scan.
ALLOW_ALL_ENCODINGS = {"spark.sql.legacy.javaCharsets": "true"}

# Maps export header names to column names.
HEADER_NAMES = {
    "calendar date": "calendar_date",
    "material ID": "material_id",
    "material name": "material_name",
    "business": "business",
    "category": "category",
    "shop name": "shop_name",
    "SFS name": "sfs_name",
    "number": "quantity",
}
# Alternative header names used by some senders.
HEADER_FALLBACKS = {"calendar date": "calendar"}

# Validation pattern and data type for each numeric field: a plain integer and a plain decimal.
_NUMBER_FORMATS = {
    "material_id": (r"\A-?[0-9]+\z", "bigint"),
    "quantity": (r"\A-?[0-9]+(\.[0-9]+)?\z", "double"),
}

FILE_METADATA_COLUMNS = ("source", "stamp", "checksum")

_NUMBER_FIELDS = ("file_id", "stamp", "checksum")
_TEXT_FIELDS = ("kind", "reason", "raw_record", "source", *HEADER_NAMES)
_RECORDS_PER_BATCH = 50_000
_TARGET_BATCH_RECORDS = 10_000
_TARGET_BATCH_BYTES = 4 << 20
_MAX_BLOCK_BYTES = 1 << 30

# Arrow treats a bare carriage return as a record terminator and can miss quotes and commas after a NUL. Both
# characters are valid data here, so they are replaced with placeholders during parsing.
_ARROW_UNSAFE_CHARS = {"\r": re.compile(r"\r(?!\n)"), "\0": re.compile(r"\0")}


def normalize_column_names(
    df: DataFrame, column_mapping: Mapping[str, str] = HEADER_NAMES
) -> DataFrame:
    """Rename export columns to the library's canonical names."""
    return df.withColumnsRenamed(dict(column_mapping))


def read_sales_csv(
    spark: SparkSession, path: str, encoding: str = ENCODING, text_codes: bool = False
) -> DataFrame:
    """Return the valid sales lines from an export file or folder, without persisting any state."""
    return filter_valid_lines(
        parse_exports(FileExports.at(spark, path).parts(encoding), encoding, text_codes)
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Filter parsed rows to the valid sales lines."""
    return parsed.where(col("kind") == "line").drop(
        "kind", "reason", "raw_record", *FILE_METADATA_COLUMNS
    )


def parse_exports(
    parts: DataFrame, encoding: str = ENCODING, text_codes: bool = False
) -> DataFrame:
    """Parse file parts into one row per file and one per record, distinguished by ``kind``.

    * ``file``: a file with its ``FILE_METADATA_COLUMNS``. ``reason`` is null if it was accepted, otherwise ``empty``,
      ``unreadable``, ``undecodable``, ``missing_column``, ``repeated_column`` or ``broken_quoting``.
    * ``line``: a valid record, with its typed columns. Empty fields are null.
    * ``rejected``: a record with its ``raw_record`` text and a ``reason``, ``bad_shape`` or ``bad_value``.

    If ``text_codes`` is set, the material ID may be any string and is returned as ``material_code``.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_records = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        return _coalesce_batches(
            parsed_batch
            for part in part_records
            for parsed_batch in _parse_part(part, encoding)
        )

    bigint_fields = (f"{name} bigint" for name in _NUMBER_FIELDS)
    schema = ", ".join([*bigint_fields, *(f"`{name}` string" for name in _TEXT_FIELDS)])
    return _cast_and_validate_fields(
        parts.mapInArrow(parse_partition, schema), text_codes
    )


def _cast_and_validate_fields(df: DataFrame, text_codes: bool) -> DataFrame:
    """Normalize column names, cast the numeric fields and reject records with malformed numbers."""
    renamed = normalize_column_names(df)
    numeric_columns = ["quantity"] if text_codes else ["material_id", "quantity"]

    def cast_numeric(name: str) -> Column:
        pattern, data_type = _NUMBER_FORMATS[name]
        return when(col(name).rlike(pattern), col(name).try_cast(data_type))

    typed_columns = {name: col(f"typed_{name}") for name in numeric_columns}
    is_malformed = reduce(
        or_,
        (
            col(name).isNotNull() & value.isNull()
            for name, value in typed_columns.items()
        ),
    )
    is_rejected = (col("kind") == "line") & is_malformed
    rejection = {
        "kind": "rejected",
        "reason": "bad_value",
        "raw_record": to_json(struct(*HEADER_NAMES.values())),
    }
    status_columns = {
        name: when(is_rejected, value).otherwise(col(name))
        for name, value in rejection.items()
    }
    with_casts = renamed.withColumns(
        {f"typed_{name}": cast_numeric(name) for name in numeric_columns}
    )
    result = with_casts.withColumns(status_columns | typed_columns).select(
        *renamed.columns
    )
    return (
        result.withColumnRenamed("material_id", "material_code")
        if text_codes
        else result
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches, preserving order. Spark's per-batch overhead equals the cost of hundreds of rows."""
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_rows = n_rows + len(batch)
        n_bytes = n_bytes + batch.get_total_buffer_size()
        if n_rows >= _TARGET_BATCH_RECORDS or n_bytes >= _TARGET_BATCH_BYTES:
            yield pa.concat_batches(buffer) if len(buffer) > 1 else batch
            buffer, n_rows, n_bytes = [], 0, 0
    if buffer:
        yield pa.concat_batches(buffer)


def _parse_part(part: dict[str, Any], encoding: str) -> Iterator[pa.RecordBatch]:
    """Parse one file part into record batches, leaving all CSV fields as strings."""
    field_types = dict.fromkeys(_NUMBER_FIELDS, pa.int64()) | dict.fromkeys(
        _TEXT_FIELDS, pa.string()
    )

    def build_batch(
        n_rows: int, **fields: pa.Array | str | int | None
    ) -> pa.RecordBatch:
        def to_array(
            value: pa.Array | str | int | None, data_type: pa.DataType
        ) -> pa.Array:
            if value is None:
                return pa.nulls(n_rows, data_type)
            return (
                value
                if isinstance(value, pa.Array)
                else pa.repeat(pa.scalar(value, data_type), n_rows)
            )

        fields["file_id"] = part["file_id"]
        return pa.record_batch(
            [
                to_array(fields.get(name), data_type)
                for name, data_type in field_types.items()
            ],
            names=list(field_types),
        )

    def emit_file_row(reason: str | None) -> Iterator[pa.RecordBatch]:
        if part["opens_file"]:
            yield build_batch(
                1,
                kind="file",
                reason=reason,
                **{name: part[name] for name in FILE_METADATA_COLUMNS},
            )

    try:
        if part["defect"]:
            raise RejectedFileError(part["defect"])
        if has_long_record(part["content"], part["max_record_bytes"]):
            raise RejectedFileError("broken_quoting")
        records, malformed = _read_records(part["content"], encoding)
    except RejectedFileError as error:
        yield from emit_file_row(str(error))
        return
    yield from emit_file_row(None)
    for batch in records.to_batches(max_chunksize=_RECORDS_PER_BATCH):
        yield build_batch(
            len(batch), kind="line", **{name: batch[name] for name in HEADER_NAMES}
        )
    if len(malformed):
        yield build_batch(
            len(malformed), kind="rejected", reason="bad_shape", raw_record=malformed
        )


def _read_records(content: bytes, encoding: str) -> tuple[pa.Table, pa.Array]:
    """Return the eight required columns and the raw text of records with the wrong number of fields."""
    try:
        text = content.decode(encoding)
    except UnicodeDecodeError:
        raise RejectedFileError("undecodable") from None
    if not text.strip("\r\n"):
        raise RejectedFileError("empty")

    placeholders = {}
    for character, pattern in _ARROW_UNSAFE_CHARS.items():
        if pattern.search(text):
            placeholders[character] = uuid.uuid4().hex
            text = pattern.sub(placeholders[character], text)

    table, malformed = _tokenize(f"{text}\n".encode())
    columns = [
        *(
            table[_resolve_header_name(name, table.column_names)]
            for name in HEADER_NAMES
        ),
        pa.array(malformed, pa.string()),
    ]
    for character, placeholder in placeholders.items():
        columns = [
            pc.replace_substring(column, placeholder, character) for column in columns
        ]
    return pa.table(columns[:-1], names=list(HEADER_NAMES)), columns[-1]


def _tokenize(data: bytes) -> tuple[pa.Table, list[str]]:
    malformed = []

    def handle_invalid_row(row: csv.InvalidRow) -> str:
        malformed.append(row.text)
        return "skip"

    column_types = dict.fromkeys(
        [*HEADER_NAMES, *HEADER_FALLBACKS.values()], pa.string()
    )
    try:
        table = csv.read_csv(
            pa.BufferReader(data),
            csv.ReadOptions(
                use_threads=False, block_size=min(len(data), _MAX_BLOCK_BYTES)
            ),
            csv.ParseOptions(
                newlines_in_values=True, invalid_row_handler=handle_invalid_row
            ),
            csv.ConvertOptions(
                column_types=column_types, strings_can_be_null=True, null_values=[""]
            ),
        )
    except pa.ArrowInvalid:
        raise RejectedFileError("broken_quoting") from None
    return table, malformed


def _resolve_header_name(name: str, header: list[str]) -> str:
    """Return the header name that a file uses for a required column."""
    resolved_name = name if name in header else HEADER_FALLBACKS.get(name, name)
    if header.count(resolved_name) != 1:
        raise RejectedFileError(
            "repeated_column" if resolved_name in header else "missing_column"
        )
    return resolved_name
