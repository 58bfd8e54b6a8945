"""Helpers for extracting and removing byte ranges from documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode_outer,
    greatest,
    lit,
    struct,
    when,
)

from shelfcast.llm.batches import Columns, map_texts, make_text_udf
from shelfcast.llm.rows import text_bytes, join_findings

Span = tuple[int, int]

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def covered_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, which must be sorted by start position."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        total = acc["total"] + max_end - greatest(acc["reach"], span["start"])
        return struct(total.alias("total"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(spans, struct(zero.alias("total"), zero.alias("reach")), add_span)[
        "total"
    ]


def read_spans(
    texts: DataFrame, requested_spans: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add a ``data`` column to ``requested_spans`` with bytes ``start:end`` of the text matched on ``join_keys``."""
    columns = requested_spans.columns

    def extract_spans(batch: pa.RecordBatch) -> Columns:
        pairs = zip(
            batch["data"].to_pylist(), _iter_span_lists(batch["wanted"]), strict=True
        )
        data = [text[start:end] for text, spans in pairs for start, end in spans]
        return {
            **dict(zip(columns, batch["wanted"].flatten().flatten(), strict=True)),
            "data": data,
        }

    spans_by_text = requested_spans.groupBy(*join_keys).agg(
        collect_list(struct(*columns)).alias("wanted")
    )
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in [*requested_spans.dtypes, ("data", "binary")]
    )
    return map_texts(
        texts.join(spans_by_text, list(join_keys)).select("data", "wanted"),
        extract_spans,
        schema,
    )


def remove_byte_spans(
    data: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return a struct of the merged ``spans`` and the remaining bytes (``kept``). Null spans remove nothing.

    With ``whole_characters``, partially covered UTF-8 characters are removed entirely, so valid text stays valid.
    """

    def remove_spans(
        texts: pa.Array, span_lists: pa.Array
    ) -> list[tuple[list[Span], bytes]]:
        results = []
        for text, ranges in zip(
            texts.to_pylist(), _iter_span_lists(span_lists), strict=True
        ):
            merged = (
                merge_spans(_expand_to_char_boundaries(text, *span) for span in ranges)
                if whole_characters
                else merge_spans(ranges)
            )
            gaps = zip(
                [0, *(end for _, end in merged)],
                [*(start for start, _ in merged), len(text)],
                strict=True,
            )
            results.append((merged, b"".join(text[start:end] for start, end in gaps)))
        return results

    return make_text_udf(remove_spans, f"struct<spans: {SPANS_SCHEMA}, kept: binary>")(
        data, spans
    )


def remove_document_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove the ``spans`` in ``findings`` from each document's text, and drop documents that become blank."""
    removal_result = remove_byte_spans(
        text_bytes("row.text"), col("spans"), whole_characters=True
    )
    has_no_spans = col("spans").isNull()
    text = when(has_no_spans, col("row.text")).otherwise(
        removal_result["kept"].cast("string")
    )
    # The explode blocks predicate pushdown, so the UDF is not evaluated a second time for the filter.
    cleaned_docs = join_findings(docs, findings).select(
        "row", "spans", explode_outer(array(text)).alias("text")
    )
    filtered_docs = cleaned_docs.where(has_no_spans | col("text").rlike(r"\S"))
    return filtered_docs.withColumn(
        "row", col("row").withField("text", col("text"))
    ).select("row.*")


def _iter_span_lists(span_lists: pa.ListArray) -> Iterator[list[Span]]:
    flat = span_lists.flatten()
    spans = zip(
        flat.field("start").to_numpy().tolist(),
        flat.field("end").to_numpy().tolist(),
        strict=True,
    )
    return (
        list(islice(spans, size))
        for size in pc.list_value_length(span_lists).fill_null(0).to_numpy().tolist()
    )


def _expand_to_char_boundaries(text: bytes, start: int, end: int) -> Span:
    while start > 0 and text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return start, end
