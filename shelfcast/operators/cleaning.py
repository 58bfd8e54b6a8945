"""Validation, date parsing and deduplication of raw sales lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    trim,
    when,
)

from shelfcast.config import MATERIAL_KEYS
from shelfcast.functions.date_formats import DATE_FORMATS
from shelfcast.functions.dates import parse_date, starts_with_default_formats
from shelfcast.functions.names import column_named
from shelfcast.functions.numbers import finite_or_null, finite_or_zero
from shelfcast.sources.tables import DESCRIPTIVE_COLUMNS, require_columns

# Fast path for yyyyMMdd integers. Only accepts days 1-30 (1-28 in February), so make_date never gets an invalid date.
_FAST_DATE_PARSE_SQL = """
    CASE WHEN _digits >= 10000000 AND _digits div 100 % 100 BETWEEN 1 AND 12
          AND _digits % 100 BETWEEN 1 AND if(_digits div 100 % 100 = 2, 28, 30)
         THEN make_date(_digits div 10000, _digits div 100 % 100, _digits % 100) END"""


def is_return() -> Column:
    """True for a line with a negative quantity; never null."""
    return coalesce(col("quantity") < 0, lit(False))


def has_keys(keys: Sequence[str]) -> Column:
    """True for a line whose series keys are all non-null."""
    return reduce(and_, (col(key).isNotNull() for key in keys))


def drop_descriptive_columns(lines: DataFrame) -> DataFrame:
    """Drop the name, group and shop columns, which material-level series do not use."""
    return lines.drop(*DESCRIPTIVE_COLUMNS)


def drop_returns(lines: DataFrame) -> DataFrame:
    """Drop returns. They are not netted against sales because the original sale still reflects demand."""
    return lines.where(~is_return())


def build_date_lookup(
    lines: DataFrame, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return each distinct ``calendar_date`` of some lines with its ``parse_date``, as ``spelled_day``."""
    raw_dates = lines.select("calendar_date").distinct()
    return raw_dates.withColumn(
        "spelled_day", parse_date(col("calendar_date"), formats)
    )


def with_parsed_date(
    lines: DataFrame,
    output_col: str,
    formats: Sequence[str] = DATE_FORMATS,
    date_lookup: DataFrame | None = None,
) -> DataFrame:
    """Put ``parse_date`` of ``calendar_date`` into the column ``name``, cheaply enough for every raw line.

    Most dates are settled by integer arithmetic; only the rest pay for a pattern match. Where most would have to,
    give the lines' ``days_by_spelling`` as ``days``, and the dates are looked up instead.
    """
    if date_lookup is not None:
        joined = lines.join(date_lookup, "calendar_date", "left").select(
            *map(column_named, lines.columns), "spelled_day"
        )
        return joined.withColumn(output_col, col("spelled_day")).drop("spelled_day")
    date_str = col("calendar_date").cast("string")
    # Failed casts incur exception overhead, so check for separators: dates such as 1/5/2024 are also eight bytes long.
    may_be_numeric = reduce(
        and_,
        (~date_str.contains(separator) for separator in "/-."),
        octet_length(date_str) == 8,
    )
    with_digits = lines.withColumn(
        "_digits", when(may_be_numeric, date_str.try_cast("int"))
    )
    parsed_date = parse_date(date_str, formats)
    if starts_with_default_formats(formats):
        parsed_date = coalesce(expr(_FAST_DATE_PARSE_SQL), parsed_date)
    # explode blocks predicate pushdown. Without it, a filter on the parsed date would parse every date again.
    return with_digits.withColumn(output_col, explode(array(parsed_date))).drop(
        "_digits"
    )


def clean_lines(
    lines: DataFrame,
    keys: Sequence[str] = MATERIAL_KEYS,
    formats: Sequence[str] = DATE_FORMATS,
    date_lookup: DataFrame | None = None,
) -> DataFrame:
    """Drop returns and lines with a null key or an invalid date. Also supports streaming DataFrames.

    ``calendar_date`` is parsed to a date using ``formats``, and a missing or non-finite ``quantity`` becomes 0.
    """
    require_columns(lines, ["calendar_date", *keys, "quantity"])
    filtered = drop_returns(lines.where(has_keys(keys))).withColumn(
        "quantity", finite_or_zero(col("quantity"))
    )
    return with_parsed_date(filtered, "calendar_date", formats, date_lookup).where(
        col("calendar_date").isNotNull()
    )


def latest_sale_date(
    lines: DataFrame,
    keys: Sequence[str] = MATERIAL_KEYS,
    formats: Sequence[str] = DATE_FORMATS,
) -> date | None:
    """Return the latest date among the lines that ``clean_lines`` keeps, parsing each distinct raw date only once."""
    raw_dates = (
        drop_returns(lines.where(has_keys(keys))).select("calendar_date").distinct()
    )
    return raw_dates.agg(F.max(parse_date(col("calendar_date"), formats))).first()[0]


def invalid_lines(
    lines: DataFrame,
    keys: Sequence[str] = MATERIAL_KEYS,
    formats: Sequence[str] = DATE_FORMATS,
    date_lookup: DataFrame | None = None,
) -> DataFrame:
    """Return the lines to quarantine, unchanged, with a ``reason`` of ``undated`` or ``no_material``."""
    is_undated = col("_day").isNull()
    invalid = with_parsed_date(lines, "_day", formats, date_lookup).where(
        is_undated | ~has_keys(keys)
    )
    return invalid.withColumn(
        "reason", when(is_undated, "undated").otherwise("no_material")
    ).drop("_day")


def deduplicate_lines(feed: DataFrame) -> DataFrame:
    """Drop the descriptive columns and deduplicate the feed to one row per ``line_id``.

    Redeliveries are exact duplicates, so comparing whole rows is enough and allows map-side deduplication.
    """
    return drop_descriptive_columns(feed).distinct()


def count_cleaning_outcomes(
    lines: DataFrame, by: str = "shop_name", formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Count lines and units, grouped by the ``by`` column and the first matching cleaning rule."""
    quantity = col("quantity")
    outcome = (
        when(is_return(), "return")
        .when(trim("calendar_date") == "0", "zero_date")
        .when(col("day").isNull(), "bad_date")
        .when(~has_keys(MATERIAL_KEYS), "no_material")
        .when(finite_or_null(quantity).isNull(), "kept_as_zero")
        .otherwise("kept")
    )
    grouped = with_parsed_date(lines, "day", formats).groupBy(
        by, outcome.alias("outcome")
    )
    counts = grouped.agg(
        count("*").alias("n_lines"), F.sum(finite_or_zero(quantity)).alias("quantity")
    )
    return counts.withColumn(
        "share", col("n_lines") / F.sum("n_lines").over(Window.partitionBy(by))
    )
