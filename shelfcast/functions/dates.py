"""Date parsing and calendar features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_add,
    dayofmonth,
    lit,
    octet_length,
    substring,
    trim,
    when,
    year,
)

from shelfcast.functions.date_formats import DATE_FORMATS, DateFormat

# Matches all default formats in a single regex. Year 0 is invalid.
_DEFAULT_DATE_PATTERN = r"\A(?!0000)[0-9]{4}([-/]?)[0-9]{2}\1[0-9]{2}\z"

# Weekday numbers, where Monday is 0.
SATURDAY = 5
SUNDAY = 6


def parse_date(typed: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Trim spaces and parse with the first of ``formats`` that yields a valid date. Return null if none does.

    The default formats are ``yyyyMMdd``, ``yyyy-MM-dd`` and ``yyyy/MM/dd``. Digits must be ASCII.
    """
    text, parsed = trim(typed.cast("string")), []
    if starts_with_default_formats(formats):
        month = substring(text, when(octet_length(text) == 8, 5).otherwise(6), 2)
        iso_date = concat_ws("-", substring(text, 1, 4), month, substring(text, -2, 2))
        parsed, formats = [
            when(text.rlike(_DEFAULT_DATE_PATTERN), iso_date.try_cast("date"))
        ], formats[len(DATE_FORMATS) :]
    return coalesce(*parsed, *(DateFormat.of(fmt).read(text) for fmt in formats))


def starts_with_default_formats(formats: Sequence[str]) -> bool:
    """Check whether ``formats`` starts with the default formats, in which case their fast paths are safe to use."""
    return tuple(formats[: len(DATE_FORMATS)]) == DATE_FORMATS


def parse_compact_date(typed: Column) -> Column:
    """Parse a date in exactly the ``yyyyMMdd`` format. Return null for anything else."""
    return when(octet_length(typed.cast("string")) == 8, parse_date(typed))


def as_date(day: Column | date | None) -> Column:
    """Convert ``day`` to a date column. ``None`` (the max date of an empty table) becomes null and matches no rows."""
    if isinstance(day, Column):
        return day
    return lit(day.isoformat() if day else None).cast("date")


def shift_date(day: Column | date | None, days: Column | int) -> Column:
    """Add ``days`` to a date. Negative values shift it backwards."""
    return date_add(as_date(day), days)


def calendar_features(day: Column) -> dict[str, Column]:
    """Return the date features of the standard model. Note that ``weekend`` is true for Sundays only."""
    return {
        "year": year(day),
        "month": F.month(day),
        "dow": F.weekday(day),
        "dom": dayofmonth(day),
        "weekend": F.weekday(day) == SUNDAY,
    }


def weekend_flags(day: Column) -> dict[str, Column]:
    """Return separate flags for Saturday, Sunday and either weekend day."""
    weekday = F.weekday(day)
    return {
        "is_saturday": weekday == SATURDAY,
        "is_sunday": weekday == SUNDAY,
        "is_weekend": weekday >= SATURDAY,
    }


def row_key(day: Column, material: Column) -> Column:
    """Build the string key that downstream systems match rows on: the midnight timestamp followed by the material."""
    return concat(day.cast("string"), lit(" 00:00:00"), material.cast("string"))
