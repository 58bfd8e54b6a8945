"""Strict, exception-free date parsing for Spark datetime patterns.

Spark's parser throws and catches an exception for every string that does not match, which is far too slow when most
rows use a different format. It also accepts signed years and any number of digits for ``M``. Each format is therefore
compiled to a regular expression instead.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    when,
)

DATE_FORMATS = ("yyyyMMdd", "yyyy-MM-dd", "yyyy/MM/dd")

_MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Regex for each supported field. Time fields are validated and then discarded.
_DATE_FIELDS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "MM": "[0-9]{2}",
    "MMM": f"(?i:{'|'.join(_MONTH_NAMES)})",
    "d": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
}
_TIME_FIELDS = {
    "H": "[01]?[0-9]|2[0-3]",
    "HH": "[01][0-9]|2[0-3]",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "SSS": "[0-9]{1,3}",
    "SSSSSS": "[0-9]{1,6}",
}
_FORMAT_TOKEN_RE = re.compile(
    r"'(?P<quoted>[^']+)'|(?P<field>(?P<letter>[A-Za-z'])(?P=letter)*)|.", re.DOTALL
)


@dataclass(frozen=True)
class DateFormat:
    """A date format compiled to a regular expression whose capture groups correspond to ``fields``, in order."""

    pattern: str
    fields: tuple[str, ...]

    @classmethod
    def of(cls, fmt: str) -> DateFormat:
        """Read a format such as ``M/d/yyyy`` or ``yyyy-MM-dd'T'HH:mm``. ``yy`` is a year from 2000 to 2099."""
        pattern, fields = "", []
        for token in _FORMAT_TOKEN_RE.finditer(fmt):
            field = token["field"]
            if field in _DATE_FIELDS:
                pattern += f"({_DATE_FIELDS[field]})"
                fields.append(field)
            elif field in _TIME_FIELDS:
                pattern += f"(?:{_TIME_FIELDS[field]})"
            elif field:
                raise ValueError(
                    f"date format {fmt!r} has {field!r}; use {[*_DATE_FIELDS, *_TIME_FIELDS]}"
                )
            else:
                pattern += re.escape(token["quoted"] or token[0])
        if sorted(field[0] for field in fields) != sorted("yMd"):
            raise ValueError(
                f"date format {fmt!r} must name the year, the month and the day once each"
            )
        return cls(rf"\A{pattern}\z", tuple(fields))

    def read(self, text: Column) -> Column:
        """Parse a string column as a date. Return null if it does not match this format or the date is invalid."""
        parts = {
            field[0]: self._number(text, field, group)
            for group, field in enumerate(self.fields, start=1)
        }
        return when(
            text.rlike(self.pattern),
            concat_ws("-", *(parts[key] for key in "yMd")).try_cast("date"),
        )

    def _number(self, text: Column, field: str, group: int) -> Column:
        value = regexp_extract(text, self.pattern, group)
        if field == "MMM":
            return array_position(lit(list(_MONTH_NAMES)), lower(value))
        return concat(lit("20"), value) if field == "yy" else value
