"""Escaping for user-supplied column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def column_named(name: str) -> Column:
    """Return a backtick-quoted column reference, so Spark does not parse ``avg. price`` as a field of ``avg``."""
    return col(f"`{name.replace('`', '``')}`")
