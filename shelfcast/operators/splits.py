"""Build per-horizon targets and split rows into training, validation and scoring sets.

An *example* is a feature row paired with one horizon. It has a ``target_date`` that many days later, that day's
sales as ``target`` (null if the series has no such row) and the log-transformed target as ``label``. Targets are
computed once, in the same pass as the features. Selecting the training rows for any forecast origin is then just
a filter, and the scoring rows already include their actuals.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    explode,
    get,
    lead,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from shelfcast.config import MATERIAL_KEYS
from shelfcast.functions.dates import as_date, shift_date
from shelfcast.functions.numbers import log_target
from shelfcast.operators.panel import series_window

_HASH_RANGE = 1 << 32


def add_horizon_targets(
    daily_df: DataFrame, n_horizons: int, keys: Sequence[str] = MATERIAL_KEYS
) -> DataFrame:
    """Add a ``targets`` array of the sales 0 to ``n_horizons - 1`` days ahead, null where that day has no row.

    Targets are matched by date, so a day dropped as incomplete never takes the next row's value.
    """
    window = series_window(keys)
    day = col("calendar_date")

    def build_lead_array(name: str) -> Column:
        return array(
            name, *(lead(name, offset).over(window) for offset in range(1, n_horizons))
        )

    indices = (
        array_position("_days", shift_date(day, h)).cast("int") - 1
        for h in range(n_horizons)
    )
    leads_df = daily_df.withColumns(
        {
            "_days": build_lead_array("calendar_date"),
            "_sales": build_lead_array("sales"),
        }
    )
    return leads_df.withColumn(
        "targets", array(*(get("_sales", idx) for idx in indices))
    ).drop("_days", "_sales")


def explode_examples(df: DataFrame) -> DataFrame:
    """Explode ``targets`` into one example per horizon and drop the original ``sales`` column."""
    examples_df = df.select("*", posexplode("targets").alias("horizon", "target")).drop(
        "targets", "sales"
    )
    return examples_df.withColumns(
        {
            "target_date": shift_date(col("calendar_date"), col("horizon")),
            "label": log_target(col("target")),
        }
    )


def is_known_before(origin: date | None) -> Column:
    """Return a predicate for examples whose target was known before the origin."""
    origin_day = as_date(origin)
    # The first predicate is implied by the second, but only the first can be pushed down to the scan.
    return (
        (col("calendar_date") < origin_day)
        & (col("target_date") < origin_day)
        & col("target").isNotNull()
    )


def training_examples(examples_df: DataFrame, origin: date | None) -> DataFrame:
    """Filter to the examples available for training at the given origin."""
    return examples_df.where(is_known_before(origin))


def temporal_split(
    features_df: DataFrame, origin: date | None, with_actuals: bool = False
) -> DataFrame:
    """Assign each feature row a ``frame``: ``train`` before the origin, or ``score`` on it with ``sales`` set to null.

    Later rows are dropped unless ``with_actuals`` is set, which adds all rows on or after the origin as ``actual``.
    """
    if with_actuals:
        day = col("calendar_date")
        origin_day = as_date(origin)
        frames = when(day < origin_day, lit(["train"])).when(
            day == origin_day, lit(["score", "actual"])
        )
        split_df = features_df.withColumn(
            "frame", explode(frames.otherwise(lit(["actual"])))
        )
    else:
        split_df = truncate_at_origin(features_df, origin)
    return split_df.withColumn("sales", when(col("frame") != "score", col("sales")))


def truncate_at_origin(df: DataFrame, origin: date | None) -> DataFrame:
    """Drop the rows after the origin, and add ``frame``: ``train`` before it and ``score`` on it."""
    day = col("calendar_date")
    origin_day = as_date(origin)
    return df.where(day <= origin_day).withColumn(
        "frame", when(day < origin_day, "train").otherwise("score")
    )


def random_validation_split(
    examples_df: DataFrame,
    fraction: float,
    seed: int,
    keys: Sequence[str] = MATERIAL_KEYS,
) -> DataFrame:
    """Add ``split_name``: ``valid`` for approximately ``fraction`` of the examples, otherwise ``fit``.

    The split hashes the seed and the example's key. Unlike a random number, the hash does not depend on row order
    or partitioning, so a task retried after an executor failure produces the same split.
    """
    bucket = pmod(
        xxhash64(lit(seed), "horizon", *keys, "calendar_date"), lit(_HASH_RANGE)
    )
    return examples_df.withColumn(
        "split_name", when(bucket < fraction * _HASH_RANGE, "valid").otherwise("fit")
    )


def move_earliest_to_fit(
    examples_df: DataFrame, keys: Sequence[str] = MATERIAL_KEYS
) -> DataFrame:
    """Reassign the earliest example of a single horizon to the ``fit`` split, breaking ties by key."""
    sort_key = struct("calendar_date", *keys)
    is_first = sort_key == examples_df.agg(F.min(sort_key)).scalar()
    return examples_df.withColumn(
        "split_name", when(is_first, "fit").otherwise(col("split_name"))
    )


def time_validation_split(examples_df: DataFrame, days: int = 3) -> DataFrame:
    """Add each horizon's latest date as ``end_date``, and ``split_name``: ``valid`` for its last ``days`` dates."""
    end_dates_df = examples_df.groupBy("horizon").agg(
        F.max("calendar_date").alias("end_date")
    )
    is_validation = col("calendar_date") > shift_date(col("end_date"), -days)
    return examples_df.join(broadcast(end_dates_df), "horizon").withColumn(
        "split_name", when(is_validation, "valid").otherwise("fit")
    )


def is_held_out() -> Column:
    """Return a predicate for examples in the validation split."""
    return col("split_name") == "valid"
