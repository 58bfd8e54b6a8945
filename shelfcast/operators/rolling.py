"""Efficient rolling means and standard deviations over wide windows.

Spark recomputes a sliding frame for every row, so a 60-day standard deviation would take 60 updates per row and
dominate the feature build. Instead, each window is split into equal blocks. Every row computes the sum and the
squared deviations of the block ending on that row, and each window combines its few blocks using ``lag``.

Unlike cumulative sums, this avoids catastrophic cancellation: a bulk order leaves no rounding error in later
windows, and constant values have a standard deviation of exactly 0.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame

_MAX_BLOCK_DAYS = 10


def rolling_features(
    panel_df: DataFrame, window_sizes: Sequence[int], keys: Sequence[str]
) -> DataFrame:
    """Add ``rolling_mean_w`` and the sample standard deviation ``rolling_std_w`` to a gap-filled panel.

    Both cover the ``w`` days ending ``w`` days before the row, and are null if that window is incomplete.
    """
    window_spec = (
        f"PARTITION BY {', '.join(f'`{key}`' for key in keys)} ORDER BY calendar_date"
    )

    def build_lag_exprs(column: str, lags: range) -> dict[str, str]:
        return {
            f"_{column}_{lag}": f"lag({column}, {lag}) OVER ({window_spec})"
            for lag in lags
        }

    sales_lags = {}
    block_stats = {}
    lagged_block_stats = {}
    rolling_stats = {}
    for width in window_sizes:
        size = max(n for n in range(1, _MAX_BLOCK_DAYS + 1) if width % n == 0)
        block_lags = build_lag_exprs("sales", range(size))
        sales_lags |= block_lags
        block_stats |= {
            f"_sum_{size}": _sum_sql(block_lags),
            f"_squares_{size}": _squared_deviations_sql(block_lags),
        }

        sums, squares = (
            build_lag_exprs(f"_{stat}_{size}", range(width, 2 * width, size))
            for stat in ("sum", "squares")
        )
        lagged_block_stats |= sums | squares

        within_blocks = _sum_sql(squares)
        between_blocks = f"{_squared_deviations_sql(sums)} / {size}"
        rolling_stats[f"rolling_mean_{width}"] = f"{_sum_sql(sums)} / {width}"
        rolling_stats[f"rolling_std_{width}"] = (
            f"sqrt(({within_blocks} + {between_blocks}) / {width - 1})"
        )

    df = panel_df
    for exprs in (sales_lags, block_stats, lagged_block_stats, rolling_stats):
        df = df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in exprs.items()))
    return df.drop(*sales_lags, *block_stats, *lagged_block_stats)


def _sum_sql(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms) or '0d'})"


def _squared_deviations_sql(values: Collection[str]) -> str:
    """Return SQL for the sum of squared deviations from the mean, shifting by the first value for stability."""
    first, *others = values
    offsets = [f"({value} - {first})" for value in others]
    return f"({_sum_sql(f'{offset} * {offset}' for offset in offsets)} - pow({_sum_sql(offsets)}, 2) / {len(values)})"
