"""Missing value imputation for DataFrames with mixed column types.

``MixedImputer`` is the ``pyspark.ml`` stage. MLlib's imputer rejects strings and rounds the mean of integer columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, least, lit, nanvl, unhex
from pyspark.sql.types import AtomicType, BinaryType, NumericType, TimestampNTZType

from shelfcast.functions.metrics import most_frequent
from shelfcast.functions.names import column_named
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.encoding import value_counts
from shelfcast.operators.fitted import TableEstimator, TableModel


def fit_fill_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute one fill value per column: the mean of the finite values if it is numeric, otherwise the mode.

    Ties are broken by the lowest string representation. A column with no valid values gets null.
    """
    types = {name: df.schema[name].dataType for name in columns}
    if nested_cols := [
        name for name in columns if not isinstance(types[name], AtomicType)
    ]:
        raise ValueError(
            f"cannot fill the nested columns {nested_cols}; select their fields as columns first"
        )
    categorical_cols = [
        name for name in columns if not isinstance(types[name], NumericType)
    ]
    hex_encoded = {
        name: F.hex(column_named(name))
        for name in categorical_cols
        if isinstance(types[name], BinaryType)
    }
    modes = {}
    if categorical_cols:
        counts_by_column = value_counts(
            df.withColumns(hex_encoded), categorical_cols
        ).groupBy("column_name")
        modes = dict(
            counts_by_column.agg(
                most_frequent(col("text_value"), col("n_rows"))
            ).collect()
        )

    def build_fill_expr(name: str) -> Column:
        if name in categorical_cols:
            mode = lit(modes.get(name))
            return unhex(mode) if name in hex_encoded else mode.cast(types[name])
        # Clamp the mean to [min, max], or rounding error could make a constant column non-constant after imputation.
        finite_value = finite_or_null(column_named(name).cast("double"))
        return least(
            greatest(avg(finite_value), F.min(finite_value)), F.max(finite_value)
        )

    return df.agg(*(build_fill_expr(name).alias(name) for name in columns))


def impute(
    df: DataFrame,
    fill_values: DataFrame,
    count_col: str = "n_imputed",
    fill_infinite: bool = False,
) -> DataFrame:
    """Replace null and NaN in the columns of ``fill_values``, and count the replacements per row in ``count_col``.

    Numeric columns are cast to double because the mean of integers can be fractional. If a column's fill value is
    null, its missing values are returned as null and are not counted.
    """
    imputed_cols, n_imputed = {}, lit(0)
    for name, fill_value in fill_values.first().asDict().items():
        value = column_named(name)
        data_type = fill_values.schema[name].dataType
        if isinstance(data_type, NumericType):
            value = value.cast("double")
            value = finite_or_null(value) if fill_infinite else nanvl(value, lit(None))
        elif isinstance(data_type, TimestampNTZType) and fill_value is not None:
            # A datetime literal would be interpreted in the driver's time zone and converted to the session time zone.
            fill_value = fill_value.isoformat()
        imputed_cols[name] = coalesce(value, lit(fill_value).cast(data_type))
        if fill_value is not None:
            n_imputed += value.isNull().cast("int")
    return df.withColumns({**imputed_cols, count_col: n_imputed})


class _ImputerParams(Params):
    countCol = Param(
        Params._dummy(),
        "countCol",
        "column for the number of filled values",
        TypeConverters.toString,
    )
    fillInfinite = Param(
        Params._dummy(),
        "fillInfinite",
        "whether infinities are missing",
        TypeConverters.toBoolean,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(countCol="n_imputed", fillInfinite=False)


class MixedImputerModel(TableModel, _ImputerParams):
    """Imputes ``inputCols`` in place from ``table``, one row of fill values. Works row-wise, so it supports streaming."""

    def _apply(self, df: DataFrame) -> DataFrame:
        fill_values = self.table.select(*map(column_named, self.getInputCols()))
        return impute(
            df,
            fill_values,
            self.getOrDefault(self.countCol),
            self.getOrDefault(self.fillInfinite),
        )


class MixedImputer(TableEstimator, _ImputerParams):
    """Fits fill values for ``inputCols``: the mean for numeric columns and the mode for all others."""

    model_class = MixedImputerModel

    def _learn(self, df: DataFrame) -> DataFrame:
        return fit_fill_values(df, self.getInputCols())
