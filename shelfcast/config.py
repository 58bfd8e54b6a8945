"""Forecast configuration: series keys, time periods, features and validation split."""

from __future__ import annotations

from dataclasses import dataclass

from shelfcast.functions.date_formats import DATE_FORMATS, DateFormat

MATERIAL_KEYS = ("material_id",)
SHOP_MATERIAL_KEYS = ("shop_name", "material_id")
DATE_FEATURES = ("year", "month", "dow", "dom", "weekend")


@dataclass(frozen=True)
class ForecastConfig:
    """Settings shared by all jobs. Use ``dataclasses.replace`` to override individual fields.

    Attributes:
        keys: Columns that identify a series.
        lookback_days: The panel starts this many days before the latest sale.
        forecast_days: Forecast horizon in days. A separate model is trained for each day.
        holdout_days: Length of the backtest period that precedes the forecast period.
        lags: Offsets of the lag features, in days.
        widths: Rolling window sizes, in days. A window of size ``n`` ends ``n`` days before the row's date.
        id_feature: Numeric column that identifies the material to the model.
        extra_features: Additional numeric feature columns, supplied by the caller.
        excluded_features: Features to exclude from the model.
        validation_share: Fraction of the training rows held out for validation.
        seed: Random seed for the train/validation split.
        date_formats: Accepted formats for sales dates. The first one that parses to a valid date is used.
    """

    keys: tuple[str, ...] = MATERIAL_KEYS
    lookback_days: int = 180
    forecast_days: int = 3
    holdout_days: int = 3
    lags: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7)
    widths: tuple[int, ...] = (14, 30, 60)
    id_feature: str = "material_id"
    extra_features: tuple[str, ...] = ()
    excluded_features: tuple[str, ...] = ()
    validation_share: float = 0.05
    seed: int = 1
    date_formats: tuple[str, ...] = DATE_FORMATS

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("a series needs at least one key column")
        if self.lookback_days < 0 or self.forecast_days < 1 or self.holdout_days < 1:
            raise ValueError(
                "lookback_days must be 0 or more, forecast_days and holdout_days 1 or more"
            )
        if not self.lags or min(self.lags) < 1:
            raise ValueError(
                "give at least one lag, each of 1 day or more: lag 0 is the target itself"
            )
        if any(width < 2 for width in self.widths):
            raise ValueError("a rolling span needs at least 2 days to have a deviation")
        if not 0 <= self.validation_share < 1:
            raise ValueError("validation_share must be at least 0 and below 1")
        if not [DateFormat.of(fmt) for fmt in self.date_formats]:
            raise ValueError("give at least one date format")
        unknown = set(self.excluded_features) - set(self.candidate_features)
        if unknown:
            raise ValueError(f"cannot exclude unknown features: {sorted(unknown)}")

    @property
    def warm_up_days(self) -> int:
        """Days of history required to compute all features for a row."""
        return max((*self.lags, *(2 * width - 1 for width in self.widths)))

    @property
    def history_features(self) -> list[str]:
        """Names of the lag and rolling feature columns."""
        rolling = [
            f"rolling_{statistic}_{width}"
            for width in self.widths
            for statistic in ("mean", "std")
        ]
        return [f"lag_{lag}" for lag in self.lags] + rolling

    @property
    def feature_columns(self) -> list[str]:
        """Names of the columns that feature engineering adds to the panel."""
        return [*self.history_features, *DATE_FEATURES]

    @property
    def candidate_features(self) -> list[str]:
        """Names of all available features, before exclusions."""
        return [self.id_feature, *self.feature_columns, *self.extra_features]

    @property
    def model_features(self) -> list[str]:
        """Names of the model's input features, in feature vector order."""
        return [
            name
            for name in self.candidate_features
            if name not in self.excluded_features
        ]


DEFAULT_CONFIG = ForecastConfig()
