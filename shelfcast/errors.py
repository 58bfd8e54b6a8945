"""Exceptions that callers can catch and handle."""


class ShelfcastError(Exception):
    """Base class for all shelfcast exceptions."""


class MissingColumnsError(ShelfcastError):
    """An input is missing required columns."""


class RejectedFileError(ShelfcastError):
    """An entire sales export file was rejected. The message gives the reason."""


class MissingTableError(ShelfcastError):
    """The requested table or delivery does not exist."""


class SettingsChangedError(ShelfcastError):
    """The current settings differ from those used to build the persisted state."""


class MissingSharedDirError(ShelfcastError):
    """The session runs on a cluster, but no shared directory accessible to all nodes is configured."""


class UnsupportedStorageError(ShelfcastError):
    """The path is on a storage backend that this step cannot write to."""


class NoCalibrationRowsError(ShelfcastError):
    """There are no holdout rows for calibrating the forecast error."""


class NotConvergedError(ShelfcastError):
    """An iterative algorithm did not converge within its iteration limit."""


class NoTrainingRowsError(ShelfcastError):
    """No series has enough history before the forecast origin to train on."""


class MissingModelError(ShelfcastError):
    """The model store has no current model for a horizon that the given learner can load."""


class FeatureMismatchError(ShelfcastError):
    """The scoring features differ from those the saved model was trained on."""
