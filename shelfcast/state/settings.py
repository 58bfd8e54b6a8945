"""Persist and validate the settings used to build stored state."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from shelfcast.errors import SettingsChangedError
from shelfcast.storage.files import Folder

_SETTINGS_FILE = "settings.json"


def pin_settings(spark: SparkSession, state_dir: str, **settings: Any) -> None:
    """Save the settings on first use and raise if they change, to avoid mixing rows built with different settings."""
    folder = Folder(spark, state_dir)
    requested = json.dumps(settings, sort_keys=True)
    if not folder.has(_SETTINGS_FILE):
        folder.write_text(_SETTINGS_FILE, requested)
    elif (pinned := folder.read_text(_SETTINGS_FILE)) != requested:
        raise SettingsChangedError(
            f"{folder.path} was built with {pinned}; use a new folder for {requested}"
        )
