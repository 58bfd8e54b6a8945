"""Daily demand forecasting for retail chains, built on Spark SQL, MLlib and Structured Streaming."""

import sys

from pyspark import cloudpickle

from shelfcast.config import ForecastConfig

__all__ = ["ForecastConfig"]

# Pickle the few Python functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
