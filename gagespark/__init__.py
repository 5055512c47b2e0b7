"""Gauge repeatability and reproducibility (GRR) studies over factory test logs, on Spark."""

import sys

from pyspark import cloudpickle

from gagespark.errors import FailedChecksError, MissingColumnsError, StudyError
from gagespark.settings import StudySettings

__version__ = "0.2.0"

__all__ = [
    "FailedChecksError",
    "MissingColumnsError",
    "StudyError",
    "StudySettings",
    "__version__",
]

# Pickle by value so the few NumPy helpers used in tasks run without this package installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
