"""Spark jobs for cloud infrastructure operations data."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the Python helpers used in tasks by value, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
