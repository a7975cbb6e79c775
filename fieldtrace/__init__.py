"""Spark jobs for crop classification from one season of satellite imagery."""

import sys

from pyspark import cloudpickle

from fieldtrace.settings import Season, Settings

__all__ = ["Season", "Settings"]

# Pickle the few Python helpers that run inside tasks by value, so this package does not need
# to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
