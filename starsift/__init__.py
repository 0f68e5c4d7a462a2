"""Collect, clean, analyse and warehouse app-store reviews on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python helpers that run on executors are serialized with their tasks,
# and this package does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
