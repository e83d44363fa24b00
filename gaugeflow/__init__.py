"""Spark jobs that download, clean, validate and summarise daily water-gauge readings."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python helpers used in tasks are serialized with those tasks and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
