"""Load, validate, score and report on labelled card transactions with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few functions that run in Python workers, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
