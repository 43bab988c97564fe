"""Price-tick analytics on Spark: window statistics, z-scores and time to the next price change."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors
# need NumPy, pandas and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
