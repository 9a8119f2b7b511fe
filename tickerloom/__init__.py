"""Price-panel analytics on Spark: bars, features, classifiers, backtests and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the NumPy code is serialized with tasks and executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
