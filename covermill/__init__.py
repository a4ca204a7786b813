"""Motor-insurance analytics on Spark: accounting, quote funnels, market position and controls."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors need NumPy and Arrow but don't
# need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
