"""Reusable DataFrame operators that handle data skew."""

import sys

from pyspark import cloudpickle

# All Python functions that run on executors are defined in this package. Pickle them by value so
# that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
