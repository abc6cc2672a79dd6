"""General-purpose DataFrame operators that are robust to key skew."""

import sys

from pyspark import cloudpickle

# Pickle these operators' Python functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
