"""DataFrame -> DataFrame building blocks of the meter jobs."""

import sys

from pyspark import cloudpickle

# Functions of these modules travel to the Python workers by value, so executors
# need NumPy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
