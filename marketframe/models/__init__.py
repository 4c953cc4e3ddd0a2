"""Statistical models. Spark reduces the data to fixed-size aggregates; NumPy solves the models."""

import sys

from pyspark import cloudpickle

# Pickle UDFs and their helpers by value, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
