"""Retail sales forecasting and store segmentation on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the NumPy helpers are serialized with the tasks that use them. Executors
# need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
